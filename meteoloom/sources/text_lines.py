"""Local time texts of data lines, across logger, archive and portal bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoloom.sources import logger, portal


def data_line_texts(docs: DataFrame) -> DataFrame:
    """``(provider, station_key, local_text)``: column 0 of every data line
    of logger and archive bodies and of portal data files."""
    lg = logger.data_lines(logger.logger_documents(docs)).select("provider", "station_key",
                                                                 F.col("local_time").alias("local_text"))
    pf = portal.portal_files(docs).select("provider", "station_key", "byte_offset",
                                          F.posexplode(F.split(F.regexp_replace("content", "\r?\n$", ""), "\r?\n")).alias("idx", "line"))
    pf = pf.filter((F.col("byte_offset") > 0) | (F.col("idx") >= portal.WHOLE_FILE_SKIP))
    pt = pf.select("provider", "station_key", F.split("line", "\t")[0].alias("local_text"))
    return lg.unionByName(pt).filter(F.col("local_text").isNotNull() & (F.col("local_text") != ""))
