"""Logger CSV bodies (TOA5 format), live over HTTP or from local archives.

A whole file starts with four header lines: logger details, column names,
units and processing. A fetched byte range that starts mid-file (a
fragment) has no header; its columns are named from the header saved for
that file at its last full read. Archives may be tab-delimited and write
times without seconds (``2024-01-01 7:05``).

Every step is a column expression over the document table: a body is split
into lines with ``posexplode`` on the executor that holds it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoloom.functions import profiles
from meteoloom.functions.results import without_sentinel
from meteoloom.functions.text import (body_lines, csv_cells, delimited_cells, drop_trailing_empty, first_cell,
                                      is_tab_delimited)
from meteoloom.functions.timestamps import logger_time
from meteoloom.operators.stations import station_offsets
from meteoloom.sources import files as file_sources

DOC = ("doc_id", "provider", "station_key", "uri", "byte_offset", "fetched_at")
HEADER_LINES = 4
# Logger detail fields of header line 1, in order.
INFO_FIELDS = ("file_format", "station_name", "logger_model", "serial_number",
               "os_version", "program", "signature", "table_name")


def logger_documents(docs: DataFrame, providers=(profiles.TOA5, profiles.ARCHIVE)) -> DataFrame:
    """Bodies of logger providers with their lines and layout flags:
    ``whole`` (first cell is TOA5) and ``tabbed`` (tab-delimited)."""
    lines = body_lines(F.col("content"))
    return (docs.filter(F.col("provider").isin(*providers))
            .select(*DOC, "content", lines.alias("lines"))
            .withColumn("whole", F.coalesce(first_cell(F.try_element_at("lines", F.lit(1))) == "TOA5", F.lit(False)))
            .withColumn("tabbed", F.coalesce(is_tab_delimited(F.try_element_at("lines", F.lit(1))), F.lit(False))))


def _header(n: int):
    return delimited_cells(F.try_element_at(F.col("lines"), F.lit(n)), F.col("tabbed"))


def with_names(ldocs: DataFrame, files: DataFrame | None) -> DataFrame:
    """Column names of each body: header line 2 of a whole file, or the saved
    ``headers`` of the same uri for a fragment (null when none were saved)."""
    if files is None:
        return ldocs.withColumn("names", F.when(F.col("whole"), _header(2)))
    saved = files.select("uri", F.col("headers").alias("saved_headers")).dropDuplicates(["uri"])
    return (ldocs.join(saved, "uri", "left")
            .withColumn("names", F.when(F.col("whole"), _header(2)).otherwise(F.col("saved_headers")))
            .drop("saved_headers"))


def data_lines(ldocs: DataFrame) -> DataFrame:
    """One row per data line: ``line_no`` (from 1 within the body),
    ``local_time`` (cell 0) and the remaining ``cells``."""
    exploded = ldocs.select("*", F.posexplode("lines").alias("idx", "line")).drop("lines", "content")
    data = exploded.filter(~F.col("whole") | (F.col("idx") >= HEADER_LINES))
    cells = delimited_cells(F.col("line"), F.col("tabbed"))
    return (data.withColumn("line_no", (F.col("idx") + 1).cast("long"))
            .withColumn("all_cells", cells)
            .withColumn("local_time", F.try_element_at("all_cells", F.lit(1)))
            .withColumn("cells", F.slice("all_cells", 2, F.greatest(F.size("all_cells") - 1, F.lit(0))))
            .drop("idx", "line", "all_cells"))


def toa5_readings(docs: DataFrame) -> DataFrame:
    """Reading rows of live logger bodies: local time text plus the other
    cells, header lines skipped; no time parsing, no dedup."""
    rows = data_lines(logger_documents(docs, (profiles.TOA5,)))
    return rows.select("doc_id", "line_no", "provider", "station_key", "local_time", "cells")


def toa5_station_info(docs: DataFrame) -> DataFrame:
    """Logger details of header line 1 of each whole body (byte_offset 0);
    a body that is not TOA5 gives null fields and ``error = true``."""
    ld = logger_documents(docs.filter(F.col("byte_offset") == 0))
    fields = _header(1)
    out = ld.select("doc_id", "whole", fields.alias("f"))
    return out.select("doc_id", *[F.when(F.col("whole"), F.try_element_at("f", F.lit(i + 1))).alias(name)
                                  for i, name in enumerate(INFO_FIELDS)],
                      (~F.col("whole")).alias("error"))


def toa5_channels(docs: DataFrame) -> DataFrame:
    """Channels of whole logger bodies: header lines 2-4 zipped into
    (name, units, process); the time column (position 0) is dropped."""
    ld = logger_documents(docs).filter(F.col("whole"))
    zipped = F.arrays_zip(_header(2).alias("name"), _header(3).alias("units"), _header(4).alias("process"))
    ex = ld.select("doc_id", "provider", "station_key", "uri", "fetched_at", F.posexplode(zipped).alias("pos", "c"))
    return (ex.filter(F.col("pos") >= 1)
            .select("doc_id", "provider", "station_key", (F.col("pos") - 1).cast("int").alias("ordinal"),
                    F.col("c.name").alias("name"), F.coalesce(F.col("c.units"), F.lit("")).alias("units"),
                    F.coalesce(F.col("c.process"), F.lit("")).alias("process"),
                    "uri", "fetched_at"))


def toa5_archive_readings(docs: DataFrame, stations: DataFrame,
                          default_offset: str = profiles.DEFAULT_UTC_OFFSET[profiles.ARCHIVE]) -> DataFrame:
    """Reading rows of archive bodies with UTC times at the station offset."""
    rows = data_lines(logger_documents(docs, (profiles.ARCHIVE,)))
    offsets = station_offsets(stations, default_offset)
    rows = (rows.join(offsets, ["provider", "station_key"], "left")
            .withColumn("offset", F.coalesce("offset", F.lit(default_offset))))
    return rows.select("doc_id", "line_no", "station_key", "local_time",
                       logger_time(F.col("local_time"), F.col("offset")).alias("utc_time"), "cells")


def long_cells(rows: DataFrame) -> DataFrame:
    """Wide reading rows -> one row per named cell position (from 1).

    Names come from ``names`` (position 0 is the time column). Cells beyond
    the names are dropped; names beyond the cells give null results.
    """
    n = F.size("names")
    positions = F.when(n > 1, F.sequence(F.lit(1), n - 1)).otherwise(F.array().cast("array<int>"))
    ex = rows.select("*", F.explode(positions).alias("position"))
    return (ex.withColumn("property", F.element_at("names", F.col("position") + 1))
            .withColumn("result", F.try_element_at("cells", F.col("position"))))


def unpivot_readings(docs: DataFrame, files: DataFrame) -> DataFrame:
    """Live logger reading rows in long form, names by position."""
    rows = data_lines(with_names(logger_documents(docs, (profiles.TOA5,)), files))
    return long_cells(rows).select("doc_id", "line_no", F.col("position").cast("int"), "property", "result")


def attach_headers(docs: DataFrame, files: DataFrame) -> DataFrame:
    """Cells of headerless fragments (byte_offset > 0) of logger and portal
    data files, each named from the saved header of its file."""
    frags = docs.filter((F.col("byte_offset") > 0) & F.col("provider").isin(profiles.TOA5, profiles.PORTAL))
    portal = F.col("provider") == profiles.PORTAL
    lines = body_lines(F.col("content"))
    ex = frags.select("doc_id", "uri", "provider", F.posexplode(lines).alias("idx", "line"))
    cells = F.when(portal, drop_trailing_empty(F.split("line", "\t"))).otherwise(csv_cells(F.col("line")))
    saved = files.select("uri", "headers").dropDuplicates(["uri"])
    ex = ex.withColumn("cells", cells).join(saved, "uri", "left")
    pos = ex.select("doc_id", (F.col("idx") + 1).cast("long").alias("line_no"), "headers",
                    F.posexplode("cells").alias("position", "cell"))
    return (pos.filter(F.col("position") >= 1)
            .select("doc_id", "line_no", F.col("position").cast("int"),
                    F.try_element_at("headers", F.col("position") + 1).alias("name"), "cell"))


@dataclass
class LoggerIngest:
    observations: DataFrame   # one row per key, last written wins
    rejects: DataFrame        # data lines whose time did not parse
    cursors: DataFrame        # per file: saved header and the next byte to read


def logger_observations(docs: DataFrame, files: DataFrame | None, stations: DataFrame,
                        provider: str = profiles.TOA5, default_offset: str = "+00:00",
                        interval=None) -> LoggerIngest:
    """Deduplicated UTC observations of logger bodies (live or archive).

    Times get the station's fixed offset; sentinels become null; columns
    named TIMESTAMP are not observations. Among rows with the same key the
    greatest (fetched_at, byte_offset, line_no) wins; two documents fetched at
    the same instant are told apart by ``doc_id``, the later record winning, and
    columns of one name by their position, the last one winning.
    """
    ld = with_names(logger_documents(docs, (provider,)), files)
    rows = data_lines(ld)
    offsets = station_offsets(stations, default_offset)
    rows = (rows.join(offsets, ["provider", "station_key"], "left")
            .withColumn("phenomenon_time", logger_time(F.col("local_time"), F.coalesce("offset", F.lit(default_offset)))))
    rejects = rows.filter(F.col("phenomenon_time").isNull()).select(
        "doc_id", "line_no", "provider", "station_key", "local_time", F.lit("unparsable time").alias("reason"))
    good = rows.filter(F.col("phenomenon_time").isNotNull())
    if interval is not None:
        good = good.filter(interval.contains(F.col("phenomenon_time")))
    cells = long_cells(good).filter(F.col("property") != profiles.TIMESTAMP_COLUMN)
    cells = cells.withColumn("result", without_sentinel(F.col("provider"), F.col("result")))
    winner = F.max(F.struct("fetched_at", "byte_offset", "line_no", "doc_id", "position", "result")).alias("w")
    observations = (cells.groupBy("provider", "station_key", "property", "phenomenon_time").agg(winner)
                    .select("provider", "station_key", "property", "phenomenon_time", F.col("w.result").alias("result")))
    return LoggerIngest(observations, rejects, file_cursors(ld))


def file_cursors(ldocs: DataFrame) -> DataFrame:
    """Next read position and saved header of each logger file."""
    return file_sources.file_cursors(ldocs.withColumn("header", F.when(F.col("whole"), F.col("names"))))
