"""Tail growing logger files and fold their new readings into the
observation store, as one stream.

Each micro-batch holds the complete lines appended to each file since the
last poll (see ``meteoloom.streaming.tail``). Per file the batch's lines are
put back together in byte order into one body, which is exactly the
increment a poll fetched: bounded by what was appended, not by the file.
The logger reader parses it (a read from byte 0 carries the file's header
lines; a later increment is named by the header saved at that read), the
rows are upserted into the store, and then the file's header is saved in
the cursor table (read positions stay in the stream's checkpoint). A re-run micro-batch upserts the same rows again, which
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteoloom import paths
from meteoloom.plans.ingest import ingest_logger
from meteoloom.sinks import observation_store as store
from meteoloom.sinks.cursors import read_cursors, save_cursors


def bodies_from_lines(lines: DataFrame, stations_of_files: DataFrame) -> DataFrame:
    """One document row per file and poll: the poll's lines in byte order.
    ``stations_of_files`` maps ``uri`` to ``provider`` and ``station_key``."""
    per_file = (lines.groupBy("uri", "range_start")
                .agg(F.array_sort(F.collect_list(F.struct("line_offset", "line"))).alias("ls")))
    body = F.concat(F.array_join(F.transform("ls", lambda x: x["line"]), "\n"), F.lit("\n"))
    return (per_file.join(stations_of_files, "uri")
            .select(F.abs(F.xxhash64("uri", "range_start")).alias("doc_id"), "provider", "station_key", "uri",
                    F.col("range_start").alias("byte_offset"), F.current_timestamp().alias("fetched_at"),
                    body.alias("content")))


def ingest_batch(stations: DataFrame, stations_of_files: DataFrame, table: str, cursors: str):
    """``foreachBatch`` function: parse the poll's increments and store them."""
    def run(lines: DataFrame, batch_id: int) -> None:
        spark: SparkSession = lines.sparkSession
        docs = bodies_from_lines(lines, stations_of_files)
        saved = (read_cursors(spark, cursors).select("uri", "headers") if paths.exists(spark, cursors)
                 else spark.createDataFrame([], "uri string, headers array<string>"))
        out = ingest_logger(docs, saved, stations)
        store.upsert_observations(spark, out.observations, table)
        # Read positions live in the stream's checkpoint; the rebuilt bodies
        # lost their carriage returns, so only the headers are saved here.
        save_cursors(spark, out.cursors.withColumn("cursor", F.lit(None).cast("long")), cursors)
    return run


def start_tail_ingest(line_stream: DataFrame, stations: DataFrame, stations_of_files: DataFrame,
                      table: str, cursors: str, checkpoint: str) -> StreamingQuery:
    """Start the stream; call ``processAllAvailable()`` and ``stop()`` on the
    returned query for a scheduled poll, or leave it running."""
    return (line_stream.writeStream.foreachBatch(ingest_batch(stations, stations_of_files, table, cursors))
            .option("checkpointLocation", checkpoint).trigger(processingTime="1 second").start())
