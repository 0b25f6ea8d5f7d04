"""Tail growing remote logger files as a stream: each micro-batch reads
only the bytes appended since the last one.

The stream's offset is ``{url: cursor}``, the byte after the last complete
line read from each file. Every poll lists the files' current lengths (on the
driver: one HEAD, or one stat, per file) and moves each cursor to the last
newline below the new length, so a half-written line waits for the next poll
instead of being read in two pieces. A file shorter than its cursor was
reset and is read again from byte 0. Reading happens on the executors, one
input partition per changed file, through the same picklable transports the
fetch jobs use, and yields one row per complete line with its byte offset.

Because a micro-batch is the byte range between two checkpointed offsets, a
restarted stream re-reads exactly the same ranges; the file source reading
back that range must not have changed, which holds for append-only files.
A file that is reset and grows past its old cursor between two polls looks
like an append; keep polls frequent relative to how often loggers rotate.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from meteoloom.transport import FileTransport, HttpTransport

SCHEMA = "uri string, range_start long, line_offset long, line string, full_read boolean"
# How far back from a file's end to look for its last newline, at first.
TAIL_WINDOW = 64 * 1024


def _transport(options: dict):
    if options.get("transport", "file") == "http":
        return HttpTransport(options.get("base_url", ""), options.get("user"), options.get("password"))
    return FileTransport(options.get("mirror"))


class FileRange(InputPartition):
    def __init__(self, uri: str, start: int, end: int):
        self.uri, self.start, self.end = uri, start, end


def last_line_end(transport, uri: str, cursor: int, length: int) -> int:
    """Byte after the last newline in ``[cursor, length)``, or ``cursor``."""
    window = TAIL_WINDOW
    while True:
        start = max(cursor, length - window)
        status, body, _, _ = transport.fetch(uri, start or None, length)
        if status not in (200, 206):
            return cursor
        body = body[:length - start]
        pos = body.rfind(b"\n")
        if pos >= 0:
            return start + pos + 1
        if start == cursor:
            return cursor
        window *= 4


class GrowingFilesReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.options = options
        self.files = json.loads(options["files"])
        self.cursors = json.loads(options.get("cursors", "{}"))

    def initialOffset(self) -> dict:
        return {u: int(self.cursors.get(u, 0)) for u in self.files}

    def latestOffset(self) -> dict:
        transport = _transport(self.options)
        committed = getattr(self, "_last", None) or self.initialOffset()

        def next_cursor(uri: str) -> int:
            cursor = int(committed.get(uri, 0))
            length = transport.head(uri)
            if length is None or length == cursor:
                return cursor
            if length < cursor:              # reset: read again from the start
                return last_line_end(transport, uri, 0, length)
            return last_line_end(transport, uri, cursor, length)

        # Listing is one small request per file; run them concurrently.
        workers = int(self.options.get("listing_threads", "16"))
        with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
            latest = dict(zip(self.files, pool.map(next_cursor, self.files)))
        self._last = latest
        return latest

    def partitions(self, start: dict, end: dict):
        ranges = []
        for uri, stop in end.items():
            begin = int(start.get(uri, 0))
            if stop == begin:
                continue
            ranges.append(FileRange(uri, 0 if stop < begin else begin, int(stop)))
        return ranges

    def read(self, partition: FileRange):
        transport = _transport(self.options)
        status, body, _, _ = transport.fetch(partition.uri, partition.start or None, partition.end)
        if status not in (200, 206):  # fail the batch: its bytes would otherwise count as read
            raise OSError(f"reading {partition.uri} from byte {partition.start} gave status {status}")
        if status == 200:  # the host ignored the range and sent the whole file
            body = body[partition.start:]
        data = body[:partition.end - partition.start]
        pos = 0
        while pos < len(data):
            nl = data.find(b"\n", pos)
            if nl < 0:
                break
            line = data[pos:nl].rstrip(b"\r").decode("utf-8", "replace")
            yield (partition.uri, partition.start, partition.start + pos, line, partition.start == 0)
            pos = nl + 1

    def commit(self, end: dict) -> None:
        self._last = end


class GrowingFiles(DataSource):
    """``spark.readStream.format("growing_files")`` with options ``files``
    (JSON list of URLs), optional ``cursors`` (JSON map of saved byte
    cursors), ``transport`` (``file`` or ``http``) and its settings."""

    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return GrowingFilesReader(dict(self.options))


def tail_stream(spark: SparkSession, files: list[str], cursors: dict[str, int] | None = None,
                **transport_options: str) -> DataFrame:
    """Streaming DataFrame of the complete lines appended to ``files``."""
    spark.dataSource.register(GrowingFiles)
    reader = (spark.readStream.format("growing_files")
              .option("files", json.dumps(files)).option("cursors", json.dumps(cursors or {})))
    for key, value in transport_options.items():
        reader = reader.option(key, value)
    return reader.load()


def run_until_caught_up(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append the stream's rows to Parquet at ``sink`` until no new bytes
    are listed, then stop (a scheduled poll)."""
    query = (stream.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", checkpoint).trigger(processingTime="1 second").start())
    try:
        query.processAllAvailable()
    finally:
        query.stop()
