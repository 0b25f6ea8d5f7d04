"""Bulk-load an existing per-day JSON observation cache and its metadata
files into tables.

Layout under the cache root:

* ``{provider}/{station}/{YYYY}/{MM}/{DD}.json`` holds
  ``{"data": {"<time>-<property>": {"timestamp", "result", "property"}}, "schema_version": 2}``
* ``{provider}/metadata/{station}.json`` holds
  ``{"metadata": {...}, "schema_version": 2}``

Every day file is one JSON document, parsed with a fixed schema (the ``data``
object as a map, so any number of readings per day). Provider and station come
from each file's path. A file whose ``schema_version`` is not the expected one
is still loaded, and flagged. Results keep their JSON text (a number stays
``12.5``, a string is unquoted), so nothing is coerced before publication
decides the type.

A cache has a file for each station and day, so its list of files grows with
the readings. Tasks list the folders and read the files; the driver only sees
the providers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA_VERSION = 2

_DAY_SCHEMA = ("data map<string, struct<timestamp: string, result: string, property: string>>, "
               "schema_version int")
_META_SCHEMA = "metadata string, schema_version int"
_DAY_PATH = r"^([^/]+)/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})\.json$"
_META_PATH = r"^([^/]+)/metadata/([^/]+)\.json$"
# Files are handed on together up to about this size.
_BATCH_BYTES = 8 * 1024 * 1024


@dataclass
class JsonCache:
    observations: DataFrame   # provider, station_key, property, phenomenon_time, result, source_file, schema_ok
    metadata: DataFrame       # provider, station_key, properties (JSON text), source_file, schema_ok


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder`` and its path there."""
    folder = re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", folder.rstrip("/")))
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def _below(system: fs.FileSystem, base: str, path: str, kind: fs.FileType, recursive: bool = False) -> list[str]:
    """Paths from ``base`` of what lies in its folder ``path``."""
    found = system.get_file_info(fs.FileSelector(f"{base}/{path}".rstrip("/"), recursive=recursive))
    return [info.path[len(base) + 1:] for info in found if info.type == kind]


def cache_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """The files below ``root`` whose path from there matches ``pattern``:
    path, content (text). Empty files are left out."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def listed(kind: fs.FileType, recursive: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            system, base = open_folder(root)
            for batch in batches:
                for path in batch.column("path").to_pylist():
                    yield pa.record_batch([pa.array(_below(system, base, path, kind, recursive), pa.string())], ["path"])
        return run

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(root)
        for batch in batches:
            names, contents, size = [], [], 0
            for path in batch.column("path").to_pylist():
                with system.open_input_stream(f"{base}/{path}") as file:
                    contents.append(file.read())
                names.append(path)
                size += len(contents[-1])
                if size >= _BATCH_BYTES:
                    yield pa.record_batch([pa.array(names, pa.string()), pa.array(contents, pa.binary())], ["path", "content"])
                    names, contents, size = [], [], 0
            yield pa.record_batch([pa.array(names, pa.string()), pa.array(contents, pa.binary())], ["path", "content"])

    providers = [(path,) for path in _below(*open_folder(root), "", fs.FileType.Directory)]
    stations = spark.createDataFrame(providers, "path string").mapInArrow(listed(fs.FileType.Directory, False), "path string")
    files = stations.repartition(tasks, "path").mapInArrow(listed(fs.FileType.File, True), "path string")
    # A busy station's files are dealt over all tasks as well.
    return (files.filter(F.col("path").rlike(pattern)).repartition(tasks, "path")
            .mapInArrow(read, "path string, content binary")
            .select("path", F.col("content").cast("string").alias("content")).filter(F.col("content") != ""))


def cache_time(text):
    """Instant of a cached timestamp text: ``2024-01-08 01:00:00 -0700``,
    ``... UTC`` or ISO 8601 with an offset or ``Z``."""
    t = F.trim(text)
    return F.coalesce(
        F.try_to_timestamp(F.regexp_replace(t, r" UTC$", " +0000"), F.lit("yyyy-MM-dd HH:mm:ss[.SSS] XX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX")))


def read_json_cache(spark: SparkSession, root: str) -> JsonCache:
    """Observations and station metadata of the cache at ``root``."""
    def documents(pattern: str, schema: str) -> DataFrame:
        files = cache_files(spark, root, pattern)
        return files.select(F.regexp_extract("path", pattern, 1).alias("provider"),
                            F.regexp_extract("path", pattern, 2).alias("station_key"),
                            F.concat(F.lit(root.rstrip("/") + "/"), "path").alias("source_file"),
                            F.from_json("content", schema).alias("doc"))
    schema_ok = F.coalesce(F.col("doc.schema_version") == SCHEMA_VERSION, F.lit(False)).alias("schema_ok")
    obs = (documents(_DAY_PATH, _DAY_SCHEMA)
           .select("provider", "station_key", "source_file", schema_ok, F.explode("doc.data").alias("key", "o"))
           .select("provider", "station_key", F.col("o.property").alias("property"),
                   cache_time(F.col("o.timestamp")).alias("phenomenon_time"),
                   F.col("o.result").alias("result"), "source_file", "schema_ok"))
    meta = (documents(_META_PATH, _META_SCHEMA)
            .select("provider", "station_key", F.to_json(F.try_parse_json("doc.metadata")).alias("properties"),
                    "source_file", schema_ok))
    return JsonCache(obs, meta)
