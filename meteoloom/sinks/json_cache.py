"""Export of observations as a per-day JSON cache, the layout that
:mod:`meteoloom.sources.json_cache` loads."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoloom.sources.json_cache import SCHEMA_VERSION, cache_files, open_folder


def day_files(current: DataFrame) -> DataFrame:
    """The content of each station's day files (path, data) from its
    ``current`` observations. Of a property's readings in one second the latest
    is kept; readings without a time have no file."""
    second = F.date_format("phenomenon_time", "yyyy-MM-dd HH:mm:ss 'UTC'")
    path = F.concat_ws("/", "provider", "station_key", F.date_format("phenomenon_time", "yyyy/MM/dd'.json'"))
    entry = F.concat(second, F.lit("-"), F.coalesce("property", F.lit("")))
    value = F.struct(second.alias("timestamp"), "result", "property")
    entries = (current.filter(F.col("phenomenon_time").isNotNull())
               .groupBy(path.alias("path"), entry.alias("entry")).agg(F.max_by(value, "phenomenon_time").alias("value")))
    data = F.map_from_entries(F.collect_list(F.struct("entry", "value")))
    return entries.groupBy("path").agg(F.to_json(data, {"ignoreNullFields": "false"}).alias("data"))


def export_json_cache(current: DataFrame, folder: str) -> None:
    """Write ``current`` observations as JSON files below ``folder``, one for
    each station and UTC day. Files that exist keep their other entries.

    A file is written whole under another name and then moved, by one task, so
    a task that runs again leaves the same file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        for batch in batches:
            for path, data in zip(batch.column("path").to_pylist(), batch.column("data").to_pylist(), strict=True):
                target = f"{base}/{path}"
                if system.get_file_info(target).type == fs.FileType.File:
                    with system.open_input_stream(target) as file:
                        held = json.loads(file.read()).get("data") or {}
                    data = json.dumps(held | json.loads(data), ensure_ascii=False)
                system.create_dir(target.rpartition("/")[0], recursive=True)
                with system.open_output_stream(f"{target}.part") as file:
                    file.write(f'{{"schema_version": {SCHEMA_VERSION}, "data": {data}}}'.encode())
                system.move(f"{target}.part", target)
            yield batch.select(["path"])
    system, base = open_folder(folder)
    system.create_dir(base, recursive=True)
    day_files(current).mapInArrow(write, "path string").write.format("noop").mode("overwrite").save()


def read_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry of the day files below ``folder``: path (from there),
    entry, timestamp, result, property."""
    day = F.from_json("content", "data map<string, struct<timestamp: string, result: string, property: string>>")
    files = cache_files(spark, folder, r"/[0-9]{4}/[0-9]{2}/[0-9]{2}\.json$")
    return files.select("path", F.explode(day["data"]).alias("entry", "value")).select("path", "entry", "value.*")
