"""Manual edits to station metadata, applied as a deep merge.

A patch is ``(station, key_path, value, mode, written_at)``. Per station and
key path the last written non-null patch wins; typed columns take numeric
values, ``datastreams[n].name`` in mode ``override`` renames channel ``n``, and
every other path sets a nested key inside the ``properties`` JSON object, keeping siblings
and creating missing parents.

Everything except the nested JSON write is joins and aggregates; the JSON
write is a vectorised pandas UDF over one row per station.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from meteoloom.operators.stations import latest_stations

STATION = ("provider", "station_key")
NUMERIC_KEYS = ("latitude", "longitude", "elevation")
RENAME_PATH = r"^datastreams\[([0-9]+)\]\.name$"


def set_nested(obj: dict, path: list[str], value) -> None:
    """Set ``obj[path...] = value``, creating parents and keeping siblings."""
    for key in path[:-1]:
        if not isinstance(obj.get(key), dict):
            obj[key] = {}
        obj = obj[key]
    obj[path[-1]] = value


def merge_properties_json(properties: str | None, edits) -> str:
    """Apply ``edits`` (path, value) in order to a JSON object text."""
    try:
        obj = json.loads(properties) if properties else {}
    except ValueError:
        obj = {}
    if not isinstance(obj, dict):
        obj = {}
    for edit in edits if edits is not None else ():
        path = [p for p in str(edit["path"]).split(".") if p]
        if path:
            set_nested(obj, path, edit["value"])
    return json.dumps(obj, ensure_ascii=False, separators=(",", ":"))


@pandas_udf(StringType())
def _merge_properties(properties: pd.Series, edits: pd.Series) -> pd.Series:
    return pd.Series([merge_properties_json(p, e) for p, e in zip(properties, edits)])


def apply_metadata_patches(stations: DataFrame, patches: DataFrame) -> DataFrame:
    """Each station's metadata after its queued edits (stations known only
    from patches are created with just the patched values)."""
    # The stored metadata as it is, offset text included.
    base = latest_stations(stations, normalize_offset=False).select(
        *STATION, "latitude", "longitude", "elevation", "utc_offset", "properties")
    live = patches.filter(F.col("value").isNotNull())
    last = (live.groupBy(*STATION, "key_path")
            .agg(F.max(F.struct("written_at", "patch_id", "value", "mode")).alias("p"))
            .select(*STATION, "key_path", F.col("p.written_at").alias("written_at"), F.col("p.patch_id").alias("patch_id"),
                    F.col("p.value").alias("value"), F.col("p.mode").alias("mode")))
    num = F.col("value").try_cast("double")
    path = F.col("key_path")
    is_rename = path.rlike(RENAME_PATH) & (F.coalesce("mode", F.lit("")) == "override")
    is_typed = path.isin(*NUMERIC_KEYS) & num.isNotNull()
    is_offset = path == "timezone_offset"
    json_path = F.when(path.startswith("properties."), F.substring(path, len("properties.") + 1, 1 << 20)).otherwise(path)
    per_station = last.groupBy(*STATION).agg(
        *[F.max(F.when((path == k) & is_typed, num)).alias(f"new_{k}") for k in NUMERIC_KEYS],
        F.max(F.when(is_offset, F.col("value"))).alias("new_offset"),
        F.map_from_entries(F.collect_list(F.when(is_rename, F.struct(
            F.regexp_extract(path, RENAME_PATH, 1).cast("int"), F.col("value"))))).alias("channel_renames"),
        F.array_sort(F.collect_list(F.when(~is_rename & ~is_typed & ~is_offset, F.struct(
            "written_at", "patch_id", json_path.alias("path"), "value")))).alias("edits"))
    j = base.join(per_station, list(STATION), "full")
    return j.select(
        *STATION,
        *[F.coalesce(F.col(f"new_{k}"), F.col(k)).alias(k) for k in NUMERIC_KEYS],
        F.coalesce(F.col("new_offset"), F.col("utc_offset")).alias("utc_offset"),
        _merge_properties(F.col("properties"), F.col("edits")).alias("properties"),
        F.coalesce(F.col("channel_renames"), F.create_map().cast("map<int,string>")).alias("channel_renames"))
