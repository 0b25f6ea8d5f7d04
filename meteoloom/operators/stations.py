"""Station rows: the current metadata row per station and what is derived
from it (titles, defaults, key lookups, new-station selection)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoloom.functions import profiles
from meteoloom.functions.timestamps import normalized_offset

STATION = ("provider", "station_key")


def latest_stations(stations: DataFrame, normalize_offset: bool = True) -> DataFrame:
    """One row per station: the stored row with the greatest
    ``(updated_at, station_id)``; ``utc_offset`` normalised to ``+hh:mm``
    unless ``normalize_offset`` is false."""
    others = [c for c in stations.columns if c not in STATION]
    ordered = ["updated_at", "station_id"] + [c for c in others if c not in ("updated_at", "station_id")]
    best = F.max(F.struct(*ordered)).alias("s")
    latest = (stations.groupBy(*STATION).agg(best)
              .select(*STATION, *[F.col(f"s.{c}").alias(c) for c in others]))
    return latest.withColumn("utc_offset", normalized_offset(F.col("utc_offset"))) if normalize_offset else latest


def station_offsets(stations: DataFrame, default: str | dict[str, str] | None = None) -> DataFrame:
    """``(provider, station_key, offset)`` with a default for null offsets:
    one text for all providers, or a per-provider mapping."""
    latest = latest_stations(stations)
    if isinstance(default, dict):
        fallback = profiles.lookup(default, F.col("provider"))
    else:
        fallback = F.lit(default)
    return latest.select(*STATION, F.coalesce(F.col("utc_offset"), fallback).alias("offset"))


def assemble_stations(stations: DataFrame) -> DataFrame:
    """Station rows with templated name and description; archive and energy
    stations get the default position and offset when theirs are null."""
    s = latest_stations(stations)
    defaulted = F.col("provider").isin(*profiles.DEFAULT_POSITION_PROVIDERS)
    return s.select(
        *STATION,
        profiles.station_name(F.col("provider"), F.col("station_key")).alias("name"),
        profiles.station_description(F.col("provider"), F.col("station_key")).alias("description"),
        F.when(defaulted, F.coalesce("latitude", F.lit(profiles.DEFAULT_LATITUDE))).otherwise(F.col("latitude")).alias("latitude"),
        F.when(defaulted, F.coalesce("longitude", F.lit(profiles.DEFAULT_LONGITUDE))).otherwise(F.col("longitude")).alias("longitude"),
        "elevation",
        F.when(defaulted, F.coalesce("utc_offset", F.lit("-07:00"))).otherwise(F.col("utc_offset")).alias("utc_offset"))


def select_new_stations(incoming: DataFrame, stored: DataFrame, overwrite: bool = False) -> DataFrame:
    """Incoming stations without stored metadata, or all of them with
    ``overwrite``."""
    inc = incoming.select(*STATION).distinct()
    if overwrite:
        return inc
    return inc.join(stored.select(*STATION).distinct(), list(STATION), "left_anti")


# Top-level metadata columns a key path may name directly.
TOP_LEVEL_KEYS = ("latitude", "longitude", "elevation", "utc_offset", "name")


def show_metadata_key(stations: DataFrame, key_path: str) -> DataFrame:
    """One metadata key path for every station, as plain text; null when absent.

    Strings come back as they are, numbers in shortest decimal form, objects
    and arrays as compact JSON.
    """
    s = latest_stations(stations)
    if key_path in TOP_LEVEL_KEYS:
        col = F.col(key_path)
        if key_path in ("latitude", "longitude", "elevation"):
            value = F.regexp_replace(col.cast("string"), r"\.0$", "")
        else:
            value = col.cast("string")
        return s.select(*STATION, value.alias("value"))
    path = "$" + "".join(f"['{part}']" for part in key_path.split("."))
    v = F.try_variant_get(F.try_parse_json(F.col("properties")), path, "variant")
    kind = F.schema_of_variant(v)
    value = (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
             .when(kind == "STRING", F.try_variant_get(v, "$", "string"))
             .otherwise(F.to_json(v)))
    return s.select(*STATION, value.alias("value"))
