"""Channels: the measured properties of a station, and matching raw
property names to them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoloom.functions import profiles
from meteoloom.operators.joins import measured_side

STATION = ("provider", "station_key")
# Providers whose channel lists are merged across files (first name wins).
MERGED_PROVIDERS = (profiles.TOA5, profiles.ARCHIVE, profiles.WORKBOOK)


def station_channels(headers: DataFrame) -> DataFrame:
    """Distinct non-empty channel names per station, TIMESTAMP excluded, at
    their first position ``pos = (file_ordinal, ordinal)``."""
    named = headers.filter((F.col("name") != "") & (F.col("name") != profiles.TIMESTAMP_COLUMN))
    return (named.groupBy(*STATION, "name")
            .agg(F.min(F.struct("file_ordinal", "ordinal")).alias("pos")))


def distinct_channels(headers: DataFrame) -> DataFrame:
    """Channel list per station with a 0-based ``rank``.

    Logger, archive and workbook stations merge their files' lists: the first
    occurrence of a name (smallest file, then column) wins and order is kept.
    Portal and bulletin stations keep every header row, ranked by ordinal.
    """
    merged = (headers.filter(F.col("provider").isin(*MERGED_PROVIDERS)
                             & (F.col("name") != "") & (F.col("name") != profiles.TIMESTAMP_COLUMN))
              .groupBy(*STATION, "name")
              .agg(F.min(F.struct("file_ordinal", "ordinal", "units", "process")).alias("first")))
    # Channels per station are bounded by the logger's column count, so the
    # per-station array used for ranking stays small.
    ranked = (merged.groupBy(*STATION)
              .agg(F.array_sort(F.collect_list(F.struct(
                  F.col("first.file_ordinal").alias("f"), F.col("first.ordinal").alias("o"),
                  "name", F.col("first.units").alias("units"),
                  F.col("first.process").alias("process")))).alias("chs"))
              .select(*STATION, F.posexplode("chs").alias("rank", "c"))
              .select(*STATION, F.col("rank").cast("int"), "c.name", "c.units", "c.process"))
    kept = (headers.filter(~F.col("provider").isin(*MERGED_PROVIDERS))
            .select(*STATION, F.col("ordinal").cast("int").alias("rank"), "name", "units", "process"))
    return ranked.unionByName(kept)


def duplicate_channels(headers: DataFrame) -> DataFrame:
    """Names that occur more than once within one file of a station, with the
    greatest such count."""
    per_file = (headers.filter(F.col("name") != "")
                .groupBy(*STATION, "uri", "name").agg(F.count(F.lit(1)).alias("n")))
    return (per_file.filter(F.col("n") > 1)
            .groupBy(*STATION, "name").agg(F.max("n").alias("n")))


def filter_channels(channels: DataFrame, allowed: list[str] | None = None,
                    blocked: list[str] | None = None, name_col: str = "name") -> DataFrame:
    """Allow list, else block list, of exact names.

    An allow list (even an empty one) wins and the block list is then
    ignored; with neither, every channel is kept.
    """
    if allowed is not None:
        return channels.filter(F.col(name_col).isin(list(allowed))) if allowed else channels.limit(0)
    if blocked:
        return channels.filter(~F.col(name_col).isin(list(blocked)))
    return channels


def channel_allowed(name, allowed: list[str] | None, blocked: list[str] | None):
    """Column predicate with the same rule as :func:`filter_channels`."""
    if allowed is not None:
        return name.isin(list(allowed)) if allowed else F.lit(False)
    if blocked:
        return ~name.isin(list(blocked))
    return F.lit(True)


def match_properties(props: DataFrame, channels: DataFrame, strategy: str = "longest") -> DataFrame:
    """Map each ``(provider, station_key, property)`` to a channel of its
    station whose name is a substring of the property (case-sensitive).

    ``strategy="longest"`` prefers the longest name, then the first position;
    ``"first"`` takes the first position only (the older rule, which sends
    ``max_air_temp_pst1hr`` to ``air_temp``). Empty names never match.

    The candidate channels of a station travel as one bounded array, so each
    property is tested in place, with no row per (property, channel) pair.
    Matching runs once per distinct property, not per observation.
    """
    cand = F.struct(
        (-F.length("name")).alias("neg_len") if strategy == "longest" else F.lit(0).alias("neg_len"),
        F.col("pos.file_ordinal").alias("f"), F.col("pos.ordinal").alias("o"), "name")
    per_station = (channels.filter(F.col("name") != "")
                   .groupBy(*STATION).agg(F.collect_list(cand).alias("cands")))
    hits = F.filter("cands", lambda c: F.instr(F.col("property"), c["name"]) > 0)
    return (props.join(per_station, list(STATION), "left")
            .select(*props.columns, F.array_min(hits)["name"].alias("channel")))


def match_channels(log: DataFrame, headers: DataFrame, strategy: str = "longest") -> DataFrame:
    """Channel of every distinct raw property name of the log (null when none)."""
    props = log.select(*STATION, "property").distinct()
    return match_properties(props, station_channels(headers), strategy)


@dataclass
class KnownProperties:
    kept: DataFrame      # log rows whose property matches a channel, plus ``channel``
    dropped: DataFrame   # (provider, station_key, property, n) of rows without a match


def keep_known_properties(log: DataFrame, headers: DataFrame) -> KnownProperties:
    """Semi-join the log to the channel map; unmatched properties are listed
    with their row counts."""
    # One row per distinct (station, property): broadcast when measured small,
    # so the log is neither shuffled nor skewed by a hot property here.
    mapping = measured_side(match_channels(log, headers), "property-map")
    joined = log.join(mapping, [*STATION, "property"], "left")
    kept = joined.filter(F.col("channel").isNotNull())
    dropped = (joined.filter(F.col("channel").isNull())
               .groupBy(*STATION, "property").agg(F.count(F.lit(1)).alias("n")))
    return KnownProperties(kept, dropped)
