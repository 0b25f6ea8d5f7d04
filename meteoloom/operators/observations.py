"""Operators over the long observation table.

An observation row is ``(provider, station_key, property, phenomenon_time,
result)``; the raw log also carries its write position
``(batch_id, file_ordinal, byte_offset, line_no)``, which decides which of
several deliveries of the same reading is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoloom.functions.results import finite_number, leading_number, truncated_integer, without_sentinel
from meteoloom.functions import profiles

OBS_KEY = ("provider", "station_key", "property", "phenomenon_time")
WRITE_ORDER = ("batch_id", "file_ordinal", "byte_offset", "line_no")
OBS_COLUMNS = OBS_KEY + ("result",)


def latest_observations(log: DataFrame, order: tuple[str, ...] = WRITE_ORDER) -> DataFrame:
    """One row per station, property and instant; the last written wins.

    ``max(struct(order..., result))`` picks the winner in one hash
    aggregate with a map-side partial step, so a hot station is reduced
    before the shuffle. Grouping includes the instant, so a station that
    holds a large share of the rows still spreads over many partitions.
    The winner's null result stays null.
    """
    winner = F.max(F.struct(*[F.col(c) for c in order], F.col("result"))).alias("w")
    return (log.select(*OBS_KEY, *order, "result")
            .groupBy(*OBS_KEY).agg(winner)
            .select(*OBS_KEY, F.col("w.result").alias("result")))


def order_observations(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Rows in ascending UTC time within each station before storing.

    Range partitioning on (station, time, ...) keeps each station's rows in
    order across consecutive partitions while splitting a hot station over
    several tasks; a hash partition per station would put it in one task.
    Exact copies (a re-sent batch) share every sort key and could not be
    split, so they are first counted (with a map-side partial aggregate) and
    re-expanded in place after the sort. Repeats are kept.
    """
    keys = [F.col(c) for c in ("provider", "station_key", "phenomenon_time", "property", *WRITE_ORDER)]
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    parted = counted.repartitionByRange(num_partitions, *keys) if num_partitions else counted.repartitionByRange(*keys)
    ordered = parted.sortWithinPartitions(*keys, *[F.col(c) for c in df.columns])
    return (ordered.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .drop("_copies", "_copy"))


def normalize_missing(df: DataFrame, result_col: str = "result") -> DataFrame:
    """Provider missing-value sentinels become null; other text is kept."""
    return df.withColumn(result_col, without_sentinel(F.col("provider"), F.col(result_col)))


def coerce_results(df: DataFrame, type_col: str = "observation_type",
                   result_col: str = "result") -> DataFrame:
    """Typed result columns from raw text and the channel's observation type.

    Measurements give ``result_double`` (leading number of the trimmed text),
    counts give ``result_long`` (that number truncated), other types keep
    ``result_text``. Sentinels are removed first.
    """
    value = without_sentinel(F.col("provider"), F.col(result_col))
    otype = F.coalesce(F.col(type_col), F.lit(profiles.OM_OBSERVATION))
    is_measure = otype == F.lit(profiles.OM_MEASUREMENT)
    is_count = otype == F.lit(profiles.OM_COUNT)
    return (df.withColumn(type_col, otype)
            .withColumn("result_double", F.when(is_measure, leading_number(value)))
            .withColumn("result_long", F.when(is_count, truncated_integer(value)))
            .withColumn("result_text", F.when(~is_measure & ~is_count, value)))


def harmonize(current: DataFrame, names: DataFrame) -> DataFrame:
    """``current`` observations under the shared names and units in ``names``
    (one row per station and property; others are left out). ``value`` is the
    result where the whole text is a finite decimal number, else null."""
    value = finite_number(F.col("result")).alias("value")
    return (current.join(names, ["provider", "station_key", "property"])
            .select("provider", "station_key", "property", "phenomenon_time", "observed_property", "unit_name", "unit_symbol", value))
