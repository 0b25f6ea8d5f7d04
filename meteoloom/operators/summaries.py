"""Readings condensed over time: daily summaries, and the spells in which a
sensor delivered nothing usable."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoloom.functions.results import without_sentinel
from meteoloom.operators.observations import latest_observations

SENSOR = ("provider", "station_key", "property")
DIRECTION_UNITS = ("°", "deg")


def daily_summaries(readings: DataFrame) -> DataFrame:
    """Count, extremes, mean and total of each property's ``readings`` (as
    :func:`meteoloom.operators.observations.harmonize` gives them) by UTC day.

    Directions have a mean only: that of the sum of their unit vectors, from 0
    up to 360 degrees, or null if they cancel out.
    """
    turn = F.radians(F.col("value") % 360)
    totals = (readings.groupBy(*SENSOR, F.to_date("phenomenon_time").alias("day"), "observed_property", "unit_symbol")
              .agg(F.count("*").alias("readings"), F.count("value").alias("value_count"), F.min("value").alias("least"),
                   F.max("value").alias("most"), F.avg("value").alias("average"), F.sum("value").alias("sum"),
                   F.sum(F.sin(turn)).alias("east"), F.sum(F.cos(turn)).alias("north")))
    direction = F.coalesce(F.col("unit_symbol").isin(*DIRECTION_UNITS), F.lit(False))
    degrees = F.degrees(F.atan2("east", "north"))
    degrees = F.when(degrees < 0, degrees + 360).otherwise(degrees)
    heading = F.when(F.hypot("east", "north") >= 1e-9, F.when(degrees < 360, degrees).otherwise(0.0))
    return totals.select(*SENSOR, "day", "observed_property", "unit_symbol", "readings", "value_count",
                         F.when(~direction, F.col("least")).alias("minimum"), F.when(~direction, F.col("most")).alias("maximum"),
                         F.when(direction, heading).otherwise(F.col("average")).alias("mean"),
                         F.when(~direction, F.col("sum")).alias("total"))


def sensor_outages(log: DataFrame, shortest: timedelta = timedelta(hours=24), as_of: datetime | None = None) -> DataFrame:
    """Spells of at least ``shortest`` between a sensor's successive usable
    readings (its very first reading counts as one), with the number of
    unusable readings in them. A spell that still lasts at ``as_of``, by default
    the log's latest time, has no end. Later readings don't count.

    Time is cut into slots as long as the shortest outage. No outage fits
    between two readings of one slot, so each slot is first reduced to one row,
    and only those rows of a sensor meet in one task.
    """
    if as_of is None:
        last = log.agg(F.unix_micros(F.max("phenomenon_time"))).first()[0]
    else:
        known = as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)
        last = (known - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
    end, length = F.lit(last).cast("long"), F.lit(shortest // timedelta(microseconds=1))
    at = F.unix_micros("phenomenon_time")
    usable = without_sentinel(F.col("provider"), F.col("result")).isNotNull()
    readings = (latest_observations(log.filter(at <= end))
                .select(*SENSOR, at.alias("at"), (at - F.pmod(at, length)).alias("slot"), usable.alias("usable")))

    slot = Window.partitionBy(*SENSOR, "slot")
    good = F.when(F.col("usable"), F.col("at"))
    bad = ~F.col("usable")
    slots = (readings.withColumn("first", F.min(good).over(slot)).withColumn("last", F.max(good).over(slot))
             .groupBy(*SENSOR, "slot", "first", "last")
             .agg(F.min("at").alias("begin"), F.count_if(bad).alias("missing"),
                  F.count_if(bad & (F.col("at") < F.col("first"))).alias("before"),
                  F.count_if(bad & (F.col("at") > F.col("last"))).alias("after")))

    sensor = Window.partitionBy(*SENSOR).orderBy("slot")
    opens = F.col("first").isNull() & (F.row_number().over(sensor) == 1)   # nothing usable yet
    slots = slots.withColumn("opens", opens).withColumn("so_far", F.sum("missing").over(sensor)).withColumn(
        "in_all", F.sum("missing").over(Window.partitionBy(*SENSOR)))
    marks = (slots.filter(F.col("opens") | F.col("first").isNotNull())
             .withColumn("start", F.when(F.col("opens"), F.col("begin")).otherwise(F.col("last")))
             .withColumn("after", F.when(F.col("opens"), F.col("missing")).otherwise(F.col("after")))
             .withColumn("stop", F.lead("first").over(sensor))
             .withColumn("until", F.coalesce(F.lead(F.col("so_far") - F.col("missing") + F.col("before")).over(sensor), F.col("in_all"))))
    return (marks.filter(F.coalesce("stop", end) - F.col("start") >= length)
            .select(*SENSOR, F.timestamp_micros("start").alias("outage_start"), F.timestamp_micros("stop").alias("outage_end"),
                    (F.col("after") + F.col("until") - F.col("so_far")).alias("missing_readings")))
