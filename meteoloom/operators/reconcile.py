"""Diff joins between wanted entities and what the service already holds.

Each wanted row is matched on its natural key; the first match (smallest
``iot_id``) decides between reusing it and updating it. Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoloom.functions.results import json_equal

STATION = ("provider", "station_key")

_UNIT_SCHEMA = "struct<name:string,symbol:string,definition:string>"
_DS_BODY = f"struct<observationType:string,unitOfMeasurement:{_UNIT_SCHEMA}>"
_LOC_BODY = "struct<encodingType:string,location:struct<type:string,coordinates:array<double>>>"


def _first_by_key(existing: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Smallest-``iot_id`` row per key, carrying ``payload`` columns."""
    best = F.min(F.struct("iot_id", *payload)).alias("m")
    return existing.groupBy(*keys).agg(best).select(*keys, *[F.col(f"m.{c}").alias(c) for c in ["iot_id", *payload]])


def canonical_json(text):
    """JSON text with object keys sorted, for order-insensitive comparison."""
    return F.to_json(F.try_parse_json(text))


def reconcile_things(things: DataFrame, entities: DataFrame) -> DataFrame:
    """create / update / reuse for each wanted Thing (matched on name and
    description; properties compared as JSON, key order ignored)."""
    existing = (entities.filter(F.col("entity_type") == "Thing")
                .select("iot_id", "name", "description",
                        F.get_json_object("body", "$.properties").alias("ex_properties")))
    first = _first_by_key(existing, ["name", "description"], ["ex_properties"])
    j = things.join(first, ["name", "description"], "left")
    same = F.coalesce(canonical_json(F.col("properties")) == canonical_json(F.col("ex_properties")), F.lit(False))
    outcome = F.when(F.col("iot_id").isNull(), "create").when(same, "reuse").otherwise("update")
    return j.select(F.lit("Thing").alias("entity_type"), *STATION, "name", outcome.alias("outcome"), "iot_id")


def reconcile_datastreams(datastreams: DataFrame, thing_plan: DataFrame, entities: DataFrame) -> DataFrame:
    """create / update / reuse for each wanted Datastream, matched among the
    Datastreams of its station's matched Thing on name and description.
    Only observationType and unitOfMeasurement are compared, not links."""
    body = F.from_json("body", _DS_BODY)
    existing = (entities.filter(F.col("entity_type") == "Datastream")
                .select("iot_id", F.col("parent_iot_id").alias("thing_iot_id"), "name", "description",
                        body.observationType.alias("ex_type"), body.unitOfMeasurement.alias("ex_unit")))
    first = _first_by_key(existing, ["thing_iot_id", "name", "description"], ["ex_type", "ex_unit"])
    things = thing_plan.select(*STATION, F.col("iot_id").alias("thing_iot_id"))
    wanted = datastreams.join(things, list(STATION), "left")
    j = wanted.join(first, ["thing_iot_id", "name", "description"], "left")
    unit = F.struct(F.col("unit_name").alias("name"), F.col("unit_symbol").alias("symbol"),
                    F.col("unit_definition").alias("definition"))
    same = (F.col("observation_type").eqNullSafe(F.col("ex_type"))
            & F.coalesce(F.to_json(unit) == F.to_json(F.col("ex_unit")), F.lit(False)))
    outcome = F.when(F.col("iot_id").isNull(), "create").when(same, "reuse").otherwise("update")
    return j.select(F.lit("Datastream").alias("entity_type"), *STATION, "name", outcome.alias("outcome"),
                    "iot_id", "thing_iot_id")


def reconcile_locations(locations: DataFrame, things: DataFrame, entities: DataFrame) -> DataFrame:
    """reuse an equal Location of the station's Thing (any of them, smallest
    id), else create anew; a changed Location is never patched, so the
    service keeps the station's location history."""
    thing_ids = (entities.filter(F.col("entity_type") == "Thing")
                 .select(F.col("iot_id").alias("thing_iot_id"), "name", "description"))
    station_things = things.select(*STATION, "name", "description").join(thing_ids, ["name", "description"])
    body = F.from_json("body", _LOC_BODY)
    existing = (entities.filter(F.col("entity_type") == "Location")
                .select("iot_id", F.col("parent_iot_id").alias("thing_iot_id"),
                        F.col("name").alias("ex_name"), F.col("description").alias("ex_description"),
                        body.encodingType.alias("ex_encoding"), body.location.alias("ex_location")))
    cands = station_things.select(*STATION, "thing_iot_id").join(existing, "thing_iot_id")
    w = locations.alias("w")
    c = cands.alias("c")
    equal = ((F.col("w.provider") == F.col("c.provider")) & (F.col("w.station_key") == F.col("c.station_key"))
             & (F.col("w.name") == F.col("c.ex_name")) & (F.col("w.description") == F.col("c.ex_description"))
             & (F.col("w.encoding_type") == F.col("c.ex_encoding"))
             & (F.col("w.location.type") == F.col("c.ex_location.type"))
             & (F.col("w.location.coordinates") == F.col("c.ex_location.coordinates")))
    hits = (w.join(c, equal).groupBy(F.col("w.provider").alias("provider"), F.col("w.station_key").alias("station_key"))
            .agg(F.min("c.iot_id").alias("iot_id")))
    out = locations.select(*STATION).join(hits, list(STATION), "left")
    return out.select(*STATION, F.when(F.col("iot_id").isNull(), "create").otherwise("reuse").alias("outcome"), "iot_id")


def first_existing_observations(sta_observations: DataFrame) -> DataFrame:
    """The first (smallest id) service observation per Datastream and instant."""
    return _first_by_key(sta_observations.select("iot_id", "datastream_iot_id", "phenomenon_time", "result", "result_time"),
                         ["datastream_iot_id", "phenomenon_time"], ["result", "result_time"]
                         ).withColumnRenamed("iot_id", "existing_iot_id") \
                          .withColumnRenamed("result", "existing_result") \
                          .withColumnRenamed("result_time", "existing_result_time")


def reconcile_observations(wanted: DataFrame, sta_observations: DataFrame) -> DataFrame:
    """created / updated / reused for each wanted observation.

    ``wanted`` has ``datastream_iot_id``, ``phenomenon_time``, ``result_time``
    (timestamp) and ``result_json``. This is a fact-to-fact join on
    (Datastream, instant); both sides are shuffled on that high-cardinality
    key, so a hot station does not concentrate in one task.
    """
    return diff_observations(wanted, first_existing_observations(sta_observations))


def diff_observations(wanted: DataFrame, first: DataFrame) -> DataFrame:
    """created / updated / reused against one known service observation per
    (Datastream, instant): ``first`` has ``existing_iot_id``,
    ``existing_result`` and ``existing_result_time``."""
    j = wanted.join(first, ["datastream_iot_id", "phenomenon_time"], "left")
    same = json_equal(F.col("result_json"), F.col("existing_result")) & \
        F.coalesce(F.col("result_time") == F.col("existing_result_time"), F.lit(False))
    known = F.col("existing_iot_id").isNotNull() | F.col("existing_result").isNotNull()
    outcome = (F.when(~known, F.lit("created"))
               .when(same, F.lit("reused")).otherwise(F.lit("updated")))
    return j.withColumn("outcome", outcome)


def reconcile_sensors(sensors: DataFrame, entities: DataFrame) -> DataFrame:
    """create / update / reuse for each wanted Sensor, matched across the
    service on name and description; encodingType and metadata compared."""
    existing = (entities.filter(F.col("entity_type") == "Sensor")
                .select("iot_id", "name", "description",
                        F.get_json_object("body", "$.encodingType").alias("ex_encoding"),
                        F.get_json_object("body", "$.metadata").alias("ex_metadata")))
    first = _first_by_key(existing, ["name", "description"], ["ex_encoding", "ex_metadata"])
    j = sensors.join(first, ["name", "description"], "left")
    same = (F.col("encoding_type").eqNullSafe(F.col("ex_encoding"))
            & F.col("metadata").eqNullSafe(F.col("ex_metadata")))
    outcome = F.when(F.col("iot_id").isNull(), "create").when(same, "reuse").otherwise("update")
    return j.withColumn("outcome", outcome)


def reconcile_observed_properties(props: DataFrame, entities: DataFrame) -> DataFrame:
    """create / update / reuse for each wanted ObservedProperty, matched on
    name alone; description and definition compared."""
    existing = (entities.filter(F.col("entity_type") == "ObservedProperty")
                .select("iot_id", "name", F.col("description").alias("ex_description"),
                        F.get_json_object("body", "$.definition").alias("ex_definition")))
    first = _first_by_key(existing, ["name"], ["ex_description", "ex_definition"])
    j = props.join(first, ["name"], "left")
    same = (F.col("description").eqNullSafe(F.col("ex_description"))
            & F.col("definition").eqNullSafe(F.col("ex_definition")))
    outcome = F.when(F.col("iot_id").isNull(), "create").when(same, "reuse").otherwise("update")
    return j.withColumn("outcome", outcome)


def unsound_observations(held: DataFrame, routed: DataFrame) -> DataFrame:
    """Service observations that are a ``duplicate`` of one with a smaller id
    for the same Datastream and instant (``kept_iot_id``), or an ``orphan``:
    the first of their instant, but with no ``routed`` current reading."""
    instant = ["datastream_iot_id", "phenomenon_time"]
    first = held.groupBy(*instant).agg(F.min("iot_id").alias("first"))
    backed = routed.filter(F.col("datastream_iot_id").isNotNull()).select(*instant).distinct().withColumn("backed", F.lit(True))
    known = first.join(backed, instant, "left")
    copy = F.col("iot_id") > F.col("first")
    return (held.join(known, instant).filter(copy | F.col("backed").isNull())
            .select("iot_id", *instant, F.when(copy, "duplicate").otherwise("orphan").alias("finding"),
                    F.when(copy, F.col("first")).alias("kept_iot_id")))
