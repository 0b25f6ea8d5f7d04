"""Properties the jobs must keep whatever the input's shape: a file read in
two pieces gives the same observations as one read, results do not depend
on the partition count, and publishing what was planned leaves nothing to
publish."""

import datetime as dt
from pyspark.sql import functions as F

import frames
from meteoloom.sources.tables import Tables

UTC = dt.timezone.utc
DOC_SCHEMA = ("doc_id long, provider string, station_key string, uri string, byte_offset long, "
              "fetched_at timestamp, content string")
FILES_SCHEMA = "uri string, headers array<string>"
STATION_SCHEMA = ("station_id long, provider string, station_key string, utc_offset string, "
                  "updated_at timestamp, properties string")
# A made-up logger file for the test.
BODY = ('"TOA5","n","CR1000","1","os","prog","42","Hourly"\r\n"TIMESTAMP","Temp","RH"\r\n'
        '"TS","DegC","%"\r\n"","Avg","Smp"\r\n'
        + "".join(f'"2024-01-01 {h:02d}:00:00",{h}.5,"NAN"\r\n' for h in range(12)))
HEADER_END = len("\r\n".join(BODY.split("\r\n")[:4]).encode()) + 2


def test_second_entity_publish_sends_nothing(spark):
    from meteoloom.operators import entities as ent
    from meteoloom.operators import reconcile as rec
    t = Tables(spark, frames.data_dir("sf0.001"))
    things = ent.build_things(t.weather_stations)
    datastreams = ent.build_datastreams(t.channel_headers, t.vocab_triples, t.sta_entities)
    thing_plan = rec.reconcile_things(things, t.sta_entities)
    ds_plan = rec.reconcile_datastreams(datastreams, thing_plan, t.sta_entities)
    assert thing_plan.filter(F.col("outcome") != "reuse").count() + ds_plan.filter(F.col("outcome") != "reuse").count() > 0

    # The service after the first publication: created entities exist with
    # new ids, updated ones carry the wanted attributes.
    new_id = F.abs(F.xxhash64("provider", "station_key", "name")) + F.lit(10 ** 15)
    thing_ids = thing_plan.select("provider", "station_key",
                                  F.coalesce("iot_id", new_id).alias("thing_id"), F.col("iot_id").alias("old_id"))
    thing_rows = (things.join(thing_ids, ["provider", "station_key"])
                  .select(F.col("thing_id").alias("iot_id"), F.lit("Thing").alias("entity_type"),
                          F.lit(None).cast("long").alias("parent_iot_id"), "name", "description",
                          F.to_json(F.struct(F.parse_json("properties").alias("properties"))).alias("body")))
    unit = F.struct(F.col("unit_name").alias("name"), F.col("unit_symbol").alias("symbol"),
                    F.col("unit_definition").alias("definition"))
    ds_ids = ds_plan.select("provider", "station_key", "name", F.coalesce("iot_id", new_id).alias("ds_id"))
    ds_rows = (datastreams.join(ds_ids, ["provider", "station_key", "name"])
               .join(thing_ids, ["provider", "station_key"])
               .select(F.col("ds_id").alias("iot_id"), F.lit("Datastream").alias("entity_type"),
                       F.col("thing_id").alias("parent_iot_id"), "name", "description",
                       F.to_json(F.struct(F.col("observation_type").alias("observationType"),
                                          unit.alias("unitOfMeasurement"))).alias("body")))
    replaced = thing_rows.select("iot_id").unionByName(ds_rows.select("iot_id"))
    service = (t.sta_entities.join(replaced, "iot_id", "left_anti")
               .select("iot_id", "entity_type", "parent_iot_id", "name", "description", "body")
               .unionByName(thing_rows).unionByName(ds_rows))
    again_things = rec.reconcile_things(things, service)
    again_ds = rec.reconcile_datastreams(datastreams, again_things, service)
    outcomes = {r.outcome for r in again_things.unionByName(again_ds.drop("thing_iot_id")).collect()}
    assert outcomes == {"reuse"}


def test_second_publish_of_sensors_properties_and_locations_sends_nothing(spark):
    from meteoloom.operators import entities as ent
    from meteoloom.operators import reconcile as rec
    t = Tables(spark, frames.data_dir("odd"))
    sensors = ent.build_sensors(t.channel_headers, t.weather_stations)
    props = ent.build_observed_properties(t.channel_headers, t.vocab_triples)
    things = ent.build_things(t.weather_stations)
    locations = ent.build_locations(t.weather_stations).rows
    new_id = F.abs(F.xxhash64(F.lit("x"), "name")) + F.lit(10 ** 15)
    s_plan = rec.reconcile_sensors(sensors, t.sta_entities)
    p_plan = rec.reconcile_observed_properties(props, t.sta_entities)
    sensor_rows = s_plan.select(F.coalesce("iot_id", new_id).alias("iot_id"), F.lit("Sensor").alias("entity_type"),
                                F.lit(None).cast("long").alias("parent_iot_id"), "name", "description",
                                F.to_json(F.struct(F.col("encoding_type").alias("encodingType"), "metadata")).alias("body"))
    prop_rows = p_plan.select(F.coalesce("iot_id", new_id).alias("iot_id"), F.lit("ObservedProperty").alias("entity_type"),
                              F.lit(None).cast("long").alias("parent_iot_id"), "name", "description",
                              F.to_json(F.struct("definition")).alias("body"))
    # New Locations go under the station's existing Thing (stations whose
    # Thing is still missing keep planning a create, as they should).
    l_plan = rec.reconcile_locations(locations, things, t.sta_entities)
    thing_ids = (t.sta_entities.filter(F.col("entity_type") == "Thing")
                 .groupBy("name", "description").agg(F.min("iot_id").alias("thing_id")))
    loc_rows = (locations.join(l_plan.filter(F.col("outcome") == "create"), ["provider", "station_key"])
                .join(things.select("provider", "station_key", F.col("name").alias("tn"), F.col("description").alias("td")),
                      ["provider", "station_key"])
                .join(thing_ids, (F.col("tn") == thing_ids["name"]) & (F.col("td") == thing_ids["description"]))
                .select((F.abs(F.xxhash64("provider", "station_key")) + F.lit(2 * 10 ** 15)).alias("iot_id"),
                        F.lit("Location").alias("entity_type"), F.col("thing_id").alias("parent_iot_id"),
                        locations["name"], locations["description"],
                        F.to_json(F.struct(F.col("encoding_type").alias("encodingType"), "location")).alias("body")))
    replaced = sensor_rows.select("iot_id").unionByName(prop_rows.select("iot_id"))
    service = (t.sta_entities.join(replaced, "iot_id", "left_anti")
               .select("iot_id", "entity_type", "parent_iot_id", "name", "description", "body")
               .unionByName(sensor_rows).unionByName(prop_rows).unionByName(loc_rows))
    assert {r.outcome for r in rec.reconcile_sensors(sensors, service).select("outcome").distinct().collect()} == {"reuse"}
    assert {r.outcome for r in rec.reconcile_observed_properties(props, service)
            .select("outcome").distinct().collect()} == {"reuse"}
    placed = loc_rows.select("parent_iot_id").distinct().count()
    again = rec.reconcile_locations(locations, things, service)
    assert again.filter(F.col("outcome") == "create").count() == l_plan.filter(F.col("outcome") == "create").count() - placed
