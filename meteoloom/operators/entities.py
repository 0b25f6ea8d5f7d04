"""Sensor-service entities wanted for the stations: Things, Locations,
Sensors, ObservedProperties and Datastreams, plus links to the entities the
service already holds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoloom.functions import profiles
from meteoloom.functions.text import space_suffixes
from meteoloom.operators.channels import station_channels
from meteoloom.operators.stations import latest_stations
from meteoloom.operators.vocabulary import build_vocabulary, channel_vocabulary, lookup_unit, provider_channels

STATION = ("provider", "station_key")


def _titles(df: DataFrame) -> DataFrame:
    return (df.withColumn("name", profiles.station_name(F.col("provider"), F.col("station_key")))
            .withColumn("description", profiles.station_description(F.col("provider"), F.col("station_key"))))


def thing_properties(provider, station_key, properties):
    """The station's properties object with ``provider`` and ``station_id``
    set; other keys, nested values included, pass through unchanged."""
    parsed = F.coalesce(F.from_json(properties, "map<string,variant>"), F.create_map().cast("map<string,variant>"))
    kept = F.map_filter(parsed, lambda k, v: ~k.isin("provider", "station_id"))
    ids = F.create_map(F.lit("provider"), provider.cast("variant"), F.lit("station_id"), station_key.cast("variant"))
    return F.to_json(F.map_concat(kept, ids))


def build_things(stations: DataFrame) -> DataFrame:
    """The Thing wanted for each station."""
    s = _titles(latest_stations(stations).drop("name", "description"))
    return s.select(*STATION, "name", "description",
                    thing_properties(F.col("provider"), F.col("station_key"), F.col("properties")).alias("properties"))


@dataclass
class Locations:
    rows: DataFrame     # wanted Locations
    errors: DataFrame   # stations without coordinates


def build_locations(stations: DataFrame) -> Locations:
    """GeoJSON Point Location ``[longitude, latitude]`` for each station that
    has a position; the others are reported."""
    s = _titles(latest_stations(stations).drop("name", "description"))
    has_pos = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    point = F.struct(F.lit("Point").alias("type"),
                     F.array(F.col("longitude"), F.col("latitude")).alias("coordinates"))
    rows = s.filter(has_pos).select(*STATION, "name", "description",
                                    F.lit(profiles.LOCATION_ENCODING).alias("encoding_type"), point.alias("location"))
    errors = s.filter(~has_pos).select(*STATION, F.lit("no_coordinates").alias("rule"))
    return Locations(rows, errors)


def _channels_with_names(headers: DataFrame) -> DataFrame:
    ch = station_channels(headers).select(*STATION, F.col("name").alias("channel"), "pos")
    return (ch.withColumn("ds_name", profiles.datastream_name(F.col("provider"), F.col("station_key"), F.col("channel")))
            .withColumn("ds_description", profiles.datastream_description(F.col("provider"), F.col("station_key"), F.col("channel"))))


def build_sensors(headers: DataFrame, stations: DataFrame, full_description: bool = False) -> DataFrame:
    """One Sensor per station channel, named after its Datastream. Its
    description is its name, or with ``full_description`` the Datastream's
    description, which Sensors already on a service have."""
    procedures = latest_stations(stations).select(*STATION, "procedure_url")
    ch = _channels_with_names(headers).join(procedures, list(STATION), "left")
    return ch.select(*STATION, "channel",
                     F.concat(F.col("ds_name"), F.lit(" Sensor")).alias("name"),
                     F.concat(F.col("ds_description" if full_description else "ds_name"), F.lit(" Sensor")).alias("description"),
                     F.lit(profiles.SENSOR_ENCODING).alias("encoding_type"),
                     F.coalesce(F.col("procedure_url"), F.lit(profiles.UNKNOWN_PROCEDURE)).alias("metadata"))


def observed_property_names(headers: DataFrame, triples: DataFrame) -> DataFrame:
    """``(provider, channel)`` -> the ObservedProperty it maps to.

    Mapped channels take the canonical label, definition and description;
    others use their own name with an ``http://example.org/{name}`` definition.
    """
    v = channel_vocabulary(provider_channels(headers), build_vocabulary(triples))
    mapped = F.col("property_subject").isNotNull()
    return v.select(
        "provider", "channel",
        F.when(mapped, F.coalesce(F.col("property_name"), F.col("channel"))).otherwise(F.col("channel")).alias("name"),
        F.when(mapped, F.col("property_definition"))
        .otherwise(F.concat(F.lit(profiles.PROPERTY_DEFINITION_BASE), F.col("channel"))).alias("definition"),
        F.when(mapped, F.col("property_description")).otherwise(F.col("channel")).alias("description"))


def build_observed_properties(headers: DataFrame, triples: DataFrame) -> DataFrame:
    """One ObservedProperty per resulting name, shared across stations; when
    names collide the smallest (definition, description) wins."""
    named = observed_property_names(headers, triples)
    best = F.min(F.struct("definition", "description")).alias("b")
    return named.groupBy("name").agg(best).select("name", "b.definition", "b.description")


def build_datastreams(headers: DataFrame, triples: DataFrame, entities: DataFrame) -> DataFrame:
    """The Datastream wanted for each station channel, with unit, observation
    type, ObservedProperty name and the existing Sensor's id."""
    ch = _channels_with_names(headers)
    units = lookup_unit(headers, triples)
    props = observed_property_names(headers, triples).select("provider", "channel", F.col("name").alias("observed_property"))
    sensors = (entities.filter(F.col("entity_type") == "Sensor")
               .groupBy(F.col("name").alias("sensor_name")).agg(F.min("iot_id").alias("sensor_iot_id")))
    out = (ch.join(units, ["provider", "channel"], "left")
           .join(props, ["provider", "channel"], "left")
           .withColumn("sensor_name", F.concat(F.col("ds_name"), F.lit(" Sensor")))
           .join(sensors, "sensor_name", "left"))
    return out.select(*STATION, "channel", F.col("ds_name").alias("name"),
                      F.col("ds_description").alias("description"),
                      "unit_name", "unit_symbol", "unit_definition", "observation_type",
                      "observed_property", "sensor_iot_id")


# ---------------------------------------------------------------- links

def thing_keys(entities: DataFrame) -> DataFrame:
    """``(thing_iot_id, station_key)`` for every tail of a Thing's
    description that follows a space: a Thing belongs to station ``k`` when
    its description ends in ``" {k}"``."""
    things = entities.filter(F.col("entity_type") == "Thing")
    return things.select(F.col("iot_id").alias("thing_iot_id"),
                         F.explode(space_suffixes(F.col("description"))).alias("station_key"))


def datastream_keys(entities: DataFrame) -> DataFrame:
    """``(datastream_iot_id, thing_iot_id, tail)`` for every tail of a
    Datastream's name that follows a space."""
    ds = entities.filter(F.col("entity_type") == "Datastream")
    return ds.select(F.col("iot_id").alias("datastream_iot_id"), F.col("parent_iot_id").alias("thing_iot_id"),
                     F.explode(space_suffixes(F.col("name"))).alias("name_tail"))


def attach_links(headers: DataFrame, entities: DataFrame) -> DataFrame:
    """Existing Thing of each station (smallest id whose description ends in
    the key) and that Thing's Datastream for each channel."""
    ch = station_channels(headers).select(*STATION, F.col("name").alias("channel"))
    things = thing_keys(entities).groupBy("station_key").agg(F.min("thing_iot_id").alias("thing_iot_id"))
    ds = datastream_keys(entities)
    with_thing = ch.join(things, "station_key", "left")
    cand = (with_thing.join(ds, (with_thing.thing_iot_id == ds.thing_iot_id)
                            & (ds.name_tail == F.concat(with_thing.station_key, F.lit(" "), with_thing.channel)), "left")
            .groupBy(with_thing.provider, with_thing.station_key, with_thing.channel, with_thing.thing_iot_id)
            .agg(F.min(ds.datastream_iot_id).alias("datastream_iot_id")))
    return cand.select("provider", "station_key", "channel", "thing_iot_id", "datastream_iot_id")


def datastream_links(channels: DataFrame, entities: DataFrame) -> DataFrame:
    """``(provider, station_key, channel, datastream_iot_id)``: the smallest
    Datastream whose parent Thing's description ends in ``" {key}"`` and whose
    name ends in ``" {key} {channel}"``."""
    things = thing_keys(entities)
    ds = datastream_keys(entities)
    keyed = channels.select(*STATION, "channel").distinct().join(things, "station_key")
    hit = keyed.join(ds, (keyed.thing_iot_id == ds.thing_iot_id)
                     & (ds.name_tail == F.concat(keyed.station_key, F.lit(" "), keyed.channel)))
    return (hit.groupBy(keyed.provider, keyed.station_key, keyed.channel)
            .agg(F.min(ds.datastream_iot_id).alias("datastream_iot_id")))


# ---------------------------------------------------------------- audits

def audit_entities(stations: DataFrame, headers: DataFrame, triples: DataFrame,
                   max_length: int = 255) -> DataFrame:
    """Problems to fix before publishing: long names, empty property fields,
    stations without coordinates or without any channel."""
    things = build_things(stations)
    station_subject = F.concat(F.col("provider"), F.lit(":"), F.col("station_key"))
    long_things = (things.filter((F.length("name") > max_length) | (F.length("description") > max_length))
                   .select(station_subject.alias("subject"), F.lit("long_value").alias("rule"), F.lit("warning").alias("severity")))
    props = build_observed_properties(headers, triples)
    long_props = (props.filter((F.length("name") > max_length) | (F.length("description") > max_length))
                  .select(F.col("name").alias("subject"), F.lit("long_value").alias("rule"), F.lit("warning").alias("severity")))
    empty = (props.filter((F.col("name") == "") | (F.col("description") == "") | (F.col("definition") == ""))
             .select(F.col("name").alias("subject"), F.lit("empty_field").alias("rule"), F.lit("warning").alias("severity")))
    latest = latest_stations(stations)
    no_pos = (latest.filter(F.col("latitude").isNull() | F.col("longitude").isNull())
              .select(station_subject.alias("subject"), F.lit("no_coordinates").alias("rule"), F.lit("error").alias("severity")))
    with_channels = station_channels(headers).select(*STATION).distinct()
    no_meta = (latest.join(with_channels, list(STATION), "left_anti")
               .select(station_subject.alias("subject"), F.lit("no_metadata").alias("rule"), F.lit("error").alias("severity")))
    return long_things.unionByName(long_props).unionByName(empty).unionByName(no_pos).unionByName(no_meta).distinct()
