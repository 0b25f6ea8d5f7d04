"""Channel matching, allow/block lists and request rendering."""

import json

from meteoloom.operators import channels as ch


def _channels(spark, names):
    rows = [("swob", "S1", i, n) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "provider string, station_key string, ordinal int, name string")
    from pyspark.sql import functions as F
    return df.select("provider", "station_key", "name",
                     F.struct(F.lit(0).alias("file_ordinal"), F.col("ordinal")).alias("pos"))


def test_longest_name_wins_and_first_rule_is_available(spark):
    chans = _channels(spark, ["air_temp", "max_air_temp_pst1hr", "", "pres"])
    props = spark.createDataFrame([("swob", "S1", "max_air_temp_pst1hr"), ("swob", "S1", "air_temp_x"),
                                   ("swob", "S1", "humidity"), ("swob", "S2", "air_temp")],
                                  "provider string, station_key string, property string")
    longest = {r.property + "@" + r.station_key: r.channel for r in ch.match_properties(props, chans).collect()}
    assert longest == {"max_air_temp_pst1hr@S1": "max_air_temp_pst1hr", "air_temp_x@S1": "air_temp",
                       "humidity@S1": None, "air_temp@S2": None}
    first = {r.property: r.channel for r in ch.match_properties(props, chans, "first").collect()
             if r.station_key == "S1"}
    assert first["max_air_temp_pst1hr"] == "air_temp"


def test_matching_is_case_sensitive(spark):
    chans = _channels(spark, ["Temp"])
    props = spark.createDataFrame([("swob", "S1", "temp_1"), ("swob", "S1", "AirTemp")],
                                  "provider string, station_key string, property string")
    got = {r.property: r.channel for r in ch.match_properties(props, chans).collect()}
    assert got == {"temp_1": None, "AirTemp": "Temp"}


def test_allow_list_wins_and_empty_allow_list_keeps_nothing(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",)], "name string")
    names = lambda d: sorted(r.name for r in d.collect())
    assert names(ch.filter_channels(df, allowed=["a"], blocked=["a"])) == ["a"]
    assert names(ch.filter_channels(df, allowed=[])) == []
    assert names(ch.filter_channels(df, blocked=["b"])) == ["a", "c"]
    assert names(ch.filter_channels(df)) == ["a", "b", "c"]
