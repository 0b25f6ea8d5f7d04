"""The analysis table, the audit of the service's observations and fetched
bulletins, on rows made up for the test."""

import datetime as dt

from meteoloom.operators.observations import harmonize
from meteoloom.operators.reconcile import unsound_observations

NOON = dt.datetime(2024, 1, 1, 12)
BODY = ('<x:c xmlns:x="x" xmlns:om="om"><om:member><om:Observation><om:metadata><set><identification-elements><element name="date_tm" '
        'value="2024-01-01T12:00:00.000Z"/></identification-elements></set></om:metadata><om:result><elements>{}</elements></om:result>'
        '</om:Observation></om:member></x:c>')


def test_only_whole_finite_numbers_are_values(spark):
    texts = {"12.5": 12.5, " -7999 ": -7999.0, "1.2e3": 1200.0, ".5": 0.5, "+3.": 3.0, "12.5d": None, "7.9.1": None, "INF": None, "1e999": None,
             "": None, "１２": None, "2024-01-01": None, "5\n": None, "NaN": None}
    current = spark.createDataFrame([("toa5", "S", "T", NOON + dt.timedelta(hours=i), text) for i, text in enumerate([*texts, None])]
                                    + [("toa5", "S", "unknown", NOON, "1")],
                                    "provider string, station_key string, property string, phenomenon_time timestamp, result string")
    names = spark.createDataFrame([("toa5", "S", "T", "Air temperature", "degree Celsius", "°C")],
                                  "provider string, station_key string, property string, observed_property string, unit_name string, unit_symbol string")
    got = harmonize(current, names).orderBy("phenomenon_time").collect()
    assert [row.value for row in got] == [*texts.values(), None] and {row.observed_property for row in got} == {"Air temperature"}


def test_copies_and_orphans_are_found(spark):
    later = NOON + dt.timedelta(microseconds=1)
    held = spark.createDataFrame([(5, 1, NOON), (3, 1, NOON), (9, 1, NOON), (4, 1, later), (8, 1, later), (6, 2, NOON)],
                                 "iot_id long, datastream_iot_id long, phenomenon_time timestamp")
    routed = spark.createDataFrame([(1, NOON), (1, NOON), (None, later)], "datastream_iot_id long, phenomenon_time timestamp")
    got = {(row.iot_id, row.finding, row.kept_iot_id) for row in unsound_observations(held, routed).collect()}
    assert got == {(5, "duplicate", 3), (9, "duplicate", 3), (8, "duplicate", 4), (4, "orphan", None), (6, "orphan", None)}
