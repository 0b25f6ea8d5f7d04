"""Stations without an offset, repeated column names and fractions, with
expected rows worked out by hand. All stations and readings are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteoloom.functions.results import truncated_integer

DOCS = "doc_id long, provider string, station_key string, uri string, byte_offset long, fetched_at timestamp, content string"
STATIONS = "station_id long, provider string, station_key string, utc_offset string, updated_at timestamp"
FILES = "uri string, headers array<string>"
HEADERS = "provider string, station_key string, file_ordinal int, ordinal int, name string"
NOW = dt.datetime(2024, 2, 1)
LOGGER = '"TOA5","x"\r\n"TIMESTAMP","Temp","Temp"\r\n"TS","C","C"\r\n"","Avg","Avg"\r\n"2024-01-01 07:00:00",9,1\r\n'
PORTAL = "a\nb\nDate\tTemp\tTemp\n-\n01/01/24 07:00:00\t9\t1\n"


def _readings(spark, run, provider, uri, content):
    docs = spark.createDataFrame([(1, provider, "S", uri, 0, NOW, content)], DOCS)
    stations = spark.createDataFrame([(1, provider, "S", None, NOW)], STATIONS)
    return [(r.property, r.phenomenon_time.hour, r.result) for r in run(docs, stations).observations.collect()]


@pytest.mark.parametrize("text, whole", [("0.99999999999", 0), ("-3.99999999999x", -3), (".5", 0), ("-.5", 0), ("1.29e2", 129), ("12.", 12),
                                         ("9223372036854775807.9", 2**63 - 1), ("9223372036854775808", None), ("INF", None), (None, None)])
def test_counts_are_cut_not_rounded(spark, text, whole):
    row = spark.createDataFrame([(text,)], "t string").select(truncated_integer(F.col("t")).alias("n")).first()
    assert row.n == whole
