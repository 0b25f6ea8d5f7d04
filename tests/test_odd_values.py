"""Odd cell text, lines and bodies (made up for these tests) lose no other row."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meteoloom.functions import profiles
from meteoloom.functions.results import result_json, truncated_integer
from meteoloom.sources import logger
from meteoloom.streaming import tail


def test_only_whole_numbers_are_published_as_numbers(spark):
    wanted = {"12.5": "12.5", " 7 ": "7.0", "12.5d": '"12.5d"', "7.9.1": '"7.9.1"', "2024-01-01": '"2024-01-01"',
              "ERR": '"ERR"', "INF": '"INF"', "1e999": '"1e999"', None: "null"}
    rows = spark.createDataFrame([(v,) for v in wanted], "v string")
    got = rows.select("v", result_json(F.col("v"), F.lit(profiles.OM_MEASUREMENT)).alias("j")).collect()
    assert {r.v: r.j for r in got} == wanted
    coerced = rows.select("v", result_json(F.col("v"), F.lit(profiles.OM_MEASUREMENT), True).alias("j")).collect()
    assert {r.v: r.j for r in coerced} == wanted | {"12.5d": "12.5", "7.9.1": "7.9", "2024-01-01": "2024.0",
                                                    "ERR": "null", "INF": "null", "1e999": "null"}


def test_counts_keep_every_digit(spark):
    values = {"9007199254740993": 9007199254740993, "-3.9": -3, "1e30": None, "x": None}
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    assert {r.v: r.n for r in rows.select("v", truncated_integer(F.col("v")).alias("n")).collect()} == values
    sent = rows.select("v", result_json(F.col("v"), F.lit(profiles.OM_COUNT)).alias("j")).collect()
    assert {r.v: r.j for r in sent} == {"9007199254740993": "9007199254740993", "-3.9": "-3", "1e30": '"1e30"', "x": '"x"'}


def test_an_empty_logger_body_is_not_whole(spark):
    docs = spark.createDataFrame([(1, "toa5", "s", "u", 0, datetime(2024, 1, 1), ""), (2, "toa5", "s", "u", 0, datetime(2024, 1, 1), "TOA5,a\n")],
                                 "doc_id long, provider string, station_key string, uri string, byte_offset long, fetched_at timestamp, content string")
    assert {r.doc_id: r.whole for r in logger.logger_documents(docs).collect()} == {1: False, 2: True}


@pytest.mark.parametrize("status, body", [(206, b"b\nc\n"), (200, b"a\nb\nc\n")])
def test_tail_reads_its_range_even_if_the_host_ignores_it(monkeypatch, status, body):
    class Host:
        def fetch(self, *_):
            return status, body, None, None
    monkeypatch.setattr(tail, "_transport", lambda options: Host())
    reader = tail.GrowingFilesReader({"files": json.dumps(["u"])})
    assert [line[3] for line in reader.read(tail.FileRange("u", 2, 6))] == ["b", "c"]


def test_tail_fails_rather_than_skip_unread_bytes(monkeypatch):
    class Host:
        def fetch(self, *_):
            return 503, b"", None, None
    monkeypatch.setattr(tail, "_transport", lambda options: Host())
    with pytest.raises(OSError):
        list(tail.GrowingFilesReader({"files": "[]"}).read(tail.FileRange("u", 2, 6)))
