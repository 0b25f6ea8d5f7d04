"""Latest-wins reduction, interval parsing, missing values and the
partitioned observation store."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from meteoloom.operators import observations as obs

UTC = dt.timezone.utc
LOG_SCHEMA = ("provider string, station_key string, property string, phenomenon_time timestamp, "
              "result string, batch_id long, file_ordinal long, byte_offset long, line_no long")


def t(h, m=0):
    return dt.datetime(2024, 1, 8, h, m, tzinfo=UTC)


def log_rows(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_last_written_wins_by_full_write_order(spark):
    rows = [
        ("toa5", "A", "Temp", t(1), "1.0", 1, 0, 0, 1),
        ("toa5", "A", "Temp", t(1), "2.0", 1, 0, 10, 1),      # later offset, same batch
        ("toa5", "A", "Temp", t(1), "0.5", 0, 9, 99, 9),      # older batch loses
        ("toa5", "A", "Temp", t(2), None, 3, 0, 0, 1),        # a null winner stays null
        ("toa5", "A", "Temp", t(2), "5.0", 2, 0, 0, 1),
        ("toa5", "A", "Temp", t(3), "7.0", 1, 0, 0, 1),
        ("toa5", "A", "Temp", t(3), "7.0", 1, 0, 0, 1),       # exact repeat
        ("toa5", "A", "Temp", t(4), "8.0", 1, 0, 0, 1),
        ("toa5", "A", "Temp", t(4), "9.0", 1, 0, 0, 2),       # line number breaks the tie
    ]
    got = {(r.phenomenon_time.replace(tzinfo=None), r.result)
           for r in obs.latest_observations(log_rows(spark, rows)).collect()}
    assert got == {(t(1).replace(tzinfo=None), "2.0"), (t(2).replace(tzinfo=None), None),
                   (t(3).replace(tzinfo=None), "7.0"), (t(4).replace(tzinfo=None), "9.0")}


def test_missing_sentinels_become_null(spark):
    df = spark.createDataFrame(
        [("toa5", "NAN"), ("toa5", "1.5"), ("hobo_portal", ""), ("hobo_portal", "-7999"), ("swob", "MSNG"),
         ("toa5", None), ("energy_workbook", "- - -"), ("toa5_archive", " NAN"), ("swob", "NAN")],
        "provider string, result string")
    got = [r.result for r in obs.normalize_missing(df).collect()]
    assert got == [None, "1.5", None, "-7999", None, None, None, " NAN", "NAN"]
