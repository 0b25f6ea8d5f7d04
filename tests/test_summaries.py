"""Daily summaries and sensor outages, on rows made up for the test."""

import datetime as dt
import math
import random

from meteoloom.operators.summaries import daily_summaries, sensor_outages

DAY = dt.datetime(2024, 1, 1)
HOUR = dt.timedelta(hours=1)


def test_directions_are_averaged_as_directions(spark):
    values = {"wind": ("°", [350.0, 20.0]), "still": ("deg", [0.0, 180.0]), "north": ("°", [360.0, 0.0]), "west": ("deg", [-90.0]),
              "air": ("°C", [1.0, None, 4.0]), "none": ("m", [None]), "bare": (None, [2.0])}
    rows = [("toa5", "S", name, DAY + k * HOUR, name.upper(), "", unit, value)
            for name, (unit, own) in values.items() for k, value in enumerate(own)]
    rows.append(("toa5", "S", "air", DAY + 24 * HOUR, "AIR", "", "°C", 9.0))
    got = daily_summaries(spark.createDataFrame(rows, (
        "provider string, station_key string, property string, phenomenon_time timestamp, observed_property string, "
        "unit_name string, unit_symbol string, value double"))).collect()
    found = {(r.property, r.day.day): (r.readings, r.value_count, r.minimum, r.maximum, r.mean and round(r.mean, 9) % 360, r.total) for r in got}
    assert found == {("wind", 1): (2, 2, None, None, 5.0, None), ("still", 1): (2, 2, None, None, None, None),
                     ("north", 1): (2, 2, None, None, 0.0, None), ("west", 1): (1, 1, None, None, 270.0, None),
                     ("air", 1): (3, 2, 1.0, 4.0, 2.5, 5.0), ("air", 2): (1, 1, 9.0, 9.0, 9.0, 9.0),
                     ("none", 1): (1, 0, None, None, None, None), ("bare", 1): (1, 1, 2.0, 2.0, 2.0, 2.0)}
    assert all(r.mean is None or 0 <= r.mean < 360 for r in got if r.property != "air")
    assert math.isclose(next(r.mean for r in got if r.property == "wind"), 5.0)


def outages_one_by_one(readings, shortest, as_of):
    """The same outages from a walk over each sensor's readings in turn."""
    sensors = {}
    for sensor, at, usable in readings:
        if at <= as_of:
            sensors.setdefault(sensor, {})[at] = usable
    found = set()
    for sensor, own in sensors.items():
        marks = [at for k, at in enumerate(sorted(own)) if own[at] or k == 0]
        for start, end in zip(marks, [*marks[1:], None]):
            if (end or as_of) - start >= shortest:
                found.add((sensor, start, end, sum(not usable and start <= at <= (end or as_of) for at, usable in own.items())))
    return found


def test_outages_equal_a_walk_over_each_sensor(spark):
    draw = random.Random(7)
    readings = [(f"p{sensor}", DAY + draw.randrange(240) * HOUR / 2, draw.random() < chance)
                for sensor, chance in enumerate([0.05, 0.3, 0.9, 0.0, 1.0] * 6) for _ in range(draw.choice([1, 4, 30]))]
    readings = list({(sensor, at): (sensor, at, usable) for sensor, at, usable in readings}.values())
    readings += [("edge", DAY, True), ("edge", DAY + 24 * HOUR, True), ("edge", DAY + 48 * HOUR - dt.timedelta(microseconds=1), True)]
    log = spark.createDataFrame([(0, 0, 0, k, "toa5", "S", sensor, at, "ERR" if usable else None)
                                 for k, (sensor, at, usable) in enumerate(readings)],
                                "batch_id int, file_ordinal int, byte_offset int, line_no int, provider string, station_key string, "
                                "property string, phenomenon_time timestamp, result string")
    log = log.union(log).repartition(5)   # repeated rows change nothing
    for hours, as_of in ((24, None), (7, DAY + 60 * HOUR), (1, None)):
        got = sensor_outages(log, hours * HOUR, as_of).collect()
        wanted = outages_one_by_one(readings, hours * HOUR, as_of or max(at for _, at, _ in readings))
        assert len(got) == len(wanted) > 20
        assert {(r.property, r.outage_start, r.outage_end, r.missing_readings) for r in got} == wanted


def test_nothing_logged_has_no_outages(spark, small_root):
    log = spark.read.parquet(f"{small_root}/observation_log.parquet").limit(0)
    assert sensor_outages(log).count() == 0
