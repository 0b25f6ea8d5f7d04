"""A station that holds a third of all rows is still spread over many tasks,
and the per-station order still holds."""

import datetime as dt

from pyspark.sql import functions as F

from meteoloom.operators import observations as obs


def test_hot_station_is_split_and_ordered(spark):
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        station = "HOT" if i % 3 == 0 else f"S{i % 50}"
        rows.append((i, "toa5", station, "Temp", start + dt.timedelta(minutes=i), str(i), 1, 0, i, 1))
    log = spark.createDataFrame(rows, "obs_seq long, provider string, station_key string, property string, "
                                      "phenomenon_time timestamp, result string, batch_id long, file_ordinal int, "
                                      "byte_offset long, line_no long")
    ordered = obs.order_observations(log, num_partitions=8).withColumn("part", F.spark_partition_id())
    parts = [r.part for r in ordered.filter(F.col("station_key") == "HOT").select("part").distinct().collect()]
    assert len(parts) > 1
    # within a partition, and across the hot station's consecutive partitions, time only increases
    hot = [(r.part, r.phenomenon_time) for r in ordered.filter(F.col("station_key") == "HOT").collect()]
    assert hot == sorted(hot)
    assert [t for _, t in hot] == sorted(t for _, t in hot)
    assert ordered.count() == 3000


def test_a_third_of_rows_as_copies_of_one_row(spark):
    start = dt.datetime(2024, 1, 1)
    copy = (7, "toa5", "HOT", "Temp", start, "1.0", 1, 0, 0, 1)
    rows = [copy] * 1000 + [(i, "toa5", f"S{i % 7}", "Temp", start + dt.timedelta(minutes=i), str(i), 1, 0, i, 1)
                            for i in range(2000)]
    log = spark.createDataFrame(rows, "obs_seq long, provider string, station_key string, property string, "
                                      "phenomenon_time timestamp, result string, batch_id long, file_ordinal int, "
                                      "byte_offset long, line_no long")
    ordered = obs.order_observations(log, num_partitions=8)
    assert ordered.count() == 3000
    assert ordered.filter(F.col("station_key") == "HOT").count() == 1000
    for station in ("S1", "S5"):
        times = [r.phenomenon_time for r in ordered.filter(F.col("station_key") == station).collect()]
        assert times == sorted(times) and len(times) > 200
