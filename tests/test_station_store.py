"""Station records agree with what each provider's discovery finds, and edits
by hand outlast later runs."""

import uuid

import frames
from pyspark.sql import functions as F

from meteoloom.plans import jobs

DISCOVERED = ("logger", "archive", "portal", "bulletin", "workbook")


def test_every_discovered_station_has_one_record(spark, scratch):
    root = frames.data_dir("sf0.01")
    path = f"{scratch}/{uuid.uuid4().hex}"
    got = {(r.provider, r.station_key): r for r in jobs.store_station_metadata(spark, root, path).collect()}
    wanted = {}
    for name in DISCOVERED:
        for row in getattr(jobs, f"discover_{name}_metadata")(spark, root).orderBy("ordinal").collect():
            wanted.setdefault((row.provider, row.station_key), []).append((row.channel, row.units))
    assert {key: [tuple(one) for one in row.channels] for key, row in got.items()} == wanted
    assert all(row.channel_count == len(row.channels) and row.name.endswith(f" {row.station_key}") for row in got.values())
    for (provider, _), row in got.items():
        if provider in ("toa5", "hobo_portal"):
            assert (row.latitude, row.longitude, row.utc_offset, row.elevation) == (None,) * 4
        elif provider != "swob":
            assert (row.latitude, row.longitude, row.utc_offset) == (61.02741, -138.41071, "-07:00")
    details = [row.details for row in spark.read.parquet(path).where("provider = 'toa5'").collect()]
    assert all("serial_number" in text for text in details)

    edited = spark.read.parquet(path).withColumn("name", F.lit("edited by hand")).where("provider <> 'swob'").collect()
    schema = spark.read.parquet(path).schema
    spark.createDataFrame(edited, schema).write.mode("overwrite").parquet(path)
    again = {(r.provider, r.station_key): r.name for r in jobs.store_station_metadata(spark, root, path).collect()}
    assert again == {key: row.name if key[0] == "swob" else "edited by hand" for key, row in got.items()}
    over = jobs.store_station_metadata(spark, root, path, overwrite=True).collect()
    assert {(r.provider, r.station_key): r for r in over} == got
