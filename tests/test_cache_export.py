"""Export of the per-day JSON cache, on readings made up for the test."""

import datetime as dt
import json
from pathlib import Path

from meteoloom.plans import jobs
from meteoloom.session import fresh_dir
from meteoloom.sinks.json_cache import export_json_cache, read_entries
from meteoloom.sources.json_cache import read_json_cache

NOON = dt.datetime(2024, 1, 5, 12)
KIND = "provider string, station_key string, property string, phenomenon_time timestamp, result string"


def test_files_keep_their_other_entries(spark):
    folder = fresh_dir(spark, "cache test")
    first = [("toa5", "Süd 1", "Temp \"°C\"", NOON, " -7999 "), ("toa5", "Süd 1", "Temp \"°C\"", NOON + dt.timedelta(milliseconds=400), "2"),
             ("toa5", "Süd 1", "Wind", NOON, None), ("toa5", "Süd 1", "Wind", NOON + dt.timedelta(days=1), "ü"), ("toa5", "S", "Wind", None, "1")]
    export_json_cache(spark.createDataFrame(first, KIND), folder)
    export_json_cache(spark.createDataFrame(first, KIND), folder)
    later = [("toa5", "Süd 1", "Wind", NOON, "3"), ("toa5", "Süd 1", "Rain", NOON, "0")]
    export_json_cache(spark.createDataFrame(later, KIND), folder)
    day, text = "toa5/Süd 1/2024/01/05.json", "2024-01-05 12:00:00 UTC"
    wanted = {(day, f"{text}-{name}", text, result, name) for name, result in (("Temp \"°C\"", "2"), ("Wind", "3"), ("Rain", "0"))}
    wanted.add(("toa5/Süd 1/2024/01/06.json", "2024-01-06 12:00:00 UTC-Wind", "2024-01-06 12:00:00 UTC", "ü", "Wind"))
    assert {tuple(row) for row in read_entries(spark, folder).collect()} == wanted
    files = [path for path in Path(folder.removeprefix("file:")).rglob("*") if path.is_file()]
    assert len(files) == 2 and all(json.loads(path.read_text())["schema_version"] == 2 for path in files)


def test_the_cache_loads_again(spark, small_root):
    folder = fresh_dir(spark, "cache")
    entries = jobs.export_observation_cache(spark, small_root, folder)
    metadata = Path(folder.removeprefix("file:")) / "toa5" / "metadata" / "S.json"   # a cache has metadata as well
    metadata.parent.mkdir(parents=True)
    metadata.write_text('{"metadata": {}, "schema_version": 2}')
    loaded = read_json_cache(spark, folder).observations.select("provider", "station_key", "property", "phenomenon_time", "result")
    current = jobs.latest_observations(spark, small_root)
    assert entries.count() == loaded.count() > 0
    assert loaded.exceptAll(current).count() == current.exceptAll(loaded).count() == 0
