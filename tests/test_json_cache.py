"""Bulk load of a per-day JSON cache: paths give provider and station,
timestamps in each stored dialect, results kept as text, schema flagged."""

import datetime as dt
import json
import os
import uuid

from meteoloom.sinks.json_cache import read_entries
from meteoloom.sources import json_cache
from meteoloom.sources.json_cache import read_json_cache


def _put(path, doc):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(doc, fh, indent=2)


def test_the_driver_lists_providers_only(spark, scratch, monkeypatch):
    root = f"{scratch}/{uuid.uuid4().hex}"
    for day in range(1, 29):
        _put(f"{root}/toa5/A 1/2024/02/{day:02d}.json", {"schema_version": 2, "data": {
            "k": {"timestamp": f"2024-02-{day:02d} 01:00:00 UTC", "result": str(day), "property": "Temp"}}})
    _put(f"{root}/toa5/_B/2024/02/01.json", {"schema_version": 2, "data": {
        "k": {"timestamp": "2024-02-01 01:00:00 UTC", "result": "0", "property": "Temp"}}})
    seen = []
    below = json_cache._below
    monkeypatch.setattr(json_cache, "_below", lambda *args: seen.extend(found := below(*args)) or found)
    loaded = read_json_cache(spark, root).observations
    entries = read_entries(spark, root)
    assert not loaded.inputFiles() and not entries.inputFiles()
    assert {(r.station_key, r.result) for r in loaded.collect()} == {("A 1", str(d)) for d in range(1, 29)} | {("_B", "0")}
    assert entries.count() == 29
    assert set(seen) == {"toa5"}


def test_cache_round_trip(spark, scratch):
    root = f"{scratch}/{uuid.uuid4().hex}"
    _put(f"{root}/toa5/A-1/2024/01/08.json", {"schema_version": 2, "data": {
        "2024-01-08 01:00:00 -0700-Temp": {"timestamp": "2024-01-08 01:00:00 -0700", "result": 12.5, "property": "Temp"},
        "2024-01-08 02:00:00 UTC-Temp": {"timestamp": "2024-01-08 02:00:00 UTC", "result": None, "property": "Temp"},
        "x": {"timestamp": "2024-01-08T03:00:00Z", "result": "MSNG", "property": "RH"}}})
    _put(f"{root}/swob/B/2024/01/09.json", {"schema_version": 1, "data": {}})
    _put(f"{root}/swob/B/2024/01/10.json", {"schema_version": 1, "data": {
        "k": {"timestamp": "2024-01-10 00:00:00 +0000", "result": "-7.1", "property": "air_temp"}}})
    _put(f"{root}/toa5/metadata/A-1.json", {"schema_version": 2, "metadata": {"b": 1, "a": {"c": [1, 2]}}})
    cache = read_json_cache(spark, root)
    got = sorted((r.provider, r.station_key, r.property, r.phenomenon_time, r.result, r.schema_ok)
                 for r in cache.observations.collect())
    utc = dt.datetime
    assert got == sorted([
        ("toa5", "A-1", "Temp", utc(2024, 1, 8, 8, 0), "12.5", True),
        ("toa5", "A-1", "Temp", utc(2024, 1, 8, 2, 0), None, True),
        ("toa5", "A-1", "RH", utc(2024, 1, 8, 3, 0), "MSNG", True),
        ("swob", "B", "air_temp", utc(2024, 1, 10, 0, 0), "-7.1", False),
    ])
    meta = cache.metadata.collect()
    assert [(m.provider, m.station_key, json.loads(m.properties), m.schema_ok) for m in meta] == \
        [("toa5", "A-1", {"a": {"c": [1, 2]}, "b": 1}, True)]
