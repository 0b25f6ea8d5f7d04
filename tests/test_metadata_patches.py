"""Manual metadata edits: the Spark job agrees with a plain-Python version of
the same rules on the stored tables, including patches for unknown
stations, null values, numeric and non-numeric coordinates and renames."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

import frames
from meteoloom.operators.metadata import apply_metadata_patches
from meteoloom.plans import jobs

RENAME = re.compile(r"^datastreams\[([0-9]+)\]\.name$")


def _number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def _set(obj, path, value):
    for key in path[:-1]:
        if not isinstance(obj.get(key), dict):
            obj[key] = {}
        obj = obj[key]
    obj[path[-1]] = value


def expected_metadata(root):
    stations = pq.read_table(f"{root}/weather_stations.parquet").to_pylist()
    patches = pq.read_table(f"{root}/metadata_patches.parquet").to_pylist()
    base = {}
    for s in sorted(stations, key=lambda s: (s["updated_at"], s["station_id"])):
        base[(s["provider"], s["station_key"])] = s
    last = {}
    for p in sorted(patches, key=lambda p: (p["written_at"], p["patch_id"])):
        if p["value"] is not None:
            last[(p["provider"], p["station_key"], p["key_path"])] = p
    out = {}
    for key in set(base) | {(p, k) for p, k, _ in last}:
        s = base.get(key, {})
        row = {c: s.get(c) for c in ("latitude", "longitude", "elevation", "utc_offset")}
        props = json.loads(s["properties"]) if s.get("properties") else {}
        renames = {}
        edits = sorted((p for (pv, k, _), p in last.items() if (pv, k) == key),
                       key=lambda p: (p["written_at"], p["patch_id"]))
        for p in edits:
            path, value = p["key_path"], p["value"]
            m = RENAME.match(path)
            if m and p["mode"] == "override":
                renames[int(m.group(1))] = value
            elif path in ("latitude", "longitude", "elevation") and _number(value) is not None:
                row[path] = _number(value)
            elif path == "timezone_offset":
                row["utc_offset"] = value
            else:
                if path.startswith("properties."):
                    path = path[len("properties."):]
                _set(props, [x for x in path.split(".") if x], value)
        out[key] = (row["latitude"], row["longitude"], row["elevation"], row["utc_offset"],
                    json.dumps(props, sort_keys=True), renames)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_patches_match_plain_python(spark, scale):
    root = frames.data_dir(scale)
    want = expected_metadata(root)
    got = {}
    for r in jobs.apply_metadata_patches(spark, root).collect():
        got[(r.provider, r.station_key)] = (r.latitude, r.longitude, r.elevation, r.utc_offset,
                                             json.dumps(json.loads(r.properties), sort_keys=True),
                                             dict(r.channel_renames or {}))
    assert got == want


def test_an_override_keeps_siblings(spark):
    stations = spark.createDataFrame([(1, "toa5", "S", '{"site":{"a":1,"b":2}}')], "station_id long, provider string, station_key string, properties string")
    for column, kind in (("latitude", "double"), ("longitude", "double"), ("elevation", "double"), ("utc_offset", "string"), ("updated_at", "timestamp")):
        stations = stations.selectExpr("*", f"CAST(NULL AS {kind}) AS {column}")
    at = dt.datetime(2024, 1, 1)
    patches = spark.createDataFrame([(1, "toa5", "S", "site.a", "9", "override", at), (2, "toa5", "S", "datastreams[1].name", "T", "override", at),
                                     (3, "toa5", "S", "datastreams[2].name", "U", "merge", at)],
                                    "patch_id long, provider string, station_key string, key_path string, value string, mode string, written_at timestamp")
    row = apply_metadata_patches(stations, patches).first()
    assert json.loads(row.properties) == {"site": {"a": "9", "b": 2}, "datastreams[2]": {"name": "U"}} and row.channel_renames == {1: "T"}
