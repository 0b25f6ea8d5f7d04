"""Helpers shared by the tests: DuckDB views over the stored tables and an
order-free comparison of result rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter
from pathlib import Path

TABLES = ("observation_log", "weather_stations", "station_registry", "channel_headers", "source_files",
          "raw_documents", "workbook_cells", "vocab_triples", "sta_entities", "sta_observations",
          "metadata_patches")


def data_dir(name: str) -> str:
    """Folder of one test scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or ``odd``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if hasattr(v, "asDict"):          # a Spark struct compares like a JSON object
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    """Empty when both are the same multiset of rows; else a short report."""
    e = Counter(tuple(_norm(v) for v in r) for r in expected)
    a = Counter(tuple(_norm(v) for v in r) for r in actual)
    if e == a:
        return ""
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return (f"expected {sum(e.values())} rows, got {sum(a.values())}; "
            f"missing {missing}; unexpected {extra}")
