"""Fetching documents and reading the service's collections, on executors.

* :func:`fetch_documents` takes a table of requests (a URL and an optional
  byte offset) and returns one row per request with the body, status, total
  length and modified time. Requests are spread over ``partitions`` tasks,
  which also caps the connections open to any host at once. Failures become
  rows (status null, ``error`` set), never job failures.
* :func:`read_collections` takes a table of scopes (a collection URL each,
  for example one Datastream's Observations) and follows ``@iot.nextLink``
  page by page, yielding one row per entity as JSON. Paging within a scope is
  sequential by nature, so callers split large collections into many scopes
  (per Datastream, or per time range with ``$filter``).

Both write their result to a folder under the checkpoint folder and read it
back, so later actions never fetch again.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoloom.session import fresh_dir

FETCH_FIELDS = [T.StructField("status", T.IntegerType()), T.StructField("body", T.BinaryType()),
                T.StructField("content_length", T.LongType()),
                T.StructField("last_modified", T.TimestampType()), T.StructField("error", T.StringType())]
PAGE_SCHEMA = ("scope string, page long, ordinal long, iot_id long, self_link string, name string, "
               "description string, body string, attrs map<string,string>, error string")
# Attributes every entity carries, kept in their own columns.
_STANDARD = ("@iot.id", "@iot.selfLink", "name", "description")


def _materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    folder = fresh_dir(spark, name)
    df.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def fetch_documents(spark: SparkSession, requests: DataFrame, transport, partitions: int = 16,
                    url_col: str = "uri", start_col: str = "range_start") -> DataFrame:
    """Fetch every request: ``url_col`` whole, or from byte ``start_col``."""
    out_schema = T.StructType(list(requests.schema.fields) + FETCH_FIELDS)

    def run(batches):
        for batch in batches:
            status, body, length, modified, error = [], [], [], [], []
            for url, start in zip(batch[url_col], batch[start_col]):
                try:
                    code, data, total, mtime = transport.fetch(url, None if pd.isna(start) else int(start))
                    status.append(code)
                    body.append(data)
                    length.append(total)
                    modified.append(mtime)
                    error.append(None if code in (200, 206, 416) else f"status {code}")
                except (OSError, ValueError) as exc:
                    status.append(None)
                    body.append(None)
                    length.append(None)
                    modified.append(None)
                    error.append(f"{type(exc).__name__}: {exc}")
            out = batch.copy()
            out["status"] = pd.array(status, dtype="Int32")
            out["body"] = body
            out["content_length"] = pd.array(length, dtype="Int64")
            out["last_modified"] = pd.to_datetime(pd.Series(modified, dtype="object"), utc=True)
            out["error"] = error
            yield out

    fetched = requests.repartition(partitions, F.col(url_col)).mapInPandas(run, out_schema)
    return _materialize(spark, fetched, "fetched-documents")


def _entity_row(value: dict) -> dict:
    """Standard fields of one entity, its other attributes as a JSON body,
    and every attribute's raw JSON text (so non-standard values such as
    ``Infinity`` survive untouched)."""
    body = {k: v for k, v in value.items() if k not in _STANDARD and not k.endswith("@iot.navigationLink")}
    iot_id = value.get("@iot.id")
    return {"iot_id": int(iot_id) if isinstance(iot_id, (int, str)) and str(iot_id).isdigit() else None,
            "self_link": value.get("@iot.selfLink"), "name": value.get("name"),
            "description": value.get("description"), "body": json.dumps(body, ensure_ascii=False),
            "attrs": {k: json.dumps(v, ensure_ascii=False) for k, v in value.items()}}


def read_collections(spark: SparkSession, scopes: DataFrame, transport, partitions: int = 16,
                     attempts: int = 3) -> DataFrame:
    """Every entity of every scope (``scope`` column: a collection URL),
    following next links; one row per entity with its page and position. A page
    that fails ``attempts`` times ends its scope with a row that has the error."""
    columns = ["scope", "page", "ordinal", "iot_id", "self_link", "name", "description", "body", "attrs", "error"]

    def run(batches):
        for batch in batches:
            for scope in batch["scope"]:
                url, page = scope, 0
                while url is not None:
                    for _ in range(attempts):
                        try:
                            code, doc = transport.get_json(url)
                            err = None if code == 200 and isinstance(doc, dict) else f"status {code}"
                        except (OSError, ValueError) as exc:
                            err = f"{type(exc).__name__}: {exc}"
                        if err is None:
                            break
                    if err is not None:
                        yield pd.DataFrame([{**dict.fromkeys(columns), "scope": scope, "page": page, "error": err}])
                        break
                    rows = [{"scope": scope, "page": page, "ordinal": i, **_entity_row(v), "error": None}
                            for i, v in enumerate(doc.get("value", []))]
                    yield pd.DataFrame(rows, columns=columns)
                    url, page = doc.get("@iot.nextLink"), page + 1

    pages = scopes.select("scope").distinct().repartition(partitions, "scope").mapInPandas(run, PAGE_SCHEMA)
    return _materialize(spark, pages, "service-pages")


def entities_from_pages(pages: DataFrame, entity_type: str, parent_col: str | None = None) -> DataFrame:
    """Entity rows (iot_id, entity_type, parent_iot_id, name, description,
    body with the other attributes) from page rows; the parent id comes from
    a ``.../Parents(id)/Children`` scope."""
    parent = (F.regexp_extract("scope", r"\((\d+)\)/[A-Za-z]+$", 1).cast("long") if parent_col
              else F.lit(None).cast("long"))
    return pages.filter(F.col("error").isNull()).select(
        "iot_id", F.lit(entity_type).alias("entity_type"), parent.alias("parent_iot_id"),
        "name", "description", "body")


def _unquoted(raw):
    return F.regexp_replace(raw, r'^"|"$', "")


def observations_from_pages(pages: DataFrame) -> DataFrame:
    """Service observation rows from page rows of Observations scopes; the
    result keeps its JSON text."""
    return pages.filter(F.col("error").isNull()).select(
        "iot_id",
        F.regexp_extract("scope", r"Datastreams\((\d+)\)/Observations", 1).cast("long").alias("datastream_iot_id"),
        F.try_to_timestamp(_unquoted(F.col("attrs")["phenomenonTime"])).alias("phenomenon_time"),
        F.try_to_timestamp(_unquoted(F.col("attrs")["resultTime"])).alias("result_time"),
        F.col("attrs")["result"].alias("result"))


def fetch_after_refresh(spark: SparkSession, requests: DataFrame, refresh: DataFrame, transport,
                        partitions: int = 16) -> DataFrame:
    """Two-stage fetch for hosts that must regenerate a file first: every
    ``refresh_url`` of ``refresh`` (keyed by ``uri``) is requested, and only
    requests whose refresh answered 200 are then fetched. Requests whose
    refresh failed come back with a null status and the refresh error."""
    refreshed = fetch_documents(spark, refresh.select("uri", "refresh_url", F.lit(None).cast("long").alias("range_start")),
                                transport, partitions, url_col="refresh_url")
    ok = refreshed.filter(F.col("status") == 200).select("uri").distinct()
    ready = requests.join(ok, "uri", "left_semi")
    fetched = fetch_documents(spark, ready, transport, partitions)
    failed = (requests.join(ok, "uri", "left_anti")
              .select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in FETCH_FIELDS
                             if f.name != "error"],
                      F.lit("refresh failed").alias("error")))
    return fetched.unionByName(failed.select(*fetched.columns))


CHUNK_SCHEMA = ("uri string, byte_offset long, content_bytes binary, status int, content_length long, "
                "last_modified timestamp, error string")
# Bytes read past a chunk's end to finish its last line, at first.
LINE_LOOKAHEAD = 64 * 1024


def chunk_ranges(requests: DataFrame, max_bytes: int) -> DataFrame:
    """Split each ``[range_start, range_end)`` of ``requests`` (``uri``,
    ``range_start`` or null for 0, ``range_end``) into pieces of at most
    ``max_bytes``: one row per piece with ``chunk_start``, ``chunk_end`` and
    ``range_start``."""
    start = F.coalesce(F.col("range_start"), F.lit(0)).cast("long")
    n = F.greatest(F.ceil((F.col("range_end") - start) / F.lit(max_bytes)), F.lit(1)).cast("int")
    pieces = requests.select("uri", start.alias("range_start"), F.col("range_end").cast("long").alias("range_end"),
                             F.explode(F.sequence(F.lit(0), n - 1)).alias("i"))
    chunk_start = F.col("range_start") + F.col("i") * F.lit(max_bytes)
    return pieces.select("uri", "range_start", "range_end", chunk_start.alias("chunk_start"),
                         F.least(chunk_start + F.lit(max_bytes), F.col("range_end")).alias("chunk_end"))


def _owned_lines(transport, uri: str, range_start: int, chunk_start: int, chunk_end: int):
    """The bytes of the lines that start inside ``[chunk_start, chunk_end)``,
    read up to the newline ending the last of them. A line starts at
    ``range_start`` and after every newline. Returns (offset of the first
    owned line, bytes, status, total length, modified)."""
    # Read from one byte early (except at the range start) to see whether a
    # line starts exactly at chunk_start.
    read_from = chunk_start if chunk_start == range_start else chunk_start - 1
    need = chunk_end + LINE_LOOKAHEAD
    while True:
        status, body, total, modified = transport.fetch(uri, read_from, need)
        if status not in (200, 206):
            return chunk_start, b"", status, total, modified
        at_eof = total is not None and read_from + len(body) >= total
        if read_from == chunk_start:
            first = 0
        else:
            nl = body.find(b"\n")
            if nl < 0:
                if at_eof or read_from + len(body) >= chunk_end:
                    return chunk_start, b"", status, total, modified   # no line starts here
                need += LINE_LOOKAHEAD * 4
                continue
            first = nl + 1
        if read_from + first >= chunk_end:
            return chunk_start, b"", status, total, modified
        # The last owned line holds byte chunk_end - 1 and ends at the next newline.
        nl = body.find(b"\n", max(chunk_end - 1 - read_from, first))
        if nl >= 0:
            return read_from + first, body[first:nl + 1], status, total, modified
        if at_eof:
            return read_from + first, body[first:], status, total, modified
        need += LINE_LOOKAHEAD * 4


def fetch_chunked(spark: SparkSession, requests: DataFrame, transport, max_bytes: int = 64 * 1024 * 1024,
                  partitions: int = 16) -> DataFrame:
    """Fetch byte ranges in line-aligned pieces of about ``max_bytes``: every
    line of a range lands in exactly one piece (the one it starts in), so the
    pieces read back together equal one read of the whole range, and no
    single fetched body, nor the task that parses it, grows with the file.
    One row per piece: ``uri``, ``byte_offset`` (of its first line),
    ``content_bytes`` and the response fields."""
    chunks = chunk_ranges(requests, max_bytes)

    def run(batches):
        for batch in batches:
            rows = []
            for uri, rs, cs, ce in zip(batch["uri"], batch["range_start"], batch["chunk_start"], batch["chunk_end"]):
                try:
                    off, body, status, total, modified = _owned_lines(transport, uri, int(rs), int(cs), int(ce))
                    rows.append((uri, off, body, status, total, modified,
                                 None if status in (200, 206) else f"status {status}"))
                except (OSError, ValueError) as exc:
                    rows.append((uri, int(cs), None, None, None, None, f"{type(exc).__name__}: {exc}"))
            out = pd.DataFrame(rows, columns=["uri", "byte_offset", "content_bytes", "status", "content_length",
                                              "last_modified", "error"])
            out["status"] = pd.array(out["status"], dtype="Int32")
            out["content_length"] = pd.array(out["content_length"], dtype="Int64")
            out["last_modified"] = pd.to_datetime(out["last_modified"], utc=True)
            yield out

    fetched = chunks.repartition(partitions, "uri", "chunk_start").mapInPandas(run, CHUNK_SCHEMA)
    return _materialize(spark, fetched, "fetched-chunks").filter(
        F.col("error").isNotNull() | (F.length("content_bytes") > 0))
