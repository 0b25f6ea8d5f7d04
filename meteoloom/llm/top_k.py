"""Exact nearest vectors with a vector-approximation file.

Each component is kept as one byte, the number of the cell it lies in. A scan
of these small records bounds every inner product from both sides, and only
rows whose upper bound reaches the tenth-best lower bound can be in the result.
Their exact vectors are read in the order of their bounds: first those that
fill the result, then only rows that could still beat its last place.

Queries and rows meet in blocks of bounded size, so no task holds all of either.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoloom.llm.frames import stored, table

CELLS = 256
BLOCK = 8_192  # rows in a block, about
QUERY_BLOCK = 2_048
K = 10


def whole_numbers(vectors: DataFrame, key: str, vector: str, scale: int = 1_024) -> DataFrame:
    """id and values: each component times ``scale``, rounded down. Vectors
    that are null, empty or hold null or non-finite components are left out;
    rows that repeat an id count once."""
    component = F.transform(vector, lambda x: x.cast("double"))
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return (vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0) & fine)
            .select(F.col(key).alias("id"), F.transform(component, lambda x: F.floor(x * scale)).alias("values"))
            .groupBy("id").agg(F.min("values").alias("values")))


def _matrix(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten()).astype(kind).reshape(len(column), -1)


def bound_block(queries: pa.Table, rows: pa.Table, low: np.ndarray, width: np.ndarray, k: int) -> pa.Table:
    """For each query, the rows of a block that can be among its ``k`` best."""
    asked, cells = _matrix(queries.column("values"), np.float64), np.frombuffer(
        b"".join(rows.column("cells").to_pylist()), np.uint8).reshape(rows.num_rows, -1)
    ids, own = rows.column("id").to_numpy(), queries.column("query_id").to_numpy()
    floor = low + cells * width  # each cell's lower edge; its upper edge is one width further
    found: list[tuple[np.ndarray, ...]] = []
    for at in range(0, len(asked), 256):
        part = asked[at:at + 256]
        base = part @ floor.T
        least = base + (np.minimum(part, 0) @ width)[:, None]
        most = base + (np.maximum(part, 0) @ width)[:, None]
        same = own[at:at + 256, None] == ids
        least[same], most[same] = -np.inf, -np.inf
        sure = np.partition(least, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -np.inf)
        query, row = np.nonzero((most >= sure[:, None]) & ~same)
        found.append((own[at + query], ids[row], least[query, row], most[query, row]))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)]
    return pa.table(dict(zip(("query_id", "id", "least", "most"), columns, strict=True)))


def nearest(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = K) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row, other
    than itself: query_id, rank (from 1), the row's key, and score. Ties go to
    the smaller key. Vectors are compared with those of their own length, one
    length after the other. Scores are exact for components up to 2**20 after
    scaling.
    """
    exact = stored(whole_numbers(vectors, key, vector), "vectors")
    sizes = exact.groupBy(F.size("values").alias("size")).agg(F.count("*").alias("rows")).orderBy("size").collect()
    found = [_nearest_of_length(exact.where(F.size("values") == one.size), one.size, one.rows, is_query, k) for one in sizes]
    nothing = vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, id bigint, score bigint")
    return reduce(DataFrame.union, found or [nothing]).withColumnRenamed("id", key)


def _nearest_of_length(exact: DataFrame, length: int, count: int, is_query: Column, k: int) -> DataFrame:
    """The nearest of ``count`` vectors (id, values) that all have one length."""
    edges = exact.agg(*[f(F.get("values", i)).alias(f"{n}{i}") for i in range(length) for n, f in (("a", F.min), ("b", F.max))]).first()
    low = np.array([edges[f"a{i}"] for i in range(length)], float)
    width = np.maximum(1.0, np.array([edges[f"b{i}"] for i in range(length)], float) - low + 1) / CELLS

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = np.clip((_matrix(batch.column("values"), np.float64) - low) // width, 0, CELLS - 1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([row.tobytes() for row in cells], pa.binary())], ["id", "cells"])
    queries = exact.where(is_query).select(F.col("id").alias("query_id"), "values")
    asked = queries.count()
    row_blocks, query_blocks = -(-count // BLOCK), max(1, -(-asked // QUERY_BLOCK))
    cells = (exact.mapInArrow(quantise, "id bigint, cells binary")
             .withColumn("rows", F.pmod(F.xxhash64("id"), F.lit(row_blocks)).cast("int"))
             .withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    spread = (queries.withColumn("asked", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int"))
              .withColumn("rows", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))))

    def bounds(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()),
                             "least": pa.array([], pa.float64()), "most": pa.array([], pa.float64())})
        return bound_block(left, right, low, width, k)
    possible = stored(spread.groupBy("asked", "rows").cogroup(cells.groupBy("asked", "rows"))
                      .applyInArrow(bounds, "query_id bigint, id bigint, least double, most double"), "bounds")

    def read(pairs: DataFrame) -> DataFrame:
        """The exact scores of some pairs."""
        dot = F.aggregate(F.zip_with("values", "own", lambda a, b: a * b), F.lit(0).cast("long"), lambda s, x: s + x)
        return (pairs.join(exact, "id").join(queries.withColumnRenamed("values", "own"), "query_id")
                .select("query_id", "id", dot.alias("score")))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("most"), "id"))
    ranked = possible.withColumn("place", place)
    first = read(ranked.where(F.col("place") <= k).select("query_id", "id")).checkpoint()
    last = first.groupBy("query_id").agg(F.min("score").alias("last"))
    rest = (ranked.where(F.col("place") > k).join(last, "query_id")
            .where(F.col("most") >= F.col("last")).select("query_id", "id"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (first.union(read(rest)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest(table(spark, root, "embeddings"), F.col("id") % 100 == 0)
