"""Short codes for vectors: each part of a vector becomes the number of the
nearest entry of a small codebook, learned from all vectors.

Learning assigns every part to its nearest entry and moves each entry to the
middle of its parts, again and again. Most parts keep their entry, and a bound
shows it without comparing them with all others: when a part was last compared
with every entry, the distance to the second-nearest was kept together with the
number of that round. No entry can have come nearer since than it has moved in
all. The codebooks of all rounds are kept, so that this is the straight distance
between its places then and now and not the sum of its steps, which is longer.

The vectors stay on the executors with their codes and bounds. A round sends
them the codebooks and gets one sum for each entry back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoloom.llm.frames import free_name, stored, table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4_096
MOST = 2**28  # components beyond it, after scaling, count as it, so that sums of squares stay exact
PIECE = 4_096  # vectors worked on at once
STATE = "values binary, code binary, bound binary, stamp binary"


def usable(vector: str) -> Column:
    """Whether a vector is not null, not empty and holds finite numbers only."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & fine, F.lit(False))


def whole_numbers(vector: str, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(MOST)), F.lit(-MOST)).cast("int"))


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Of each part (rows) to each entry (columns), exact."""
    apart = parts[:, None, :].astype(np.int64) - entries[None, :, :]
    return np.einsum("ijk,ijk->ij", apart, apart)


def assign(values: np.ndarray, code: np.ndarray, bound: np.ndarray, stamp: np.ndarray, books: list[np.ndarray]) -> int:
    """Bring ``code`` up to date with the last of ``books`` (each parts x
    entries x components) and return how many parts were compared with all
    entries. ``values`` is vectors x parts x components. A part without an
    entry yet has the bound -1."""
    now, compared = books[-1], 0
    entries = np.arange(now.shape[1])
    for part in range(now.shape[0]):
        own = code[:, part]
        moved = np.stack([np.sqrt(((now[part] - book[part]).astype(np.float64) ** 2).sum(axis=1)) for book in books])
        # The farthest that any entry but one's own has moved since each round.
        furthest = np.stack([np.where(entries == entry, 0, moved).max(axis=1) for entry in entries], axis=1)
        apart = values[:, part].astype(np.int64) - now[part][own]
        distance = np.sqrt(np.einsum("ij,ij->i", apart, apart).astype(np.float64))
        left = bound[:, part] - furthest[stamp[:, part], own]
        open_ = np.flatnonzero(distance * (1 + 1e-9) + 1e-6 >= left * (1 - 1e-9))
        if not len(open_):
            continue
        compared += len(open_)
        squares = squared_distances(values[open_, part], now[part])
        nearest = squares.argmin(axis=1)  # the first of equals
        code[open_, part] = nearest
        squares[np.arange(len(open_)), nearest] = np.iinfo(np.int64).max
        bound[open_, part] = np.sqrt(squares.min(axis=1).astype(np.float64))
        stamp[open_, part] = len(books) - 1
    return compared


def _unpacked(batch: pa.RecordBatch, parts: int) -> tuple[np.ndarray, ...]:
    def read(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(batch.num_rows, parts, -1)
    return read("values", np.int32), *[read(name, kind)[:, :, 0].copy() for name, kind in
                                       (("code", np.uint8), ("bound", np.float64), ("stamp", np.uint8))]


def _packed(array: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in array], pa.binary())


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, PIECE):
            yield batch.slice(at, PIECE)


def _assigned(state: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``state`` with codes for the last of ``books``."""
    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            values, code, bound, stamp = _unpacked(batch, len(books[0]))
            assign(values, code, bound, stamp, books)
            made = dict(zip(("code", "bound", "stamp"), map(_packed, (code, bound, stamp)), strict=True))
            yield pa.RecordBatch.from_arrays([made.get(name, batch.column(name)) for name in batch.schema.names], batch.schema.names)
    return state.mapInArrow(update, state.schema)


def _moved(state: DataFrame, book: np.ndarray) -> np.ndarray:
    """The codebook whose entries are the means of their parts, rounded down;
    an entry without parts stays."""
    parts, entries, width = book.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, often = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in _small(batches):
            values, code, _, _ = _unpacked(batch, parts)
            for part in range(parts):
                np.add.at(total[part], code[:, part], values[:, part])
                often[part] += np.bincount(code[:, part], minlength=entries)
        part, entry = np.nonzero(often)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(often[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))],
                                         ["part", "entry", "n", "total"])
    sums = (state.select("values", "code", "bound", "stamp").mapInArrow(add, "part bigint, entry bigint, n bigint, total array<bigint>")
            .groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(width)]).alias("total")))
    after = book.copy()
    for row in sums.collect():  # one for each entry of each part
        after[row.part, row.entry] = [total // row.n for total in row.total]
    return after


def compress(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """``rows`` with ``code`` (one byte for each part) and ``error`` (the
    squared distance to the entries, after scaling), and the codebooks, parts x
    entries x components.

    A vector is cut into ``parts`` equal parts; at most 256 ``entries`` start as
    the parts of the vectors with the smallest keys, in order. Rows whose vector
    is null, empty or holds null or non-finite components are left out. Vectors
    that are shorter than the longest one, or whose length is no multiple of
    ``parts``, count as if zeros followed. Repeated rows each count, but of rows
    with one key only that with the smallest vector starts an entry, and rows
    without a key start none. An empty table has no codebooks. Columns named
    ``code`` or ``error`` are replaced.
    """
    kept = rows.where(usable(vector)).drop("code", "error")
    own, state_columns = free_name(kept, "row"), F.struct(*kept.columns)
    whole = stored(kept.select(state_columns.alias(own), F.col(key).alias("key"), whole_numbers(vector, scale).alias("whole")), "vectors")
    first = (whole.where("key is not null").groupBy("key").agg(F.min("whole").alias("whole")).orderBy("key").limit(entries).collect())
    longest = whole.agg(F.max(F.size("whole"))).first()[0] or 0
    width = -(-longest // parts)
    result = kept.select("*", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("bigint").alias("error"))
    if not first:
        return result.limit(0), np.zeros((parts, 0, width), np.int64)
    start = np.zeros((len(first), parts * width), np.int64)
    for at, row in enumerate(first):
        start[at, :len(row.whole)] = row.whole
    books = [start.reshape(-1, parts, width).transpose(1, 0, 2)]

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            values = np.zeros((batch.num_rows, parts * width), np.int32)
            column = batch.column("whole")
            sizes = column.value_lengths().to_numpy(zero_copy_only=False)
            values[np.arange(parts * width) < sizes[:, None]] = column.flatten().to_numpy()
            none = np.zeros((batch.num_rows, parts), np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column(own), *map(_packed, (values, none, none - np.float64(1), none))],
                                             [own, "values", "code", "bound", "stamp"])
    state = whole.select(own, "whole").mapInArrow(begin, f"`{own}` {whole.schema[own].dataType.simpleString()}, {STATE}")
    for _ in range(rounds):
        # Kept in memory or on disk; what is lost with an executor is made again from the stored vectors.
        after = _assigned(state, [*books]).persist(StorageLevel.MEMORY_AND_DISK)
        books.append(_moved(after, books[-1]))
        state.unpersist()
        state = after
    last = books[-1]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            values, code, _, _ = _unpacked(batch, parts)
            apart = values - last[np.arange(parts), code]
            yield pa.RecordBatch.from_arrays([batch.column(own), _packed(code), pa.array((apart * apart).sum(axis=(1, 2)))], [own, "code", "error"])
    coded = stored(_assigned(state, [*books]).mapInArrow(finish, f"`{own}` {whole.schema[own].dataType.simpleString()}, code binary, error bigint"), "codes")
    state.unpersist()
    return coded.select(f"{own}.*", "code", "error"), last


def restored(code: bytes, books: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The vector that a code stands for."""
    return books[np.arange(len(books)), np.frombuffer(code, np.uint8)].reshape(-1) / scale


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code of every embedding as hex digits, its error, the error of all
    embeddings with its label, and the digest of the codebooks."""
    coded, books = compress(table(spark, root, "embeddings").select("vec_id", "embedding", "label"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
