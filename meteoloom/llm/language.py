"""Language identification with hyperdimensional profiles.

Every letter has a random vector of ones and minus ones. Three letters in a
row are bound into one vector: each letter's vector is rotated by its place,
and the three are multiplied. A language's prototype is the sum (bundle) of the
vectors of all its texts' letter runs, and a text goes to the language whose
prototype has the highest cosine with the text's own bundle.

The dot product of a bundle with a prototype is the sum over its runs, so a
text's bundle is never laid out. Vectors of different runs are as good as
orthogonal, so the bundle's length follows from the run counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoloom.llm.frames import fold, table
from meteoloom.llm.words import pieces

DIMENSIONS = 2_048
UNKNOWN = "und"


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


@cache
def letter_vector(code: int) -> np.ndarray:
    """The vector of one character, the same on every machine; 0 is the gap
    between words."""
    bits = np.random.Generator(np.random.PCG64(code)).integers(0, 2, DIMENSIONS, dtype=np.int8)
    return bits * 2 - 1


def letter_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of three letters (or gaps at a word's ends): the different
    letters, the different runs as three columns of letter numbers, and for
    each occurrence its text's number and its run's number."""
    lowered = [f" {(text or '').lower()} " for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(lowered)), [len(text) for text in lowered])
    codes = np.where(_is_letter()[codes], codes, 0)
    keep = (codes > 0) | np.append(True, (codes[:-1] > 0) | (row[1:] != row[:-1]))
    codes, row = codes[keep], row[keep]
    seen = np.zeros(0x110000, bool)
    seen[codes] = True
    seen[0] = True
    letters = np.flatnonzero(seen)
    number = np.zeros(0x110000, np.int64)
    number[letters] = np.arange(len(letters))
    own, count = number[codes], len(letters)
    inside = np.flatnonzero((own[1:-1] > 0) & (row[:-2] == row[2:])) if len(own) > 2 else np.zeros(0, int)
    run = (own[inside] * count + own[inside + 1]) * count + own[inside + 2]
    if count ** 3 <= 1 << 24:
        used = np.flatnonzero(np.bincount(run, minlength=1))
        place = np.zeros(count ** 3, np.int32)
        place[used] = np.arange(len(used))
        run = place[run]
    else:
        used, run = np.unique(run, return_inverse=True)
    return letters, np.stack([used // count ** 2, used // count % count, used % count]), row[inside], run


def run_vectors(letters: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """The bound vector of each run."""
    own = np.stack([letter_vector(int(code)) for code in letters])
    return np.roll(own, 2, 1)[runs[0]] * np.roll(own, 1, 1)[runs[1]] * own[runs[2]]


def _blocks(runs: np.ndarray, size: int = 4_096) -> Iterator[slice]:
    return (slice(low, low + size) for low in range(0, runs.shape[1], size))


def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The summed vectors of each language in each piece."""
    for piece in pieces(batches):
        letters, runs, row, run = letter_runs(piece.column("text").to_pylist())
        names, language = np.unique(np.array(piece.column("lang").to_pylist(), object).astype(str), return_inverse=True)
        counts = np.bincount(language[row] * runs.shape[1] + run, minlength=len(names) * runs.shape[1]).reshape(len(names), -1)
        total = np.zeros((len(names), DIMENSIONS))
        for part in _blocks(runs):
            total += counts[:, part].astype(np.float32) @ run_vectors(letters, runs[:, part]).astype(np.float32)
        place = np.tile(np.arange(DIMENSIONS, dtype=np.int32), len(names))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(names, DIMENSIONS).tolist(), pa.string()), place, total.ravel()],
                                         ["lang", "place", "total"])


def learn_prototypes(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` (text, lang) and a prototype of length 1 for
    each. Rows without a language or text take no part."""
    found = (docs.where("lang is not null and text is not null").select("text", "lang")
             .mapInArrow(bundle, "lang string, place int, total double")
             .groupBy("lang", "place").agg(F.sum("total").alias("total"))
             .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "total")))["total"].alias("vector"))
             .orderBy("lang").collect())
    vectors = np.array([row["vector"] for row in found]).reshape(len(found), DIMENSIONS)
    return [row["lang"] for row in found], vectors / np.maximum(1e-9, np.linalg.norm(vectors, axis=1, keepdims=True))


def compare(texts: list[str | None], prototypes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cosine of each text with each prototype, and whether it has letters."""
    letters, runs, row, run = letter_runs(texts)
    width = runs.shape[1]
    near = np.zeros((width, len(prototypes)), np.float32)
    for part in _blocks(runs):
        near[part] = run_vectors(letters, runs[:, part]).astype(np.float32) @ prototypes.T.astype(np.float32)
    dots = np.column_stack([np.bincount(row, near[run, k], len(texts)) for k in range(len(prototypes))])
    pairs = np.sort(row * max(1, width) + run)
    begins = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])) if len(pairs) else np.zeros(0, int)
    often = np.diff(np.append(begins, len(pairs)))
    length = np.bincount(pairs[begins] // max(1, width), often.astype(float) ** 2, len(texts))
    return dots / np.sqrt(np.maximum(length, 1) * DIMENSIONS)[:, None], length > 0


def identify(docs: DataFrame, languages: list[str], prototypes: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``lang_pred`` and ``score`` (the cosine,
    0 to 1), replacing columns of those names. A text without letters, a null
    one, or any text if no language was learned, is ``und`` with score 0; ties
    go to the language first in order."""
    sent = docs.sparkSession.sparkContext.broadcast(prototypes)
    others = [name for name in docs.columns if name not in (text, "lang_pred", "score")]
    kept = docs.select(*others)
    schema = kept.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            texts = piece.column(text).to_pylist()
            names, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if languages:
                near, lettered = compare(texts, sent.value)
                best = near.argmax(1)
                score = np.where(lettered, np.clip(near.max(1), 0, 1), 0)
                names = [languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered, strict=True)]
            yield pa.RecordBatch.from_arrays([*(piece.column(name) for name in others), pa.array(names, pa.string()), score],
                                             schema.names)
    return docs.select(*others, text).mapInArrow(apply, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document: doc_id, held_out, lang_pred,
    score. One in three documents is held out of learning."""
    docs = table(spark, root, "documents")
    learned = fold(F.col("doc_id"), 3) != 1
    languages, prototypes = learn_prototypes(docs.where(learned).select("text", "lang"))
    held_out = F.coalesce(~learned, F.lit(True)).alias("held_out")
    found = identify(docs.select("doc_id", "text"), languages, prototypes)
    return found.select("doc_id", held_out, "lang_pred", "score")
