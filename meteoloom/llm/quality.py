"""A quality classifier learned from good examples and unlabelled web text.

Trusted documents are the only labelled examples: everything else is a mixture
of good and bad text. The classifier minimises the non-negative unbiased risk
of such data (the risk on unlabelled text, less the share that the positives
explain, never below zero), given an estimate of how common good text is.

It sees what a text is made of (kinds of characters, repeated words, line and
word lengths), measured over the whole text and over its worst stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoloom.llm.frames import fold, table
from meteoloom.llm.words import pieces, split_words

SAMPLE = 20_000  # examples of each side that the classifier is fitted on, at most
STRETCH = 64  # words in a stretch
HIDDEN = 24
STEPS = 3_000

# What characters are, by their first byte; all others are of kind 0.
_KINDS = [range(65, 91), range(97, 123), range(48, 58), range(192, 256), b"|", b"!?", b".,;:",
          b"*&%$#@^~=+<>{}[]/_" + bytes([92]), b"\n"]
_KIND = np.zeros(256, np.int64)
for _number, _members in enumerate(_KINDS, 1):
    _KIND[list(_members)] = _number
WIDTH = 2 * (len(_KINDS) + 5) + 1


def features(texts: pa.Array) -> np.ndarray:
    """:data:`WIDTH` numbers for each text: the shares of kinds of characters
    and words, how far its most unusual stretch is from them, and its length.
    Texts without words get zeros."""
    words = split_words(texts)
    out = np.zeros((len(texts), WIDTH), np.float32)
    full = np.flatnonzero(words.counts)
    if not len(full):
        return out
    first, last = words.first[full], words.first[full + 1]
    parts = -(-(last - first) // STRETCH)
    begins = np.cumsum(parts) - parts
    low = np.repeat(first, parts) + (np.arange(parts.sum()) - np.repeat(begins, parts)) * STRETCH
    size = np.diff(np.append(low, len(words.start)))
    stretch = np.repeat(np.arange(len(low)), size)

    edges = np.append(words.start[low], len(words.data))
    kinds = len(_KINDS) + 1
    spread = np.repeat(np.arange(len(low)) * kinds, np.diff(edges)) + _KIND[words.data[edges[0]:]]
    letters = np.bincount(spread, minlength=kinds * len(low)).reshape(-1, kinds)
    hashes = words.hashes(lower=False)
    ordered = np.sort((stretch.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    fresh = np.append(True, ordered[1:] != ordered[:-1])
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (stretch[1:] == stretch[:-1]))
    length = words.end - words.start
    per_word = np.column_stack([np.add.reduceat(x.astype(np.int64), low) for x in (fresh, again, np.minimum(length, 40), length > 24)])
    sums = np.hstack([letters, per_word]).astype(np.float64)
    divide = np.hstack([np.repeat(letters.sum(1, keepdims=True), kinds, 1), np.repeat(size[:, None], 4, 1)])
    each = sums / divide
    whole = np.add.reduceat(sums, begins) / np.add.reduceat(divide, begins)
    far = np.maximum.reduceat(np.abs(each - np.repeat(whole, parts, axis=0)), begins)
    out[full] = np.hstack([whole, far, np.log1p(last - first)[:, None] / 10])
    return out


@dataclass
class Classifier:
    """One hidden layer over standardised features."""

    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]

    def margin(self, rows: np.ndarray) -> np.ndarray:
        inside, bias, outside, shift = self.weights
        return np.tanh((rows - self.mean) / self.spread @ inside + bias) @ outside + shift

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(rows), -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS, seed: int = 5) -> Classifier:
    """Minimise the non-negative risk with sigmoid loss by Adam. With nothing
    to learn from, every text scores the prior."""
    width = positive.shape[1]
    draw = np.random.default_rng(seed)
    weights = [draw.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(())]
    if not len(positive) or not len(unlabelled):
        prior = min(max(prior, 1e-3), 1 - 1e-3)
        weights[3] = np.array(np.log(prior / (1 - prior)))
        return Classifier(np.zeros(width), np.ones(width), weights)
    weights[2] = draw.normal(0, HIDDEN ** -0.5, HIDDEN)
    model = Classifier(unlabelled.mean(0), unlabelled.std(0) + 1e-3, weights)
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        p = positive[draw.integers(0, len(positive), 1024)]
        u = unlabelled[draw.integers(0, len(unlabelled), 1024)]
        rows = (np.vstack([p, u]) - model.mean) / model.spread
        hidden = np.tanh(rows @ weights[0] + weights[1])
        high = 1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30)))  # loss of calling a row good if it is bad
        slope = high * (1 - high)
        negative = high[1024:].mean() - prior * high[:1024].mean()
        if negative >= 0:
            push = np.append(-2 * prior * slope[:1024], slope[1024:]) / 1024
        else:  # the positives explain more than there is: step back instead
            push = np.append(prior * slope[:1024], -slope[1024:]) / 1024
        back = push[:, None] * weights[2] * (1 - hidden ** 2)
        grads = [rows.T @ back + 1e-4 * weights[0], back.sum(0), hidden.T @ push + 1e-4 * weights[2], push.sum()]
        rate = 0.01 * (1 - step / (steps + 1))
        for k, grad in enumerate(grads):
            first[k] = 0.9 * first[k] + 0.1 * grad
            second[k] = 0.999 * second[k] + 0.001 * grad ** 2
            weights[k] = weights[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        model.weights = weights
    return model


def _chosen(ids: DataFrame, most: int) -> DataFrame:
    """At most ``most`` of the ids, the same ones on every run."""
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier:
    """Fit on the trusted documents (``quality`` 1 in ``labels``) and on
    unlabelled ones, ``sample`` of each at most. The class prior is the share
    of trusted documents among the labelled."""
    marked = labels.where("quality is not null and doc_id is not null")
    prior = marked.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    sides = (_chosen(marked.where("quality = 1").select("doc_id").distinct(), sample).withColumn("trusted", F.lit(True))
             .union(_chosen(docs.where("doc_id is not null").select("doc_id").distinct(), sample).withColumn("trusted", F.lit(False))))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            rows = features(piece.column("text"))
            yield pa.RecordBatch.from_arrays(
                [piece.column("trusted"), pa.FixedSizeListArray.from_arrays(rows.ravel(), WIDTH).cast(pa.list_(pa.float32()))],
                ["trusted", "row"])
    found = (docs.select("doc_id", "text").join(F.broadcast(sides), "doc_id").select("text", "trusted")
             .mapInArrow(measure, "trusted boolean, row array<float>").toArrow())
    rows = np.array(found.column("row").combine_chunks().flatten()).reshape(-1, WIDTH)
    trusted = np.array(found.column("trusted").to_pylist(), bool)
    return fit(rows[trusted], rows[~trusted], 0.5 if prior is None else prior)


def score_quality(docs: DataFrame, model: Classifier) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher for text like the trusted) and
    ``predicted`` (1 from 0.5 on, else 0), replacing columns of those names.
    Null and empty texts are scored too, as texts without words."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("score", "predicted")
    names = [*kept.columns, "score"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            scores = sent.value.score(features(piece.column("text")))
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(scores, pa.float64())], names)
    schema = kept.withColumn("score", F.lit(0.0)).schema
    return kept.mapInArrow(apply, schema).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document: doc_id, held_out, score, predicted.
    One in three documents is held out of learning."""
    docs, labels = table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "labels")
    learned = fold(F.col("doc_id"), 3) != 1
    model = learn(docs.where(learned), labels.where(learned))
    held_out = F.coalesce(~learned, F.lit(True)).alias("held_out")
    return score_quality(docs, model).select("doc_id", held_out, "score", "predicted")
