"""A hidden Markov language model, trained and applied over partitions.

States emit symbols: a symbol is one of the most frequent training words, or a
class of rarer words that end alike. A rare word's probability within its
class comes from its count in the training texts, so the counts of the whole
vocabulary take part although the parameters held in memory stay of fixed size.

Training is Baum-Welch: every task sums the expected counts of its texts, the
sums are added in Spark, and the new parameters go out with the next round.
Scoring runs the scaled forward recursion over each whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoloom.llm.frames import fold, free_name, stored, table
from meteoloom.llm.words import pieces, split_words

CLASSES = 2_048
FREQUENT = 65_536 - CLASSES - 1  # with the end of the text, symbols fit 16 bits
STATES = 8
ROUNDS = 8
WINDOW = 64  # words that training looks at together
END = 0  # the hash that stands for the end of a text; no word has it
END_SYMBOL = CLASSES
PRIOR = 20.0  # words' worth of the overall distribution in each state's


@dataclass
class Model:
    """start: state probabilities at a text's start and inside a text;
    move: between states; emit: of each symbol (rows) in each state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


@dataclass
class Vocabulary:
    """Frequent words' hashes in order with their symbols and counts, and for
    each symbol log10(count + 1) (frequent words) or its class's log10 total."""

    hashes: np.ndarray
    symbols: np.ndarray
    log_count: np.ndarray
    log_class: np.ndarray


def word_class(words) -> np.ndarray:
    """The class of each word by its last two bytes, capitals as small letters."""
    lower = np.arange(256)
    lower[65:91] += 32
    last = lower[words.data[words.end - 1]]
    before = np.where(words.end - words.start > 1, lower[words.data[np.maximum(words.end - 2, 0)]], 0)
    return (last * 131 + before * 31) % CLASSES


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the hashed words of each piece, ends of texts included."""
    for piece in pieces(batches):
        words = split_words(piece.column("text"))
        found, where, counts = np.unique(words.hashes(), return_index=True, return_counts=True)
        group = word_class(words)[where]
        yield pa.RecordBatch.from_arrays(
            [np.append(found, np.uint64(END)).view(np.int64), np.append(group, 0).astype(np.int32),
             np.append(counts, piece.num_rows)], ["word", "class", "n"])


def _read_vocabulary(counts: DataFrame) -> tuple[Vocabulary, np.ndarray, int, int]:
    """The vocabulary, its symbols' counts, and the number of all and of
    different training words. What reaches the driver is of fixed size."""
    totals = counts.agg(F.sum("n"), F.count("*")).first()
    top = (counts.where(F.col("word") != END).orderBy(F.desc("n"), "word").limit(FREQUENT)
           .toArrow().to_pandas())
    hashes = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    symbol_count = np.zeros(CLASSES + 1 + len(top))
    numbers = END_SYMBOL + 1 + np.arange(len(top))
    symbol_count[numbers] = top["n"]
    kinds = np.zeros(CLASSES)
    for row in counts.where(F.col("word") != END).groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        symbol_count[row["class"]], kinds[row["class"]] = row["n"], row["kinds"]
    np.subtract.at(symbol_count, top["class"].to_numpy(), top["n"].to_numpy())
    np.subtract.at(kinds, top["class"].to_numpy(), 1)
    end = counts.where(F.col("word") == END).first()
    symbol_count[END_SYMBOL] = end["n"] if end else 0
    log_count = np.log10(symbol_count + 1)
    log_count[:CLASSES] = 0
    log_class = np.zeros(len(symbol_count))
    log_class[:CLASSES] = np.log10(symbol_count[:CLASSES] + kinds + 1)
    return (Vocabulary(hashes[order], numbers[order].astype(np.uint16), log_count, log_class),
            symbol_count, int(totals[0] or 0), totals[1])


def encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Each text as its symbols (two bytes each, the end last) and the hashes
    of its rare words."""
    for piece in pieces(batches):
        words = split_words(piece.column("text"))
        hashes, counts = words.hashes(), words.counts
        at = np.minimum(np.searchsorted(vocabulary.hashes, hashes), max(0, len(vocabulary.hashes) - 1))
        known = vocabulary.hashes[at] == hashes if len(vocabulary.hashes) else np.zeros(len(hashes), bool)
        symbols = word_class(words).astype(np.uint16)
        symbols[known] = vocabulary.symbols[at[known]]
        symbols = np.insert(symbols, words.first[1:], END_SYMBOL)
        bounds = np.append(0, np.cumsum(counts + 1))
        rare = np.append(0, np.cumsum(~known))[words.first]
        binary = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(bounds * 2), pa.py_buffer(symbols)])
        yield pa.RecordBatch.from_arrays(
            [*(piece.column(name) for name in piece.schema.names if name != "text"), binary.cast(pa.binary()),
             pa.ListArray.from_arrays(rare.astype(np.int32), hashes[~known].view(np.int64))],
            [*(name for name in piece.schema.names if name != "text"), "symbols", "rare"])


def _windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All symbols, and the start, length and place in its text (0: at the
    start) of each training window, longest windows first."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] // 2
    symbols = np.frombuffer(data, np.uint16)
    parts = -(-np.diff(bounds) // WINDOW)
    place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start = np.repeat(bounds[:-1], parts) + place * WINDOW
    length = np.minimum(WINDOW, np.repeat(bounds[1:], parts) - start)
    order = np.argsort(-length, kind="stable")
    return symbols, start[order], length[order], place[order]


def expect(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """Expected counts under ``model``: a row for each symbol, and after them
    rows for the moves (-1 - state) and the two starts (-101, -102)."""
    states = model.move.shape[0]
    emitted, moved, begun = np.zeros((len(model.emit), states)), np.zeros((states, states)), np.zeros((2, states))
    move = model.move.astype(np.float32)
    for batch in batches:
        for low in range(0, batch.num_rows, 512):
            symbols, start, length, place = _windows(batch.column(0).slice(low, 512))
            active = [int(np.searchsorted(-length, -t, "left")) for t in range(int(length.max(initial=0)))]
            ahead, chance, scale = [], [], []
            for t, n in enumerate(active):
                chance.append(model.emit[symbols[start[:n] + t]])
                now = (ahead[-1][:n] @ move if t else model.start[(place > 0).astype(int)]) * chance[-1]
                scale.append(now.sum(1, keepdims=True))
                ahead.append(now / scale[-1])
            behind, seen, weight = np.zeros((0, states), np.float32), [], []
            for t in reversed(range(len(active))):
                full = np.ones((active[t], states), np.float32)
                if len(behind):
                    after = chance[t + 1] * behind / scale[t + 1]
                    moved += (ahead[t][:len(after)].T @ after) * move
                    full[:len(after)] = after @ move.T
                behind = full
                seen.append(symbols[start[:active[t]] + t])
                weight.append(ahead[t] * behind)
            if seen:
                begun += [weight[-1][place == 0].sum(0), weight[-1][place > 0].sum(0)]
                seen, weight = np.concatenate(seen), np.concatenate(weight)
                for k in range(states):
                    emitted[:, k] += np.bincount(seen, weight[:, k], len(emitted))
    used = np.flatnonzero(emitted.any(1))
    rows = np.concatenate([emitted[used], moved, begun]).astype(np.float32)
    names = np.concatenate([used, -1 - np.arange(states), [-101, -102]]).astype(np.int32)
    yield pa.RecordBatch.from_arrays([names, *rows.T], ["symbol", *(f"s{k}" for k in range(states))])


def first_model(symbol_count: np.ndarray, states: int, seed: int = 7) -> Model:
    """States that stay with themselves and prefer words at random."""
    draw = np.random.default_rng(seed)
    emit = _overall(symbol_count)[:, None] * np.exp(draw.normal(0, 1, (len(symbol_count), states)))
    move = np.full((states, states), 0.05 / states) + np.eye(states) * 0.95
    return Model(np.full((2, states), 1 / states, np.float32), move, (emit / emit.sum(0)).astype(np.float32))


def _overall(symbol_count: np.ndarray) -> np.ndarray:
    """The share of each symbol; classes keep a little for words not seen yet."""
    counts = symbol_count + _unseen(len(symbol_count))
    return counts / counts.sum()


def _unseen(symbols: int) -> np.ndarray:
    """Half a count for each class, for words that training did not see."""
    return np.where(np.arange(symbols) <= END_SYMBOL, 0.5, 0.0)


def next_model(sums: dict[int, np.ndarray], symbol_count: np.ndarray, states: int) -> Model:
    """The parameters that the expected counts make likeliest, lightly smoothed."""
    emitted = np.zeros((len(symbol_count), states))
    for symbol, row in sums.items():
        if symbol >= 0:
            emitted[symbol] = row
    emit = (emitted + PRIOR * _overall(symbol_count)[:, None]
            + _unseen(len(emitted))[:, None] * emitted.sum(0) / max(1.0, emitted.sum()))
    move = np.stack([sums[-1 - k] for k in range(states)]) + 0.1
    start = np.stack([sums[-101], sums[-102]]) + 0.1
    return Model((start / start.sum(1, keepdims=True)).astype(np.float32), move / move.sum(1, keepdims=True),
                 (emit / emit.sum(0)).astype(np.float32))


def train(encoded: DataFrame, symbol_count: np.ndarray, states: int = STATES, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over the ``symbols`` of all rows of ``encoded``."""
    spark, model = encoded.sparkSession, first_model(symbol_count, states)
    names = [f"s{k}" for k in range(states)]
    schema = "symbol int, " + ", ".join(f"{name} float" for name in names)
    for _ in range(rounds):
        sent = spark.sparkContext.broadcast(model)
        sums = (encoded.select("symbols").mapInArrow(lambda batches, sent=sent: expect(batches, sent.value), schema)
                .groupBy("symbol").agg(*[F.sum(name).alias(name) for name in names]).toArrow())
        rows = np.column_stack([sums.column(name).to_numpy() for name in names]) if sums.num_rows else np.zeros((0, states))
        found = dict(zip(sums.column("symbol").to_pylist(), rows, strict=True))
        sent.destroy()
        if not found:
            break
        model = next_model(found, symbol_count, states)
    return model


def forward(batches: Iterator[pa.RecordBatch], model: Model, vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Each text's log10 probability but for its rare words' counts, its sum
    of log10(count + 1) over frequent words, and their number."""
    move = model.move
    for batch in batches:
        column = batch.column("symbols").cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] // 2
        symbols, lengths = np.frombuffer(data, np.uint16), np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        starts, ranked = bounds[:-1][order], -lengths[order]
        total = np.zeros(len(order))
        now = np.tile(model.start[0].astype(float), (len(order), 1))
        for t in range(int(lengths.max(initial=0))):
            n = int(np.searchsorted(ranked, -t, "left"))
            now = (now[:n] @ move if t else now) * model.emit[symbols[starts[:n] + t]]
            scale = now.sum(1)
            now /= scale[:, None]
            total[:n] += np.log10(scale)
        score = np.empty(len(order))
        score[order] = total
        own, first = symbols[bounds[0]:bounds[-1]], bounds[:-1] - bounds[0]
        score -= np.add.reduceat(vocabulary.log_class[own], first)
        logs = np.add.reduceat(vocabulary.log_count[own], first)
        known = np.add.reduceat((vocabulary.log_count[own] > 0).astype(np.int64), first)
        keep = [name for name in batch.schema.names if name not in ("symbols", "rare")]
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), lengths, known, logs, score],
                                         [*keep, "n_tokens", "n_known", "logs", "score"])


def score_texts(docs: DataFrame, learn: F.Column, text: str = "text", states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """``docs`` without its text, with these columns added:

    held_out (the model did not learn from the row), n_tokens, n_known (words
    seen in training), train_tokens, base_score (log10 probability of the words
    drawn one by one, each count plus one) and score (the model's log10
    probability of the text). The end of a text counts as a word; a null text
    is empty; repeated rows are scored and counted each. Columns of those names
    are replaced. Rows for which ``learn`` is null are held out.
    """
    spark = docs.sparkSession
    made = ["held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    key = free_name(docs, "row_key")
    kept = [name for name in docs.columns if name != text and name not in made]
    rows = docs.select(*kept, F.coalesce(~learn, F.lit(True)).alias("held_out"), F.col(text).alias("text"))
    counts = stored(rows.where(~F.col("held_out")).select("text").mapInArrow(count_words, "word bigint, class int, n bigint")
                    .groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n")), "word-counts")
    vocabulary, symbol_count, tokens, kinds = _read_vocabulary(counts)
    words = spark.sparkContext.broadcast(vocabulary)
    bare = rows.drop("text").withColumn(key, F.lit(0).cast("long"))
    shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in bare.schema)
    encoded = stored(rows.withColumn(key, F.monotonically_increasing_id()).select(*bare.columns, "text")
                     .mapInArrow(lambda batches: encode(batches, words.value), f"{shape}, symbols binary, rare array<bigint>"), "encoded")
    model = spark.sparkContext.broadcast(train(encoded.where(~F.col("held_out")), symbol_count, states, rounds))
    scored = encoded.drop("rare").mapInArrow(lambda batches: forward(batches, model.value, words.value),
                                             f"{shape}, n_tokens bigint, n_known bigint, logs double, score double")
    rare = (encoded.select(key, F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
            .groupBy(key).agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs")))
    logs = F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, key, "left").select(
        *kept, "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + logs - F.col("n_tokens") * F.log10(F.lit(float(tokens + kinds + 1)))).alias("base_score"),
        (F.col("score") + logs).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """The language-model score of every document, learned from six of seven."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return score_texts(docs, fold(F.col("doc_id"), 7) != 2)
