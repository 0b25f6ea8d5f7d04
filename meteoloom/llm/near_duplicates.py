"""Near-duplicate documents by weighted similarity of their word shingles.

A shingle of five words weighs its count in the text times the mean inverse
document frequency of its words. Two texts are alike if their weighted or their
plain Jaccard similarity reaches a threshold; linked texts form classes.

Improved consistent weighted sampling draws shingles from each text so that two
texts share a draw as often as they are similar. Draws are taken together in
bands, and texts that agree in a band form a group. The whole texts of a group
meet in one task, which finds their exact similarities and returns only as many
links as connect them, so that no table of pairs is ever made.

A group too large for one task is dealt over several, with a few of its texts
in each of them, which link most others. Then the texts that are not of the
group's main class yet are compared with all others of the group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoloom.llm.frames import free_name, stored, table
from meteoloom.llm.words import mix, pieces, shingles, split_words

SIMILAR = 0.8
BANDS, DRAWS = 10, 3  # draws in each band
FREQUENT = 32_768  # words with a frequency of their own; rarer ones take the last one's
ROOM = 400_000  # shingles compared in one task, about
CENTRES = 3  # texts compared with all of their group before its main class is known
SPREAD = 8  # texts of a large group that all of its tasks get, about
MOST_BITS = 1 << 27  # of the table that tells which texts are in groups
_TABLE = 1 << 14

_draw = np.random.default_rng(31)
_SCALE = _draw.gamma(2, 1, (BANDS * DRAWS, _TABLE)).astype(np.float32)
_SHIFT = _draw.random((BANDS * DRAWS, _TABLE), np.float32)
_SALT = _draw.integers(1, 2**63, BANDS * DRAWS, dtype=np.uint64) | np.uint64(1)


def document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each piece each word occurs."""
    for piece in pieces(batches):
        words = split_words(piece.column("text"))
        hashes = words.hashes()
        _, once = np.unique(mix(hashes ^ mix(words.rows.astype(np.uint64) + np.uint64(1))), return_index=True)
        found, often = np.unique(hashes[once], return_counts=True)
        yield pa.RecordBatch.from_arrays([found.view(np.int64), often], ["word", "n"])


def word_weights(texts: DataFrame, most: int = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words found in most texts, in order, and their
    inverse document frequencies with that of all other words at the end."""
    count = texts.count()
    top = (texts.mapInArrow(document_frequency, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "word").limit(most).toArrow())
    hashes, often = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    order = np.argsort(hashes)
    weigh = np.log1p((count + 1) / (np.append(often[order], often.min(initial=1) if len(often) == most else 1) + 1))
    return hashes[order], weigh.astype(np.float32)


def weighted_shingles(texts: pa.Array, hashes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' different shingles with their weights, and where each
    text's begin, with the total at the end."""
    words = split_words(texts)
    own = words.hashes()
    at = np.minimum(np.searchsorted(hashes, own), max(0, len(hashes) - 1))
    weight = np.where(hashes[at] == own, weights[at], weights[-1]) if len(hashes) else np.full(len(own), weights[-1])
    sums = np.append(0, np.cumsum(weight, dtype=np.float64))
    shingle, start = shingles(words, own)
    row = words.rows[start]
    stop = np.minimum(start + 5, words.first[row + 1])
    mean = np.round((sums[stop] - sums[start]) / (stop - start), 3)  # equal in any text
    key = (row.astype(np.uint64) << np.uint64(44)) | (shingle >> np.uint64(20))
    order = np.argsort(key)
    key = key[order]
    fresh = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, int)
    often = np.diff(np.append(fresh, len(key)))
    first = np.searchsorted(row[order][fresh], np.arange(len(texts) + 1))
    return shingle[order][fresh], (mean[order][fresh] * often).astype(np.float32), first


def sample(shingle: np.ndarray, weight: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text that has shingles, a hash of each band.

    Each draw keeps the shingle with the smallest ln(a), where for a shingle of
    weight S: t = floor(ln(S) / r + b), ln(a) = ln(c) - r (t - b) - r, with r
    and c from a gamma and b from a uniform distribution that depend on the
    shingle alone."""
    full = first[:-1][np.diff(first) > 0]
    bands = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(full), axis=0)
    log = np.log(weight)
    place = np.arange(len(shingle), dtype=np.int64)
    for draw in range(BANDS * DRAWS):
        mixed = shingle * _SALT[draw]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        slot = (mixed >> np.uint64(50)).astype(np.int64)
        scale, shift = _SCALE[draw][slot], _SHIFT[draw][slot]
        one = ((mixed >> np.uint64(26)) & np.uint64(0xFFFFFF)).astype(np.float32) + np.float32(0.5)
        two = ((mixed >> np.uint64(2)) & np.uint64(0xFFFFFF)).astype(np.float32) + np.float32(0.5)
        step = np.floor(log / scale + shift)
        value = np.log(-np.log(one * two * np.float32(2.0 ** -48))) - scale * (step - shift + 1)
        order = value.view(np.int32)
        rank = (order ^ ((order >> 31) & 0x7FFFFFFF)).astype(np.int64) << 32 | place
        best = np.minimum.reduceat(rank, full) & 0xFFFFFFFF
        chosen = mix(shingle[best] + step[best].astype(np.int64).view(np.uint64))
        bands[:, draw // DRAWS] = mix(bands[:, draw // DRAWS] + chosen)
    return bands


def similarity(left: tuple, i: int, right: tuple, j: int) -> tuple[float, float]:
    """The weighted and the plain Jaccard similarity of text ``i`` of one list
    and text ``j`` of another. A few replaced words are often rare ones that
    weigh more than the text around them, so either may be the higher."""
    (a, v, p), (b, w, q) = left, right
    a, v, b, w = a[p[i]:p[i + 1]], v[p[i]:p[i + 1]], b[q[j]:q[j + 1]], w[q[j]:q[j + 1]]
    _, x, y = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = float(np.minimum(v[x], w[y]).sum())
    return shared / max(1e-9, float(v.sum()) + float(w.sum()) - shared), len(x) / max(1, len(a) + len(b) - len(x))


def connect(made: tuple, rows: np.ndarray, label: np.ndarray, asked: np.ndarray, threshold: float) -> Iterator[tuple[int, int]]:
    """Links that connect all similar texts of a group, as places in ``rows``,
    which names its texts among those ``made``.

    Texts of one ``label`` are connected already. The ``asked`` ones are
    compared with all others. If that is every text, those of the class that
    is largest after the first few are left out: all others still meet them."""
    shingle, weight, first = made
    count = first[rows + 1] - first[rows]
    owner = np.repeat(np.arange(len(rows)), count)
    at = np.arange(len(owner)) + np.repeat(first[rows] - np.cumsum(count) + count, count)
    _, code, often = np.unique(shingle[at], return_inverse=True, return_counts=True)
    own = weight[at]
    total = np.bincount(owner, own, len(rows))
    common = often[code] > 1  # the others are in no two texts
    code, own, owner = code[common], own[common], owner[common]
    bound = np.searchsorted(owner, np.arange(len(rows) + 1))
    held, label, main = np.zeros(len(often), np.float32), label.copy(), None
    for turn, one in enumerate(asked):
        if turn == CENTRES and len(asked) == len(rows):
            main = np.argmax(label == np.bincount(label).argmax())
        if main is not None and label[one] == label[main]:
            continue
        mine = slice(bound[one], bound[one + 1])
        held[code[mine]] = own[mine]
        met = held[code]
        held[code[mine]] = 0
        shared, both = np.bincount(owner, np.minimum(met, own), len(rows)), np.bincount(owner[met > 0], minlength=len(rows))
        alike = np.maximum(shared / (total + total[one] - shared), both / (count + count[one] - both)) >= threshold
        near = np.flatnonzero(alike & (label != label[one]))
        joined, where = np.unique(label[near], return_index=True)
        yield from ((one, other) for other in near[where])
        if len(joined):
            label[np.isin(label, joined)] = label[one]


def components(links: DataFrame) -> DataFrame:
    """The class of each linked node (a, b): node, class, the smallest node
    that it is connected to."""
    edges = links.union(links.select("b", "a")).toDF("node", "other").distinct().checkpoint()
    label = edges.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("class")).checkpoint()
    while True:
        heard = edges.join(label.withColumnRenamed("node", "other"), "other").select("node", "class")
        jump = label.join(label.toDF("class", "further"), "class").select("node", F.col("further").alias("class"))
        after = heard.union(jump).union(label).groupBy("node").agg(F.min("class").alias("class")).checkpoint()
        changed = after.join(label.withColumnRenamed("class", "old"), "node").where(F.col("class") != F.col("old")).limit(1).count()
        label = after
        if not changed:
            return label


def _sketches(rows: DataFrame, weigh: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Each row (doc_id, node, text) with its bands and number of shingles
    instead of its text."""
    sent = rows.sparkSession.sparkContext.broadcast(weigh)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            shingle, weight, first = weighted_shingles(piece.column("text"), *sent.value)
            bands, count = sample(shingle, weight, first), np.diff(first)
            bounds = np.append(0, np.cumsum((count > 0) * BANDS)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("node"), pa.ListArray.from_arrays(bounds, bands.view(np.int64).ravel()),
                 pa.array(count.astype(np.int32))], ["doc_id", "node", "bands", "shingles"])
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(sketch, f"doc_id {kind}, node binary, bands array<bigint>, shingles int")


def _groups(texts: DataFrame) -> DataFrame:
    """The texts that agree in a band: mark, size, parts, node, doc_id,
    shingles. Groups of the same texts have one mark. A group is compared in
    as many ``parts`` as its texts need room."""
    band = Window.partitionBy("band")
    members = texts.select(F.explode(F.array_distinct("bands")).alias("band"), "node", "doc_id", "shingles")
    return (members.withColumn("size", F.count("*").over(band)).withColumn("mark", F.bit_xor(F.xxhash64("node")).over(band))
            .withColumn("parts", _parts(F.sum("shingles").over(band))).where("size > 1").drop("band").distinct())


def _parts(count: Column) -> Column:
    return F.ceil(count / F.lit(ROOM)).cast("int")


def _dealt(count: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count)).cast("int")


def _in_groups(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without nearly all whose node is not ``wanted``, so that a join
    of the two does not shuffle every text. A table of bits tells them apart."""
    bits = min(MOST_BITS, 1 << (16 * wanted.count()).bit_length() + 6)
    place = F.xxhash64("node").bitwiseAND(F.lit(bits - 1))
    found = (wanted.select(place.alias("place")).groupBy(F.expr("shiftright(place, 6)").alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow())
    filled = np.zeros(bits // 64, np.int64)
    filled[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    sent = rows.sparkSession.sparkContext.broadcast(filled)

    @F.arrow_udf("boolean")
    def known(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False)
        return pa.array((sent.value[at >> 6] >> (at & 63)) & 1 == 1)
    return rows.where(known(place))


def _linked(members: DataFrame, rows: DataFrame, weigh: tuple[np.ndarray, np.ndarray], threshold: float) -> DataFrame:
    """Pairs of similar texts (a, b) that connect those of each cell and mark.
    ``members`` has node, doc_id, class, and the ``cells`` that it is sent to,
    each with cell, mark and whether the text is ``asked`` for its links."""
    sent = rows.sparkSession.sparkContext.broadcast(weigh)

    def link(given: pa.Table) -> pa.Table:
        made = [weighted_shingles(piece.column("text"), *sent.value) for piece in pieces(given.select(["text"]).to_batches())]
        size = np.concatenate([np.diff(first) for *_, first in made])
        whole = np.concatenate([one for one, *_ in made]), np.concatenate([one for _, one, _ in made]), np.append(0, np.cumsum(size))
        mark, asked = given.column("mark").to_numpy(), given.column("asked").to_numpy()
        label = given.column("class").combine_chunks().dictionary_encode().indices.to_numpy()
        order = np.argsort(mark, kind="stable")
        pairs = []
        for group in np.split(order, np.flatnonzero(np.diff(mark[order])) + 1):
            if len(group) == 2:
                one, other = group
                if label[one] != label[other] and max(similarity(whole, one, whole, other)) >= threshold:
                    pairs.append((one, other))
            else:
                pairs += [(group[i], group[j]) for i, j in connect(whole, group, label[group], np.flatnonzero(asked[group]), threshold)]
        one, other = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table({"a": given.column("node").take(pa.array(one)), "b": given.column("node").take(pa.array(other))})
    # Written first, so that Spark knows its size when it plans the join with all texts.
    wanted = stored(members.groupBy("node", "doc_id", "class").agg(F.flatten(F.collect_list("cells")).alias("cells")), "wanted")
    texts = _in_groups(rows, wanted).join(wanted, ["doc_id", "node"]).dropDuplicates(["doc_id", "node"])
    return stored(texts.select("node", "class", "text", F.inline("cells")).groupBy("cell").applyInArrow(link, "a binary, b binary"), "links")


def _links(groups: DataFrame, rows: DataFrame, weigh: tuple[np.ndarray, np.ndarray], threshold: float) -> DataFrame:
    """Pairs of similar texts (a, b) that connect all similar texts of each group."""
    def cells(numbers: Column, name: Callable[[Column], Column], asked: bool) -> Column:
        return F.transform(numbers, lambda k: F.struct(name(k).alias("cell"), "mark", F.lit(asked).alias("asked")))

    def below(count: str) -> Column:
        return F.sequence(F.lit(0), F.col(count) - 1)
    total, most = groups.agg(F.coalesce(F.sum("shingles"), F.lit(0)), F.coalesce(F.max("parts"), F.lit(1))).first()
    small = F.pmod("mark", F.lit(total // ROOM + 1))  # cells that hold many groups
    parts = F.when(F.pmod(F.xxhash64("node", "mark"), "size") < SPREAD, below("parts")).otherwise(F.array(_dealt("parts")))
    own = cells(parts, lambda k: F.when(F.col("parts") == 1, small).otherwise(F.xxhash64("mark", k)), True)
    links = _linked(groups.withColumn("class", F.col("node")).withColumn("cells", own), rows, weigh, threshold)
    if most == 1:
        return links
    members = groups.where("parts > 1").join(components(links), "node", "left").withColumn("class", F.coalesce("class", "node"))
    main = members.groupBy("mark", "class").agg(F.count("*").alias("n")).groupBy("mark").agg(F.max_by("class", F.struct("n", "class")).alias("main"))
    members = members.join(main, "mark").checkpoint()
    turns = members.where("class <> main").groupBy("mark").agg(_parts(F.sum("shingles")).alias("turns"))
    # A text outside the main class is asked in one turn, where it meets each part of its group.
    asked = cells(below("parts"), lambda k: F.xxhash64("mark", _dealt("turns"), k), True)
    met = cells(below("turns"), lambda k: F.xxhash64("mark", k, _dealt("parts")), False)
    across = members.join(turns, "mark").withColumn("cells", F.when(F.col("class") == F.col("main"), met).otherwise(F.concat(asked, met)))
    return links.union(_linked(across, rows, weigh, threshold))


def find_classes(docs: DataFrame, doc: str = "doc_id", text: str = "text", threshold: float = SIMILAR) -> DataFrame:
    """The near-duplicate class of each row: doc_id, class_id, class_size.

    ``class_id`` is the smallest id in the class. Equal texts, empty ones
    included, are of one class; a row with a null text is a class of its own.
    Rows without an id are left out, and rows that repeat an id with one text
    count once.
    """
    rows = docs.where(F.col(doc).isNotNull()).select(F.col(doc).alias("doc_id"), F.col(text).alias("text"))
    # Equal texts are one node, and a missing text is one for each id.
    digest = F.unhex(F.md5(F.coalesce(F.col("text"), F.concat(F.lit("no text "), F.col("doc_id").cast("string"))).cast("binary")))
    rows = rows.withColumn("node", digest)
    weigh = word_weights(rows.select("text"))
    sketches = stored(_sketches(rows, weigh), "sketches")
    texts = sketches.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("shingles").alias("shingles"))
    groups = stored(_groups(texts), "groups")
    classes = components(_links(groups, rows, weigh, threshold))
    placed = (sketches.select("doc_id", "node").distinct().join(classes, "node", "left")
              .select("doc_id", F.coalesce("class", "node").alias("class")).checkpoint())
    totals = placed.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return placed.join(totals, "class").select("doc_id", "class_id", "class_size")


def keep_one(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that have a near duplicate of smaller id. Rows
    without an id stay."""
    key = free_name(docs, "extra")
    extra = find_classes(docs, doc, text).where("doc_id <> class_id").select(F.col("doc_id").alias(key)).distinct()
    return docs.join(extra, docs[doc] == extra[key], "left_anti")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document: doc_id, class_id, class_size."""
    return find_classes(table(spark, root, "documents"))
