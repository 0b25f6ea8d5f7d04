"""Finding benchmark items inside documents.

A document is compared with an item through windows of the item's own length.
Only windows that share a five-word shingle with the item can be similar to
it, so those are the ones that get a SimHash fingerprint. Fingerprints meet in
blocks: two that differ in at most :data:`RADIUS` of 64 bits differ in at most
one bit in one of eight blocks, so looking each block up within one bit finds
every such pair. The windows found are then compared exactly.

Everything is a column expression or join. The benchmark is taken in parts of
bounded size, each compared with all documents, so it may be of any length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoloom.llm.frames import bind, free_name, table

SHINGLE = 5
SIMILAR = 0.8
BLOCKS = 8
RADIUS = 2 * BLOCKS - 1
ITEM_SHINGLES = 200_000  # of the benchmark, per pass over the documents


def words_of(text: Column) -> Column:
    """Lower-case words: runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def shingles_of(words: Column) -> Column:
    """A hash for each run of five words, in order; none for shorter texts."""
    def hashed(known: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(known) - SHINGLE),
                           lambda i: F.xxhash64(*[F.get(known, i + k) for k in range(SHINGLE)]))
    return bind(words, lambda known: F.when(F.size(known) >= SHINGLE, hashed(known))
                .otherwise(F.array().cast("array<bigint>")))


def fingerprints(rows: DataFrame, keys: list[str], words: str) -> DataFrame:
    """``keys`` with ``blocks``, the eight bytes of the SimHash of each row's
    words: bit b is set if most words' hashes have it set."""
    spread = rows.select(*keys, F.explode(words).alias("word")).select(*keys, F.xxhash64("word").alias("h"))
    bits = [F.sum(F.shiftrightunsigned("h", b).bitwiseAND(F.lit(1)) * 2 - 1).alias(f"b{b}") for b in range(64)]
    byte = [sum((F.when(F.col(f"b{8 * k + i}") > 0, 1 << i).otherwise(0) for i in range(8)), F.lit(0)) for k in range(BLOCKS)]
    return spread.groupBy(*keys).agg(*bits).select(*keys, F.array(*byte).alias("blocks"))


def weighted_similarity(left: Column, right: Column) -> Column:
    """Weighted Jaccard similarity of two shingle lists: a shingle weighs as
    often as it occurs."""
    def occurs(shingles: Column, one: Column) -> Column:
        return F.size(F.filter(shingles, lambda other: other == one))

    def shared(a: Column, b: Column) -> Column:
        return F.aggregate(F.array_intersect(a, b), F.lit(0),
                           lambda total, one: total + F.least(occurs(a, one), occurs(b, one)))
    return bind(left, lambda a: bind(right, lambda b: bind(
        shared(a, b), lambda both: both / (F.size(a) + F.size(b) - both))))


def _items(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """One row per different item text long enough to tell from chance."""
    items = benchmark.select(F.col(item).alias("item_id"), words_of(F.col(text)).alias("item_words"))
    items = items.where(F.col("item_id").isNotNull() & (F.size("item_words") >= SHINGLE)).distinct()
    return items.select("*", shingles_of(F.col("item_words")).alias("item_shingles"), F.size("item_words").alias("length"))


def _windows(texts: DataFrame, places: DataFrame, hashes: list[int]) -> DataFrame:
    """The item-sized windows at each place where a text shares a shingle with
    an item: doc, start, length, words."""
    known = ",".join(map(str, hashes))
    held = F.expr(f"filter(transform(shingles, (h, at) -> struct(at, h)), hit -> hit.h in ({known}))")
    # The outer explode and the filter after it look for shared shingles once;
    # a plain explode would have Spark add a filter that looks for them again.
    shared = (texts.withColumn("shingles", shingles_of(F.col("words")))
              .select("doc", "words", F.explode_outer(held).alias("hit"))
              .where("hit is not null").select("doc", "words", "hit.at", "hit.h"))
    last = F.greatest(F.size("words") - F.col("length"), F.lit(0))
    start = F.least(F.greatest(F.col("at") - F.col("item_at"), F.lit(0)), last)
    placed = shared.join(places, "h").select("doc", start.alias("start"), "length", "words")
    return (placed.select("doc", "start", "length", F.slice("words", F.col("start") + 1, F.col("length")).alias("words"))
            .distinct())


def find_items(docs: DataFrame, benchmark: DataFrame, doc: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text", item_shingles: int = ITEM_SHINGLES) -> DataFrame:
    """Where documents hold benchmark items: doc_id, item_id, start, length
    (in words) and similarity of the best window, one row per pair.

    Rows without an id or a text take no part, and neither do items under
    five words, which any text may hold by chance. Rows that repeat an id
    count as one document; repeated items each get their rows.
    """
    spark = docs.sparkSession
    items = _items(benchmark, item, item_text).checkpoint()
    places = items.select(F.posexplode("item_shingles").alias("item_at", "h"), "length").distinct()
    parts = max(1, -(-places.select("h").distinct().count() // item_shingles))
    texts = docs.where(F.col(doc).isNotNull() & F.col(text).isNotNull()).select(F.col(doc).alias("doc"), words_of(F.col(text)).alias("words"))
    none = spark.createDataFrame([], "doc bigint, start int, length int, words array<string>").withColumn("doc", F.col("doc").cast(docs.schema[doc].dataType))
    found = []
    for part in range(parts):
        own = places.where(F.pmod("h", F.lit(parts)) == part)
        hashes = [row.h for row in own.select("h").distinct().collect()]
        found.append(_windows(texts, own, hashes) if hashes else none)
    windows = reduce(DataFrame.union, found).distinct().checkpoint()
    marked = fingerprints(windows, ["doc", "start", "length"], "words")
    asked = (fingerprints(items, ["item_id", "length"], "item_words").withColumnRenamed("blocks", "item_blocks")
             .select("*", F.posexplode("item_blocks").alias("block", "value"))
             .select("*", F.explode(F.array(F.lit(0), *[F.lit(1 << i) for i in range(8)])).alias("flip"))
             .select("item_id", "length", "item_blocks", "block", F.col("value").bitwiseXOR(F.col("flip")).alias("value")))
    apart = F.aggregate(F.zip_with("blocks", "item_blocks", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda s, n: s + n)
    near = (marked.select("*", F.posexplode("blocks").alias("block", "value"))
            .join(asked, ["length", "block", "value"])
            .where(apart <= RADIUS).select("doc", "start", "length", "item_id").distinct())
    compared = (near.join(windows, ["doc", "start", "length"]).join(items.drop("length"), "item_id")
                .withColumn("similarity", weighted_similarity(shingles_of(F.col("words")), F.col("item_shingles")))
                .where(F.col("similarity") >= SIMILAR))
    best = F.max_by(F.struct("start", "length", "similarity"), F.struct("similarity", -F.col("start"))).alias("best")
    return compared.groupBy(F.col("doc").alias("doc_id"), "item_id").agg(best).select("doc_id", "item_id", "best.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark item. Rows without an id
    or text stay."""
    key = free_name(docs, "held_by")
    held = find_items(docs, benchmark, doc, text).select(F.col("doc_id").alias(key)).distinct()
    return docs.join(held, docs[doc] == held[key], "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    return find_items(table(spark, root, "documents"), table(spark, root, "benchmark"))
