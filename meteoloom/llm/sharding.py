"""Placement of rows on shards with a permutation-filled lookup table.

Each shard walks the slots of a prime-sized table in an order of its own, and
the shards take turns claiming their next free slot. Every shard so gets an
equal share of slots (to within one), and adding or removing a shard moves
little more than that shard's own rows. A row's place is one look into the
broadcast table, whose size is a parameter and not a matter of the data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoloom.llm.frames import free_name, table

SLOTS = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(256))


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The shard number that holds each slot. ``slots`` must be prime, so
    that every shard's stride visits every slot."""
    if slots < 2 or any(slots % i == 0 for i in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("shards must be distinct names, at least one and no more than slots")
    at, stride = [], []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        at.append(int.from_bytes(digest[:8], "big") % slots)
        stride.append(int.from_bytes(digest[8:], "big") % (slots - 1) + 1)
    holder, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(shards), free)):
            while holder[at[shard]] >= 0:
                at[shard] = (at[shard] + stride[shard]) % slots
            holder[at[shard]] = shard
            free -= 1
    return holder


def place(rows: DataFrame, key: str, shards: Sequence[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` (int) and ``shard`` (string) columns; columns of
    those names are replaced.

    Equal keys share a shard. Rows without a key are spread by their other
    columns, so a table full of null keys does not fill one shard.
    """
    spark = rows.sparkSession
    names = F.array(*[F.lit(name) for name in shards])
    lookup = (spark.range(1)
              .select(F.posexplode(F.split(F.lit(",".join(map(str, fill_slots(shards, slots)))), ",")))
              .select(F.col("pos").alias("slot"), F.get(names, F.col("col").cast("int")).alias("shard")))
    others = [F.col(f"`{name}`").cast("string") for name in rows.columns if name != key]
    hashed = F.when(F.col(key).isNotNull(), F.xxhash64(F.col(key))).otherwise(F.xxhash64(F.lit(0), *others))
    fresh = free_name(rows, "slot")  # hashed before columns that it reads are replaced
    placed = rows.withColumn(fresh, F.pmod(hashed, F.lit(slots)).cast("int"))
    placed = placed.drop(*{"slot", "shard"} - {fresh}).withColumnRenamed(fresh, "slot")
    return placed.join(F.broadcast(lookup), "slot").select(*placed.columns, "shard")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """The slot and shard of every document: doc_id, slot, shard."""
    return place(table(spark, root, "documents").select("doc_id"), "doc_id")
