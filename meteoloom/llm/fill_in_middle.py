"""Fill-in-the-middle training texts.

A text is cut into three parts, and its middle is moved to the end, so that a
model learns to write what stands between a prefix and a suffix. One match of
the whole text against a repeated unit keeps the end of every repetition: their
number is the text's length in units, and the ends are the places to cut at.
A match takes some hundred bytes a character, so texts over :data:`STRETCH`
characters are matched in stretches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoloom.llm.frames import free_name, table

CHARACTER = "."
WORD = r"\s*\S+\s*"  # with the space around it
STRETCH = 1_000_000


@dataclass(frozen=True)
class Marks:
    """What introduces each part. No mark may begin inside another one."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


@dataclass(frozen=True)
class Shares:
    """Of 100 texts, how many are cut; of 100 cut ones, how many have the
    suffix first."""

    cut: int = 90
    suffix_first: int = 20


MADE = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
                  ("output", pa.string())])
MADE_DDL = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def draws(key: object, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the key and the seed only."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[at:at + 4], "big") for at in (0, 4, 8, 12)]


def unit_ends(text: str, units: regex.Pattern) -> Sequence[int]:
    """Where each unit of ``text`` ends; none if it is no sequence of units."""
    if len(text) <= STRETCH:
        match = units.fullmatch(text)
        return match.ends(1) if match else []
    found, at = [], 0
    while at < len(text):
        last = at + STRETCH >= len(text)
        match = units.match(text, at, min(len(text), at + STRETCH))
        ends = match.ends(1)
        if not ends or last and ends[-1] < len(text):
            return []
        # A stretch may cut its last unit short, so the next one starts before it.
        found.append(np.array(ends if last or len(ends) == 1 else ends[:-1]))
        at = int(found[-1][-1])
    return np.concatenate(found)


def rearrange(text: str, draw: list[int], units: regex.Pattern, marks: Marks, shares: Shares) -> tuple:
    """The values of :data:`MADE` for one text."""
    ends = unit_ends(text, units)
    n = len(ends)
    marked = marks.prefix in text or marks.suffix in text or marks.middle in text
    if not n or marked or draw[2] % 100 >= shares.cut:
        return n, "plain", None, None, text
    first, second = sorted((draw[0] % (n + 1), draw[1] % (n + 1)))
    left, right = (int(ends[cut - 1]) if cut else 0 for cut in (first, second))
    prefix, middle, suffix = marks.prefix + text[:left], marks.middle + text[left:right], marks.suffix + text[right:]
    if draw[3] % 100 < shares.suffix_first:
        return n, "spm", left, right - left, suffix + prefix + middle
    return n, "psm", left, right - left, prefix + suffix + middle


def fill_in_middle(rows: DataFrame, key: str = "doc_id", text: str = "text", into: str = "fim", unit: str = CHARACTER,
                   marks: Marks = Marks(), shares: Shares = Shares(), seed: int = 1) -> DataFrame:
    """``rows`` with a column ``into``: struct<n, form, prefix_chars,
    middle_chars, output>.

    ``n`` is the text's length in units, ``form`` is ``psm``, ``spm`` (suffix
    first) or ``plain`` (not cut), and ``output`` the text to train on. Plain
    texts have no part lengths. Null texts count as empty ones, which stay
    plain, as do texts that hold a mark or are no sequence of units. Where a
    text is cut depends on its key only: repeated keys are cut alike if their
    texts are equal, and a null key counts as an empty one. A column named
    ``into`` is replaced.
    """
    units = f"({unit})*"

    def cut(texts: pa.Array, keys: pa.Array) -> pa.Array:
        pattern = regex.compile(units, regex.DOTALL)
        made = [rearrange(value or "", draws(own, seed), pattern, marks, shares)
                for value, own in zip(texts.to_pylist(), keys.to_pylist(), strict=True)]
        columns = zip(*made, strict=True) if made else [[]] * len(MADE)
        return pa.StructArray.from_arrays([pa.array(values, field.type) for values, field in zip(columns, MADE, strict=True)],
                                          fields=list(MADE))
    made = F.arrow_udf(cut, MADE_DDL)(F.col(text), F.col(key).cast("string"))
    fresh = free_name(rows, "made")
    return rows.withColumn(fresh, made).drop(into).withColumnRenamed(fresh, into)


def restored(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, "|".join(regex.escape(mark) for mark in (marks.prefix, marks.suffix, marks.middle)), -1)
    one, two, last = (F.get(parts, F.lit(at)) for at in (1, 2, 3))
    return F.when(form == "psm", F.concat(one, last, two)).when(form == "spm", F.concat(two, last, one)).otherwise(output)


def document_middles(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut for fill-in-the-middle training: its length, form,
    part lengths, and the digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(table(spark, root, "documents").select("doc_id", "text"))

    def digest(value: Column) -> Column:
        return F.sha2(value.cast("binary"), 256)
    return made.select("doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
                       digest(F.col("fim.output")).alias("output_sha256"),
                       digest(restored(F.col("fim.output"), F.col("fim.form"))).alias("restored_sha256"))
