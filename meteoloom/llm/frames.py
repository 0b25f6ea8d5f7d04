"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoloom.session import fresh_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored Parquet table ``name`` under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back, so
    that later steps neither recompute it nor depend on one executor."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def fold(key: Column, parts: int) -> Column:
    """The fold (0 to ``parts`` - 1) of a row: crc32 of its key as text."""
    return F.crc32(key.cast("string").cast("binary")) % F.lit(parts)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has it."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often and however
    deep in lambdas ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
