"""From raw documents to token ids: a corpus pipeline in five stages.

Each stage reads what the one before it kept, written as Parquet. All but the
last return the columns of ``documents``; the last returns each document's id
with its token ids and decoded text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meteoloom.llm import bpe, decontamination, near_duplicates, personal_data, quality
from meteoloom.llm.frames import stored, table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.learn(docs, table(spark, sf_dir, "labels"))
    return quality.score_quality(docs, model).where("predicted = 1").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids and decoded text."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER)
    encoded = bpe.encode(docs.select("doc_id", "text"), tokenizer)
    return encoded.select("doc_id", "ids", bpe.decoded(encoded["ids"], tokenizer).alias("decoded"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark),
    ("personal data", hide_personal_data),
    ("BPE encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
