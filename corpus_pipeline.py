"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame; `folder` holds
the other corpus tables.  All but the last return documents with the columns
they came with.  `run` writes every stage's result and reads it again, so that
a stage starts from finished files whatever happened to the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlink.llm import decontaminate, near_dedup, packing, quality, secret_scan
from rosterlink.llm.tables import read_table, stored
from rosterlink.llm.tokens import default_tokenizer


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.good_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.one_of_each(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    return decontaminate.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return secret_scan.without_secrets(docs, secret_scan.default_ranks())


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts and pack them into padded training sequences."""
    return packing.training_sequences(docs, default_tokenizer())


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_decontamination", drop_benchmark),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in `folder`."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
