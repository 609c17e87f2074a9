"""Prepares a document corpus for training: quality rules, near-duplicate
removal, benchmark decontamination, masking of personal data, tokens.

Every stage takes (spark, documents, tables_dir) and works on all that the one
before it kept.  Its result is written to the shared checkpoint folder and
read again, so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.llm import bpe, decontaminate, near_duplicates, private_data, quality
from skein.llm.staging import limit_batches, staged
from skein.sources.tables import load_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that break a quality rule."""
    limit_batches(spark)
    return quality.good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    limit_batches(spark)
    return near_duplicates.one_of_each_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark table."""
    limit_batches(spark)
    return decontaminate.clean_documents(docs, load_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    limit_batches(spark)
    return private_data.mask_private(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the packed token ids and their number."""
    limit_batches(spark)
    return bpe.encode_documents(docs, bpe.default_tokenizer())


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("personal data masking", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
