"""A training corpus from raw documents, in five stages.

Documents of low quality go; one of each group of near-duplicates stays;
personal data is replaced by its kind; sources are mixed to their target
weights; the rest is packed into sequences of tokens.  Each stage takes
``(spark, docs, sf_dir)`` and returns the next one's documents, the last one
the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import mixing, packing, pii, quality_classifier, simhash
from rivulet.llm.common import read_table, staged


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from ``labels``, scores a half or more."""
    score = quality_classifier.scorer(quality_classifier.fit(docs, read_table(spark, sf_dir, "labels")))
    return docs.withColumn("score_", score("text")).where("score_ >= 0.5").drop("score_")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_duplicates(docs)


def private_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without personal data; ``n_chars`` follows the new text."""
    return pii.redacted(docs).withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")).select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many copies of each document as the mix of sources takes."""
    return mixing.resampled(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents and their places in sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("SimHash near-dedup", distinct_documents),
    ("PII", private_documents),
    ("mixing sources to target weights", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
