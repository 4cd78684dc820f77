"""The corpus operators over the tables of a folder: ``(spark, base_dir)`` to a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import (
    mixing,
    nearest,
    ngram_join,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    repeated_passages,
    simhash,
    toxicity,
)
from rivulet.llm.common import read_table


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without 50-byte passages that an earlier one has."""
    return repeated_passages.kept_digests(read_table(spark, base_dir, "documents"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document."""
    return quality_classifier.scored_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes of every document."""
    return mixing.mixed_documents(read_table(spark, base_dir, "documents"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest others of every vector whose id is divisible by 20."""
    return nearest.nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.duplicate_groups(read_table(spark, base_dir, "documents"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.personal_data(read_table(spark, base_dir, "documents"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    return toxicity.scored_toxicity(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts of every document, and whether it is kept; documents labelled good are the trusted ones."""
    trusted = read_table(spark, base_dir, "labels").where("quality = 1")
    return quality_rules.judged(read_table(spark, base_dir, "documents"), trusted)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of 4096."""
    return packing.packed_documents(read_table(spark, base_dir, "documents"))


def near_same_shingles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of every document's set of word shingles, and its group of documents with nearly the same ones."""
    return ngram_join.ngram_components(read_table(spark, base_dir, "documents"))
