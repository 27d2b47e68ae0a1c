"""Prepares a corpus for training: from raw documents to a clean, mixed set.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitscore.llm.decontamination import without_benchmark_passages
from transitscore.llm.jaccard_join import one_of_each_group
from transitscore.llm.mixing import mixed_to_targets
from transitscore.llm.quality_classifier import quality_score
from transitscore.llm.queries import DOMAIN_SHARES, GOOD_SCORE, domains, held_out
from transitscore.llm.secret_scan import without_secrets
from transitscore.sources.tables import read_table, stored


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    labels = read_table(spark, data_dir, "labels")
    score = quality_score(docs, labels, learn_from=~held_out(F.col("doc_id")))
    return docs.filter(score(F.col("text")) >= GOOD_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that hold a benchmark item."""
    return without_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts a mark in place of each secret."""
    return without_secrets(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds ``rate``, how often to read each document; those with a rate of 0 go."""
    rates = mixed_to_targets(docs, domains(read_table(spark, data_dir, "labels")), DOMAIN_SHARES)
    of_id = rates.groupBy("doc_id").agg(F.max("rate").alias("rate")).filter("rate > 0")
    own = [docs[c] for c in docs.columns if c != "rate"]
    return docs.join(of_id, docs["doc_id"].eqNullSafe(of_id["doc_id"])).select(*own, of_id["rate"])


STAGES = [
    ("quality classifier", drop_poor),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("domain mix", mix_domains),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder, each stage's result written before the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
