"""Jobs that apply each operator to a whole table of a data folder.

Each takes ``(spark, data_dir)``; the folder holds ``documents``, ``labels``, ``benchmark``, ``pages`` and
``conversations`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitscore.llm.chat_format import perspectives
from transitscore.llm.decontamination import benchmark_passages
from transitscore.llm.exact_dedup import equal_texts
from transitscore.llm.jaccard_join import near_duplicates
from transitscore.llm.license_scan import licence_notices
from transitscore.llm.mixing import mixed_to_targets
from transitscore.llm.quality_classifier import quality_scores
from transitscore.llm.quality_rules import judged_quality
from transitscore.llm.secret_scan import KINDS, secrets
from transitscore.llm.substring_dedup import remove_repeated_passages
from transitscore.llm.url_filter import Rule, judged_urls
from transitscore.sources.tables import read_table

#: Hosts and languages of the crawl that are wanted or not.
URL_RULES = (
    Rule("com/", "allow"), Rule("example.com/en/", "block"), Rule("www.example.com/en/", "allow"),
    Rule("net/es/", "block"), Rule("net/fr/", "block"),
)
GOOD_SCORE = 0.7
#: The share of all words that each domain shall have.
DOMAIN_SHARES = {"clean": 0.95, "toxic": 0.03, "poor": 0.02}


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are kept for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An allow or block verdict for the URL of every page."""
    return judged_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, with numbers by kind and a digest of the certain ones."""
    found = secrets(read_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    certain = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *map(number, KINDS[:3]), F.sha2(listed(certain).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names, where, and how fully it has their notices."""
    found = licence_notices(read_table(spark, data_dir, "documents"))
    starts = F.transform("phrases", lambda p: p["start"])
    named, noticed = (F.transform(c, lambda p: p["label"]) for c in ("phrases", "notices"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    most = F.array_max(F.transform("notices", lambda n: n["containment"]))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(named).alias("base_labels"), joined(F.concat(named, noticed)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(most, F.lit(0.0))).alias("score"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The form counts of every document, and whether fixed and risk-controlled rules keep it."""
    found = judged_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("passes")).alias("kept"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark item."""
    return benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and its number of links."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def domains(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document."""
    domain = F.when(F.col("quality") == 0, "poor").when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain"))


def reading_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document should be read for domains to reach their target shares."""
    labelled = domains(read_table(spark, data_dir, "labels"))
    return mixed_to_targets(read_table(spark, data_dir, "documents"), labelled, DOMAIN_SHARES)


def training_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from each participant's point of view."""
    return perspectives(read_table(spark, data_dir, "conversations"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels that are not held out."""
    scored = quality_scores(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), learn_from=~held_out(F.col("doc_id"))
    )
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal texts but for the case of A-Z, and which of them stays."""
    return equal_texts(read_table(spark, data_dir, "documents"))
