from __future__ import annotations

import random

from odd_texts import ODD, prose
from pyspark.sql import functions as F

from transitscore.llm.quality_classifier import quality_score, quality_scores


def poor(seed: int) -> str:
    """Made-up junk: shouting, symbols and words said twice."""
    rng = random.Random(seed)
    words = prose(seed, 30 + seed % 60).split()
    return " ".join(rng.choice([w.upper() + "!!!", "$$$ ###", f"{w} {w} {w}", w]) for w in words)


def tables(spark):
    texts = [(i, poor(i) if i % 3 == 0 else prose(i, 30 + i % 90)) for i in range(600)]
    rows = texts + [(1000 + i, t) for i, t in enumerate(ODD)] + [(None, poor(3)), (None, prose(4, 80)), texts[0]]
    docs = spark.createDataFrame([(*r, 7.0, "x") for r in rows], "doc_id long, text string, score double, stats string")
    labels = [(i, int(i % 3 > 0)) for i in range(600)] + [(None, 1), (5, None), (700, 0), (1, 1)]
    return docs, spark.createDataFrame(labels, "doc_id long, quality int")


def test_held_out_documents_are_told_apart(spark):
    docs, labels = tables(spark)
    rows = quality_scores(docs, labels, learn_from=F.col("doc_id") % 2 == 0).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 2]
    right = sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in unseen)
    assert right >= 0.97 * len(unseen)
    assert sorted(r.score >= 0.5 for r in rows if r.doc_id is None) == [False, True]
    assert len({r.score for r in rows if r.doc_id == 0}) == 1


def test_without_labels_or_rows(spark):
    docs, labels = tables(spark)
    assert quality_scores(docs, labels.filter("quality = 1")).filter("score = 1").count() == docs.count()
    assert quality_scores(docs.limit(0), labels).collect() == []
    score = quality_score(docs, labels)
    assert docs.limit(0).filter(score(F.col("text")) > 0.5).collect() == []
