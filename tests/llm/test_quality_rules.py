from __future__ import annotations

import re
from collections import Counter
from math import comb

from odd_texts import ODD, prose
from pyspark.sql import functions as F

from transitscore.llm.quality_rules import binomial_tail, judged_quality, text_counts


def expected(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if count[run] > 1:
            covered.update(range(i, i + 3))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_python(spark):
    texts = [prose(i, 10 * i, 30) for i in range(30)] + ["a b c a b c", "a a a a", "a b\na b\n c |x| <b>", "  x y", *ODD]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: tuple(r.c) for r in df.select("doc_id", text_counts(F.col("text")).alias("c")).collect()}
    assert [got[i] for i in range(len(texts))] == [expected(t) for t in texts]


def test_binomial_tail_is_exact(spark):
    rows = [(k, n) for n in (1, 7, 400) for k in (0, 1, 5) if k <= n]
    for r in spark.createDataFrame(rows, "k long, n long").withColumn("p", binomial_tail(F.col("k"), F.col("n"), 0.02)).collect():
        assert abs(r.p - sum(comb(r.n, j) * 0.02**j * 0.98 ** (r.n - j) for j in range(r.k + 1))) < 1e-9


def test_good_documents_are_kept_and_bad_ones_are_not(spark):
    good = [(i, prose(i, 60), "en" if i % 2 else None) for i in range(8000)]
    bad = [(10_000 + i, "### | buy *** " * 30, "en") for i in range(50)] + [(11_000, "### | buy *** " * 30, "xx")]
    odd = [(12_000 + i, t, "en") for i, t in enumerate(ODD)]
    df = spark.createDataFrame(good + bad + odd, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i, _, _ in good] + [(i, 0) for i, _, _ in bad] + [(None, 1)], "doc_id long, quality int")
    kept = {r.doc_id for r in judged_quality(df, labels).filter("passes").collect()}
    assert sum(i < 8000 for i in kept) >= 7840
    assert not any(10_000 <= i < 11_000 for i in kept) and 11_000 in kept
    assert judged_quality(df, labels.limit(0)).filter("passes").count() == df.count()
    assert judged_quality(df.limit(0), labels).collect() == []


def test_few_labels_and_an_unfit_rule_still_give_cutoffs(spark):
    good = [(i, prose(i, 60), "de") for i in range(300)] + [(1000 + i, f"{i} " + "x" * 80, "zh") for i in range(600)]
    bad = [(5000 + i, "### | buy *** " * 30, lang) for i, lang in enumerate(["de", "zh", "few"])]
    few = [(6000 + i, prose(i, 60), "few") for i in range(100)]
    df = spark.createDataFrame(good + bad + few, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i, _, _ in good + few], "doc_id long, quality int")
    assert {r.doc_id for r in judged_quality(df, labels).filter("not passes").collect()} == {5000, 5001}
