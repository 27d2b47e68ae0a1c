from __future__ import annotations

from odd_texts import ODD, prose
from pyspark.sql import functions as F

from transitscore.llm.mixing import mixed_to_targets

TELLING = {"sport": ["goal", "match", "league"], "law": ["court", "appeal", "clause"], "food": ["salt", "oven", "dough"]}


def tables(spark):
    rows, truth = [], {}
    for i in range(900):
        domain = ["sport", "sport", "sport", "law", "law", "food"][i % 6]
        words = prose(i, 20 + i % 50).split()
        for k, at in enumerate(range(3, 18, 6)):
            words[at] = TELLING[domain][(i + k) % 3]
        truth[i] = domain
        rows.append((i, " ".join(words), 1.0))
    rows += [(2000 + i, t, 1.0) for i, t in enumerate(ODD)] + [(None, "goal", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rate double")
    labelled = spark.createDataFrame([(i, d) for i, d in truth.items() if i % 3 == 0 or i % 7 == 0] + [(None, "law"), (1, None)], "doc_id long, domain string")
    return docs, labelled, truth


def test_totals_match_targets_and_held_out_domains_are_right(spark):
    docs, labelled, truth = tables(spark)
    weights = {"sport": 0.2, "law": 0.5, "food": 0.3, "absent": 0.4}
    out = mixed_to_targets(docs, labelled, weights)
    rows = out.collect()
    assert len(rows) == docs.count() and all(r.rate >= 0 for r in rows)
    words = sum(r.n_words for r in rows)
    for domain in TELLING:
        total = sum(r.rate * r.n_words * r.domains[domain] for r in rows)
        assert abs(total / words - weights[domain]) < 0.002
    held_out = [r for r in rows if r.doc_id in truth and r.doc_id % 3 and r.doc_id % 7]
    right = sum(max(r.domains, key=r.domains.get) == truth[r.doc_id] for r in held_out)
    assert right >= 0.95 * len(held_out)


def test_nothing_labelled_and_no_rows(spark):
    docs, labelled, _ = tables(spark)
    assert mixed_to_targets(docs, labelled.limit(0), {"law": 1}).filter("rate = 1").count() == docs.count()
    assert mixed_to_targets(docs.limit(0), labelled, {"law": 1}).collect() == []
    only = mixed_to_targets(docs, labelled, {"law": 1, "sport": 0, "food": 0})
    assert only.agg(F.min("rate")).first()[0] >= 0


def test_a_domain_with_few_labels_keeps_its_share(spark, caplog):
    docs, labelled, truth = tables(spark)
    food = [i for i, domain in truth.items() if domain == "food"][:5]
    few = labelled.filter(F.col("doc_id").isin(food) | (F.col("domain") != "food")).union(
        spark.createDataFrame([(i, "food") for i in food], labelled.schema)
    ).distinct()
    weights = {"sport": 0.5, "law": 0.4, "food": 0.1, "absent": 0.4}
    rows = mixed_to_targets(docs, few, weights).collect()
    words = sum(r.n_words for r in rows)
    for domain in TELLING:
        assert abs(sum(r.rate * r.n_words * r.domains[domain] for r in rows) / words - weights[domain]) < 0.002
    assert [r.getMessage().split(": ")[1] for r in caplog.records if r.name.endswith("mixing")] == ["absent"]
