from __future__ import annotations

import re
from collections import Counter

from odd_texts import ODD, prose

from transitscore.llm.substring_dedup import remove_repeated_passages


def expected(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def test_equals_brute_force(spark):
    shared, loop = prose(1, 60), "tick tock " * 40
    texts = [prose(i, 150) for i in range(10, 30)]
    texts += [prose(40, 50) + " " + shared + " " + prose(41, 20), shared, "x " + shared, loop, prose(42, 34), prose(42, 34)]
    texts += [prose(43, 35), prose(43, 35), prose(44, 80) + "\n" + prose(44, 80), prose(10, 150)[:-1] + "!", *ODD]
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(5)
    for window in (35, 7):
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(df, window=window).collect()}
        assert [got[i] for i in range(len(texts))] == expected(texts, window)


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = prose(5, 40)
    df = spark.createDataFrame([(None, text), (None, text), (1, "short")], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeated_passages(df).collect()) == [0, 40, 40]
    assert remove_repeated_passages(df.limit(0)).collect() == []
