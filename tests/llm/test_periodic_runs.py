from __future__ import annotations

import random
import re

from odd_texts import ODD, prose

from transitscore.llm.periodic_runs import periodic_runs


def expected(text: str | None) -> tuple[int, list[tuple[int, int, int]], str]:
    """Tries every period on every stretch."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(12, 2 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    runs = sorted((s, e - s, q) for (s, e), q in found.items())
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def test_equals_brute_force(spark):
    rng = random.Random(4)
    texts = [prose(1, 20) + " a b c" * 9 + " " + prose(2, 30), " ".join([prose(3, 70)] * 3), "x " * 300 + "y " + "x " * 300, "a b " * 5 + "a", "a b " * 6, *ODD]
    # Few different words make many runs that overlap and lie in each other.
    texts += [" ".join(rng.choices("ab", [1, rng.randint(1, 9)], k=rng.randrange(400))) for _ in range(150)]
    for _ in range(150):
        words = prose(rng.randrange(99), 40).split()
        for _ in range(rng.randrange(5)):
            a, b = sorted(rng.choices(range(len(words)), k=2))
            words[b:b] = (words[a : b + 1] * 4)[: rng.randrange(1, 3 * (b - a) + 3)]
        texts.append(" ".join(words[:900]))
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, id int").repartition(4)
    got = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(df).collect()}
    for i, text in enumerate(texts):
        assert got[i] == expected(text), (i, text)


def test_long_texts_null_ids_repeated_rows_and_no_rows(spark):
    loop = "tick tock " * 400_000
    unspaced = "x" * 5_000_000
    df = spark.createDataFrame([(None, loop), (2, prose(8, 100_000)), (3, f"{unspaced} {unspaced}y"), (4, "a " * 12), (4, "a " * 12)], "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs][:3], len(r.collapsed)) for r in periodic_runs(df).collect()))
    assert got[0] == (0, 800_000, [(0, 800_000, 2)], 9)
    assert got[1][1] == 100_000
    assert got[2][1:] == (2, [], 10_000_002)
    assert got[3] == got[4] == (4, 12, [(0, 12, 1)], 1)
    assert periodic_runs(df.limit(0)).collect() == []
