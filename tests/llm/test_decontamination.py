from __future__ import annotations

import random

import numpy as np
from odd_texts import ODD, prose

from transitscore.llm import decontamination
from transitscore.llm.decontamination import aligned, benchmark_passages, without_benchmark_passages


def edited(text: str, seed: int, edits: int) -> str:
    rng, letters = random.Random(seed), list(text)
    for _ in range(edits):
        at = rng.randrange(len(letters))
        letters[at : at + rng.randrange(2)] = rng.choice(["", "q", "ü"])
    return "".join(letters)


def distance(item: str, text: str) -> int:
    """Fewest edits between ``item`` and any part of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j - 1] + (a != b), last[j] + 1, row[-1] + 1))
    return min(row)


def test_alignment_equals_full_table():
    code = lambda t: np.array([ord(c) for c in t], np.uint32)
    for seed in range(60):
        item = prose(seed, 8)
        text = "abc " * (seed % 3) + edited(item, seed, seed % 7) + " xyz" * (seed % 2)
        want, budget = distance(item, text), 6
        got = aligned(code(item), code(text), budget)
        assert (got and got[0]) == (want if want <= budget else None)
        if got:
            assert distance(item, text[got[1] : got[2]]) == want


def test_finds_every_planted_item(spark):
    items = [(i, prose(1000 + i, 12 + i)) for i in range(12)] + [(90, "short"), (91, None), (92, prose(1003, 15))]
    rows, planted = [], set()
    for i in range(80):
        text = prose(i, 100)
        if i % 2:
            item, wanted = items[i % 12]
            text = text[: i * 5] + edited(wanted, i, i % 4) + text[i * 5 :]
            planted.add((i, item))
            if item == 3:
                planted.add((i, 92))
        rows.append((i, text, 0))
    rows += [(100 + i, t, 0) for i, t in enumerate(ODD)] + [(None, items[5][1].upper(), 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, item_id int").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_passages(df, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted | {(None, 5)}
    texts, wanted = dict((r[0], r[1]) for r in rows), dict(items)
    for r in (r for r in found if r.doc_id is not None):
        assert distance(wanted[r.item_id].lower(), texts[r.doc_id][r.start : r.end].lower()) == r.edits <= 3
    kept = without_benchmark_passages(df, bench)
    assert kept.columns == df.columns and kept.count() == len(rows) - 41
    assert benchmark_passages(df, bench.limit(0)).collect() == [] == benchmark_passages(df.limit(0), bench).collect()


def test_short_items_match_exactly(spark):
    items = [(1, "Zq7"), (2, "zq7 éü"), (3, "elevenchars"), (4, "twelve chars"), (5, ""), (6, "aa")]
    texts = ["no such thing", "x ZQ7 y zq7", "é zq7 éü", "ELEVENCHARS, twelve  chars", "twelve chars", "aaaaa", "elevenchar", *ODD]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = benchmark_passages(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    want = set()
    for i, text in enumerate(texts):
        for item, wanted in items:
            at = (text or "").lower().find(wanted.lower()) if wanted else -1
            while at >= 0:
                want.add((i, item, at, at + len(wanted), 0))
                at = text.lower().find(wanted.lower(), at + len(wanted))
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    kept = without_benchmark_passages(df, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.count() == len(texts) - 1


def test_long_texts_are_searched_in_blocks():
    import pyarrow as pa

    class Shared:
        value = decontamination.indexed([(i, prose(500 + i, 9 + i)) for i in range(8)] + [(9, "zq7é")], 0.05)

    text = "ü".join(prose(i, 60) + edited(prose(500 + i % 8, 9 + i % 8), i, i % 3) + " zq7é " for i in range(40))
    batch = pa.RecordBatch.from_pydict({"id": [7, 8], "text": [text, "short"]})
    rows = lambda block: sorted(tuple(r.values()) for b in decontamination._found(iter([batch]), Shared, block) for r in b.to_pylist())
    whole = rows(1 << 20)
    assert len(whole) >= 80 and rows(3000) == whole == rows(1001)
