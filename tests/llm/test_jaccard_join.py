from __future__ import annotations

import random
import re

from odd_texts import ODD, prose

from transitscore.llm import jaccard_join
from transitscore.llm.jaccard_join import near_duplicates, one_of_each_group


def changed(text: str, seed: int, words: int) -> str:
    split = text.split(" ")
    for at in random.Random(seed).sample(range(len(split)), words):
        split[at] = f"new{seed}x{at}"
    return " ".join(split)


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def expected(texts: list[str | None]) -> list[tuple[int, int]]:
    sets = [shingles(t) for t in texts]
    near = [[j for j, b in enumerate(sets) if j != i and (a == b or len(a & b) >= 0.8 * len(a | b))] for i, a in enumerate(sets)]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min([label[i], *(label[j] for j in near[i])]) for i in range(len(texts))]
    return [(label[i], len(near[i])) for i in range(len(texts))]


def test_equals_brute_force(spark, monkeypatch):
    base = prose(1, 300)
    texts = [prose(i, 120) for i in range(20, 40)] + [changed(base, i, 1 + i % 12) for i in range(60)]
    texts += [base, base.upper(), base, prose(21, 120) + " end", "a b c", "A, b; c!", "a b", *ODD]
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, node long").repartition(4)
    want = expected(texts)
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(df).collect()}
    assert [got[i] for i in range(len(texts))] == want
    kept = [r.doc_id for r in one_of_each_group(df).collect()]
    assert sorted(kept) == sorted({label for label, _ in want})


def test_groups_larger_than_a_block():
    # The same rows as one cell and as blocks, compared without Spark.
    import pyarrow as pa

    base = prose(2, 200)
    texts = [changed(base, i, i % 9) for i in range(90)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(90)), "row_key": list(range(90)), "text": texts})
    signed = next(jaccard_join._signed(iter([batch])))
    count = {}
    for bands in signed.column("bands").to_pylist():
        for b in bands:
            count[b] = count.get(b, 0) + 1
    results = []
    for block in (1024, 16):
        jaccard_join.BLOCK = block
        rows = pa.RecordBatch.from_pydict({
            "text": texts, "node": signed.column("node"), "copies": [1] * 90,
            "buckets": [[{"bucket": b, "size": count[b]} for b in bands if count[b] > 1] for bands in signed.column("bands").to_pylist()],
        })
        members = pa.Table.from_batches(jaccard_join._members(iter([rows]))).sort_by("cell").combine_chunks()
        links: dict[int, int] = {}
        for found in jaccard_join._compared(iter(members.to_batches()), 0.8, 1e-6):
            for name, n in zip(found.column("node").to_pylist(), found.column("links").to_pylist()):
                node = tuple(name.values())
                links[node] = links.get(node, 0) + n
        results.append(links)
    jaccard_join.BLOCK = 1024
    assert results[0] == results[1]
    assert sum(results[0].values()) > 90


def test_repeated_rows_null_ids_and_no_rows(spark):
    df = spark.createDataFrame([(None, "a b"), (None, "a b"), (7, "a b"), (None, "c")], "doc_id long, text string")
    got = sorted((r.class_id or -1, r.n_links) for r in near_duplicates(df).collect())
    assert got == [(-1, 0), (7, 2), (7, 2), (7, 2)]
    assert one_of_each_group(df).count() == 2
    assert near_duplicates(df.limit(0)).collect() == []
