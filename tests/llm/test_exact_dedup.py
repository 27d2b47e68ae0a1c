from __future__ import annotations

import hashlib

from odd_texts import ODD, prose

from transitscore.llm import exact_dedup, group_join
from transitscore.llm.exact_dedup import equal_texts


def expected(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    fold = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
    groups: dict[str, list] = {}
    for i, text in rows:
        groups.setdefault(fold(text), []).append(i)
    out = []
    for i, text in rows:
        own = groups[fold(text)]
        keep = max((x for x in own if x is not None), default=None)
        out.append((i, keep, len(own), i == keep, hashlib.sha256(fold(text).encode()).hexdigest()))
    return sorted(out, key=str)


def test_equals_brute_force(spark, monkeypatch):
    texts = [prose(i % 40, 30) for i in range(90)] + [prose(3, 30).upper(), "Élan", "élan", "ÉLAN", "éLAN", *ODD, *ODD[:5], "long " * 200_000]
    rows = [*enumerate(texts), (7, texts[7]), (None, "no id"), (None, "No ID"), (None, texts[3]), *((1000 + i, "Hot copy") for i in range(300))]
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, id int, fingerprint string").repartition(6)
    assert sorted(map(tuple, equal_texts(df).collect()), key=str) == expected(rows)
    # Nearly all groups then take the way of the less frequent ones.
    monkeypatch.setattr(exact_dedup, "LARGEST", 1)
    monkeypatch.setattr(group_join, "LARGEST", 1)
    assert sorted(map(tuple, equal_texts(df).collect()), key=str) == expected(rows)


def test_no_rows(spark):
    assert equal_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_filters_merge_without_loss():
    import numpy as np
    import pyarrow as pa

    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 63, 5000, np.uint64)[rng.integers(0, 5000, 9000)]
    values[:40] = values[40:80] ^ np.uint64(1)  # remainders of one quotient
    parts = pa.Table.from_batches([exact_dedup._sections(p, 6) for p in np.array_split(values, 7)])
    found = {}
    for section in set(parts.column("section").to_pylist()):
        own = exact_dedup._merged_section(parts.filter(pa.compute.equal(parts.column("section"), section)))
        found |= dict(zip(own.column("fingerprint").to_pylist(), own.column("n").to_pylist()))
    unique, counts = np.unique(values, return_counts=True)
    assert found == {int(v): int(n) for v, n in zip(unique.view(np.int64), counts) if n > 1}
