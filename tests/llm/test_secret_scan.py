from __future__ import annotations

import random
import re
import string

from odd_texts import ODD, prose

from transitscore.llm.secret_scan import UNUSUAL, secrets, without_secrets

ASSIGN = re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def expected(text: str | None) -> list[tuple]:
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def made_up(rng: random.Random, letters: str, size: int) -> str:
    return "".join(rng.choice(letters) for _ in range(size))


def test_spans_equal_plain_patterns(spark):
    # All credentials here are random strings made up for the test.
    rng = random.Random(4)
    key = lambda n: made_up(rng, string.ascii_letters + string.digits, n)
    texts = [
        f"é🦉 password={key(14)} x", f"Token: '{key(20)}' AKIA{made_up(rng, string.ascii_uppercase, 16)}", f"api_key = short {key(5)}",
        f"password=token:{key(12)}", f"SECRET='{'0123456789abcdef' * 2}'", "AKIA" * 4, "AKIA" * 5, "0123456789abcde", "ab" * 8,
        f"{prose(1, 50)} apikey:{key(12)} {prose(2, 50)}", *ODD, ("token=" + "a1" * 8 + " ") * 300, prose(3, 200),
    ]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    rows = {r.doc_id: r for r in secrets(df).collect()}
    for i, text in enumerate(texts):
        assert [tuple(s) for s in rows[i].secrets if s.kind != "random"] == expected(text), text
    clean = {r.doc_id: r.text for r in without_secrets(df).collect()}
    for i, text in enumerate(texts):
        for s in reversed(rows[i].secrets):
            assert text[s.start : s.end] not in clean[i]
        if not rows[i].secrets:
            assert clean[i] == text
    assert secrets(df.limit(0)).collect() == []


def test_random_strings_are_told_from_identifiers(spark):
    # Identifiers and keys are made up for the test; neither kind is in the training samples.
    rng = random.Random(5)
    words = [w.strip(".,\n") for w in prose(7, 400).split()]
    names = [f"{rng.choice(words)}{rng.choice(words).title()}{rng.randrange(10)}" for _ in range(200)]
    keys = [made_up(rng, string.ascii_letters + string.digits, 24) for _ in range(200)]
    df = spark.createDataFrame([(i, f"see {t} there") for i, t in enumerate(names + keys)], "doc_id long, text string")
    text = spark.createDataFrame([(1000 + i, prose(i, 200)) for i in range(50)], "doc_id long, text string")
    found = {r.doc_id for r in secrets(df.union(text)).filter("size(secrets) > 0").collect()}
    assert sum(i < 200 for i in found) <= 4 and sum(200 <= i < 400 for i in found) >= 196
    assert not any(i >= 1000 for i in found)


def test_unusual_strings_count_only_apart_from_certain_secrets(spark):
    # All strings are made up for the test. The evidence wanted is so low that any unusual string counts.
    rng = random.Random(6)
    key = lambda n: made_up(rng, string.ascii_letters + string.digits + "+/_=-", n)
    forms = (
        lambda: key(20), lambda: made_up(rng, "0123456789abcdef", 20), lambda: f"{key(9)}{'0a' * 9}X{'1b' * 9}", lambda: f"token={key(14)}",
        lambda: f"x1/password={key(12)}.{key(20)}", lambda: "AKIA" + "B2" * 8, lambda: f"Zz9{'AKIA' + 'B2' * 8}", lambda: "plain words",
    )
    texts = ["".join(rng.choice(forms)() + rng.choice([" ", "\n", ".", ""]) for _ in range(n)) for n in [1, 2, 3, 5, 9] * 20 + [5000]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    samples = spark.createDataFrame([("a1b2", True), ("word", False)], "text string, random boolean")
    unusual = re.compile(UNUSUAL)
    some = 0
    for row in secrets(df, samples=samples, evidence=-1e9).collect():
        known = expected(row.text)
        taken = bytearray(len(row.text))
        for _, start, end in known:
            taken[start:end] = b"\x01" * (end - start)
        others = [("random", m.start(), m.end()) for m in unusual.finditer(row.text) if not any(taken[m.start() : m.end()])]
        assert sorted(tuple(s) for s in row.secrets) == sorted(known + others), row.text[:200]
        some += len(others)
    assert some > 100


def test_marks_stand_in_place_of_secrets(spark):
    # All credentials here are made up for the test; some overlap, touch, or lie over the edges of blocks.
    rng = random.Random(8)
    key = lambda n: made_up(rng, string.ascii_letters + string.digits, n)
    forms = (lambda: f"token={key(14)}", lambda: f"secret={'0a' * 9}", lambda: f"password=AKIA{'B2' * 9}", lambda: "0a" * 9 + "AKIA" + "B2" * 8, lambda: "é🦉 ")
    texts = [("🦉" * pad) + f"secret={key(20)}" + tail for pad in (0, 4069, 4090, 4096, 8192) for tail in ("", "." * 4096, " x")]
    texts += ["".join(rng.choice(forms)() + "~ " * rng.randrange(n) for _ in range(n)) for n in (1, 3, 90, 400)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    samples = spark.createDataFrame([("a1b2", True), ("word", False)], "text string, random boolean")
    found = {r.doc_id: r.secrets for r in secrets(df, samples=samples, evidence=1e9).collect()}
    clean = {r.doc_id: r.text for r in without_secrets(df, mark="[x]").collect()}
    for i, text in enumerate(texts):
        want, at = "", 0
        for s in found[i]:
            if s.start >= at:
                want += text[at : s.start] + "[x]"
            at = max(at, s.end)
        assert clean[i] == want + text[at:], i
