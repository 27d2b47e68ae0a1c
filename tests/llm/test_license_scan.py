from __future__ import annotations

import re

from odd_texts import ODD, prose

from transitscore.llm.license_scan import NOTICES, PHRASES, licence_notices


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_equals_brute_force(spark):
    lines = [prose(i, 30).replace("\n", " ") for i in range(6)]
    long_line = " ".join(lines)
    texts = ["\n".join([lines[i % 6], notice + ".", lines[1]]) for i, notice in enumerate(NOTICES)]
    texts += [long_line[: 200 * i] + " " + notice + " " + long_line for i, notice in enumerate(NOTICES)]
    texts += ["ALL RIGHTS\nreserved", "cc-by cc by", "licensed under cc by 4.0", "all all rights reserved reserved", long_line, *ODD]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int").repartition(3)
    got = {r.doc_id: r for r in licence_notices(df).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        found = words(text)
        places = [(label, at) for p, label in PHRASES.items() for at in range(len(found)) if found[at : at + len(p.split())] == p.split()]
        assert got[i].n_words == len(found)
        assert sorted((p.label, p.start) for p in got[i].phrases) == sorted(places)
        # Notices in lines that are not cut, by comparing all word sets.
        want = {
            label for line in (text or "").split("\n") if len(words(line)) <= 32 for notice, label in NOTICES.items()
            if len(set(words(notice)) & set(words(line))) >= 0.9 * len(set(words(notice))) - 1e-9
        }
        labels = {n.label for n in got[i].notices}
        assert want <= labels
        for n in got[i].notices:
            block = set(found[n.start : n.end])
            held = [len(set(words(notice)) & block) / len(set(words(notice))) for notice, label in NOTICES.items() if label == n.label]
            assert n.containment in held and n.containment >= 0.9
    for i, label in enumerate(NOTICES.values()):
        assert label in {n.label for n in got[i].notices} & {n.label for n in got[len(NOTICES) + i].notices}
    assert licence_notices(df.limit(0)).collect() == []


def test_short_mit_notices_are_found(spark):
    lines = ["Released under the MIT License.", "This project is licensed under the MIT license.", "He teaches at MIT under the old rules."]
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r.doc_id: {(n.label, n.containment) for n in r.notices} for r in licence_notices(df).collect()}
    assert got == {0: {("mit", 1.0)}, 1: {("mit", 1.0)}, 2: set()}


def test_words_of_notices_in_ordinary_sentences_are_no_notice(spark):
    lines = [
        "We keep all the seats that were reserved, and your rights too.", "The license under which MIT Press books are released.",
        "GNU grazes; the general public has a license for lesser roads.", "This library is free under the GNU Lesser General Public License.",
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r.doc_id: [n.label for n in r.notices] for r in licence_notices(df).collect()} == {0: [], 1: [], 2: [], 3: ["lgpl"]}


def test_wrapped_notices_are_found_whole(spark):
    texts, labels = [], []
    for notice, label in NOTICES.items():
        parts = notice.split(" ")
        middle = len(parts) // 2
        texts.append(f"{prose(1, 90)}\n# {' '.join(parts[:middle])}\n# {' '.join(parts[middle:])}\n{prose(2, 90)}")
        texts.append("Copyright\n" + "\r\n * ".join(parts))
        labels += [label, label]
    texts += ["All of them came.\n" + prose(3, 40) + "\nTheir rights were\nreserved.", "Released under the\nMIT"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.notices for r in licence_notices(df).collect()}
    for i, label in enumerate(labels):
        assert [(n.label, n.containment) for n in got[i]].count((label, 1.0)) == 1, texts[i]
        whole = next(n for n in got[i] if n.label == label)
        assert set(words(texts[i])[whole.start : whole.end]) == set(words(list(NOTICES)[i // 2]))
    assert got[len(labels)] == got[len(labels) + 1] == []
