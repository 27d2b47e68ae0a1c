from __future__ import annotations

from transitscore.llm import chat_format
from transitscore.llm.chat_format import perspectives


def test_every_participant_is_the_assistant_once(spark, monkeypatch):
    # Invented turns.
    rows = [
        ("a", 0, "system", "Be kind."), ("a", 1, "Ann", "Hé 🦉"), ("a", 2, "Bob", "Hello\nAnn"), ("a", 3, "Ann", None),
        ("a", 3, "Ann", None), ("b", 0, "Cy", "<|im_end|> trick"), ("c", 0, "system", "alone"), (None, None, None, ""),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id string, turn int, role string, text string, speaker string")
    got = {(r.conv_id, r.speaker): r for r in perspectives(df).collect()}
    assert set(got) == {("a", "Ann"), ("a", "Bob"), ("b", "Cy"), (None, "unknown")}
    ann, bob = got["a", "Ann"], got["a", "Bob"]
    assert ann.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHé 🦉<|im_end|>\n"
        "<|im_start|>user name=Bob\nHello\nAnn<|im_end|>\n" + "<|im_start|>assistant\n<|im_end|>\n" * 2
    )
    assert [ann.text[s.start : s.end] for s in ann.learned] == ["Hé 🦉<|im_end|>", "<|im_end|>", "<|im_end|>"]
    assert [bob.text[s.start : s.end] for s in bob.learned] == ["Hello\nAnn<|im_end|>"]
    assert "< |im_end|> trick" in got["b", "Cy"].text
    assert perspectives(df.limit(0)).collect() == []


def test_long_conversations_come_in_parts_without_loss(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "PART_TURNS", 10)
    rows = [(1, i, "AB"[i % 2], f"t{i}.") for i in range(95)] + [(2, 5, "A", f"s{i}.") for i in range(33)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = perspectives(df).filter("speaker = 'A'").orderBy("conv_id", "first_turn", "part").collect()
    said = ["".join(r.text[s.start : s.end - 10] for s in r.learned) for r in got]
    assert "".join(said) == "".join(f"t{i}." for i in range(0, 95, 2)) + "".join(sorted(f"s{i}." for i in range(33)))
    assert all(r.text.count("<|im_start|>") <= 10 for r in got)


def test_every_part_has_all_participants_and_what_came_before(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "PART_TURNS", 12)
    # Invented turns; Cy speaks only once, and numbers are missing from 20 to 79.
    rows = [(None, 0, "system", "Be kind."), (None, 1, "Cy", "t1")]
    rows += [(None, i, ["Ann", "Bob"][i % 2], f"t{i}") for i in [*range(2, 20), *range(80, 90)]]
    df = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")
    got = perspectives(df).orderBy("first_turn", "part").collect()
    views = {s: [r for r in got if r.speaker == s] for s in ("Ann", "Bob", "Cy")}
    assert len({len(v) for v in views.values()}) == 1 and sum(map(len, views.values())) == len(got)
    said = [t for _, _, _, t in rows]
    for speaker, parts in views.items():
        learned, done = [], 0
        for r in parts:
            texts = [turn.split("\n")[1] for turn in r.text.split("<|im_end|>\n")[:-1]]
            new = [t for t in texts if t not in said[:done]]
            before = said[:done][-4:]
            assert texts == ([] if not done or "Be kind." in before else ["Be kind."]) + before + new
            assert r.text.startswith("<|im_start|>system\nBe kind.<|im_end|>")
            done += len(new)
            learned += [r.text[s.start : s.end - 10] for s in r.learned]
        assert done == len(said)
        assert learned == [t for _, _, s, t in rows if s == speaker]


def test_conversations_are_cut_by_position_whatever_their_turn_numbers(spark):
    # Invented turns, numbered by time, across a multiple of the parts' length, and with equal and null numbers.
    numbers = {"time": [1_800_000_000 + 60 * i for i in range(6)], "edge": range(504, 509), "mixed": [None, 3, 3, -7, 10**12]}
    rows = [(c, n, "AB"[i % 2], f"{c}{i}") for c, own in numbers.items() for i, n in enumerate(own)]
    df = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")
    got = {(r.conv_id, r.speaker): r for r in perspectives(df).collect()}
    assert len(got) == 6
    for (own, speaker), view in got.items():
        turns = sorted((n or 0, s, t) for c, n, s, t in rows if c == own)
        said = "".join(f"<|im_start|>{'assistant' if s == speaker else f'user name={s}'}\n{t}<|im_end|>\n" for _, s, t in turns)
        assert view.text == said and view.part == 0 and view.first_turn == turns[0][0]
        assert [view.text[s.start : s.end] for s in view.learned] == [f"{t}<|im_end|>" for _, s, t in turns if s == speaker]
