"""Small invented tables with awkward rows, shared by the tests of the text operators."""

from __future__ import annotations

import random

WORDS = ["ash", "Birch", "cedar", "élan", "fir", "gum", "holly", "ivy", "juniper", "kapok", "larch", "maple"]


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Invented prose of sentences and lines, the same for the same seed."""
    rng = random.Random(seed)
    out = []
    for i in range(words):
        number = rng.randrange(vocabulary)
        word = WORDS[number % 12] + WORDS[number // 12 % 12].lower() + "aeiou"[number // 144 % 5]
        out.append(word + ("." if i % 11 == 10 else "") + ("\n" if i % 40 == 39 else " "))
    return "".join(out).strip()


ODD = [None, "", " \n\t ", "one", "ß", "a\x00b \x85 c d", "x" * 5000, "word " * 3000, "🦉🦉 owl ́", "\n\n\n"]
