"""Judges URLs by many glob rules at once, with a bit-parallel automaton.

All patterns lie one after another in the bits of a few 64-bit words. For every character of a URL one
shift moves all partial matches of all patterns on (Shift-And); the masks of that character keep the
states that it fits. The URLs of a batch advance together, a position at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitscore.llm.text_arrays import flat_bytes


class Rule(NamedTuple):
    """``allow`` or ``block`` for a host, its subdomains and the paths that begin with a given one,
    as in ``example.com/en/``."""

    address: str
    verdict: str


#: Pages without prose worth keeping, by their address. ``*`` stands for anything.
UNWANTED_PAGES = (
    "*/login*", "*/signin*", "*/logout*", "*/cart*", "*/checkout*", "*/wp-admin/*", "*/wp-login*",
    "*/cgi-bin/*", "*.exe", "*.zip", "*.jpg", "*.png", "*.gif", "*.css", "*.js",
)


class Automaton(NamedTuple):
    """Bit masks: where patterns start, which states a byte enters or stays in, and which accept."""

    start: np.ndarray
    enter: np.ndarray
    stay: np.ndarray
    accept: np.ndarray


def compiled(patterns: Sequence[list[tuple[frozenset[int], bool]]]) -> Automaton:
    """Packs patterns, each a list of states: the bytes that fit it, and whether it may repeat freely.

    A state that repeats may also be skipped.
    """
    words = -(-sum(map(len, patterns)) // 64)
    start, accept = np.zeros(words, np.uint64), np.zeros((len(patterns), words), np.uint64)
    enter, stay = np.zeros((256, words), np.uint64), np.zeros((256, words), np.uint64)
    at = 0
    for row, pattern in enumerate(patterns):
        start[at // 64] |= np.uint64(1 << at % 64)
        for fits, repeats in pattern:
            word, bit = at // 64, np.uint64(1 << at % 64)
            enter[list(fits), word] |= bit
            if repeats:
                stay[list(fits), word] |= bit
            at += 1
        accept[row, (at - 1) // 64] |= np.uint64(1 << (at - 1) % 64)
    return Automaton(start, enter, stay, accept)


ANY, NO_SLASH = frozenset(range(256)), frozenset(range(256)) - {ord("/")}


def _states(glob: str, host_wildcard: bool = False) -> list[tuple[frozenset[int], bool]]:
    """The states of a glob. A ``*`` matches one byte or more here: URLs have a mark on either end."""
    states = []
    for letter in glob.encode():
        states.append((ANY, True) if letter == ord("*") else (frozenset([letter]), False))
    if host_wildcard:
        states[0] = (NO_SLASH, True)
    return states


def matching(automaton: Automaton, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which patterns match each whole text: a row of booleans for every text."""
    size = np.diff(offsets)
    order = np.argsort(-size, kind="stable")
    begin, lengths = offsets[:-1][order], -size[order]
    state = np.zeros((len(order), len(automaton.start)), np.uint64)
    first = automaton.start[None]
    for i in range(int(size.max(initial=0))):
        active = int(np.searchsorted(lengths, -i, "left"))
        letters, now = data[begin[:active] + i], state[:active]
        moved = now << np.uint64(1)
        moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
        # A pattern's last bit shifts into the next pattern's first; only the start may enter there.
        moved &= ~first
        if i == 0:
            moved |= first
        state[:active] = (moved & automaton.enter[letters]) | (now & automaton.stay[letters])
    out = np.empty((len(order), len(automaton.accept)), bool)
    out[order] = (state[:, None] & automaton.accept[None]).any(axis=2)
    return out


def judged_urls(
    pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url",
    unwanted: Sequence[str] = UNWANTED_PAGES,
) -> DataFrame:
    """An ``allow`` or ``block`` verdict for every URL.

    The host runs from the first ``://`` to a slash, question mark, hash or the end, with A-Z in lower
    case; the path follows up to a question mark, hash or the end. A URL without ``://``, or a null,
    has neither. Of the ``rules`` that fit, the longest address decides, and among equally long ones
    the first. Where none fits, URLs without a host and those that match an ``unwanted`` glob are
    blocked; others are allowed.

    Returns a row for each input row: the id, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` and ``unwanted`` (the first glob that matches, else null).
    """
    ranked = sorted(rules, key=lambda r: -len(r.address))
    # Hosts begin with a dot here, so that "*.example.com/" fits the host and its subdomains. Every
    # wildcard needs a byte: one mark stands before the address and one behind it.
    automaton = compiled(
        [_states(f"*.{r.address}*", host_wildcard=True) for r in ranked]
        + [_states(f"*{'' if glob[0] == '*' else '.'}{glob.lstrip('*')}".replace("**", "*") + ("" if glob[-1] == "*" else "\x01")) for glob in unwanted]
    )

    @F.arrow_udf("struct<rule int, glob int>")
    def first_match(addresses: pa.Array) -> pa.Array:
        found = matching(automaton, *flat_bytes(addresses))
        parts = found[:, : len(ranked)], found[:, len(ranked) :]
        return pa.StructArray.from_arrays(
            [pa.array(np.where(p.any(axis=1), p.argmax(axis=1), -1) if p.shape[1] else np.full(len(p), -1), pa.int32()) for p in parts],
            ["rule", "glob"],
        )

    parts = "(?s)^.*?://([^/?#]*)([^?#]*)"
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    url = F.coalesce(F.col(url_col), F.lit(""))
    found = pages.select(
        F.col(id_col),
        F.translate(F.regexp_extract(url, parts, 1), capitals, capitals.lower()).alias("host"),
        F.regexp_extract(url, parts, 2).alias("path"),
    ).withColumn("match", first_match(F.concat(F.lit("\x01."), "host", "path", F.lit("\x01"))))
    names = F.array(*(F.lit(r.address) for r in ranked)) if ranked else F.array().cast("array<string>")
    verdicts = F.array(*(F.lit(r.verdict) for r in ranked)) if ranked else F.array().cast("array<string>")
    globs = F.array(*map(F.lit, unwanted)) if unwanted else F.array().cast("array<string>")
    own = F.when((F.col("host") == "") | (F.col("match.glob") >= 0), "block").otherwise("allow")
    return found.select(
        id_col, "host", "path",
        F.get(names, F.col("match.rule")).alias("rule"),
        F.coalesce(F.get(verdicts, F.col("match.rule")), own).alias("verdict"),
        F.get(globs, F.col("match.glob")).alias("unwanted"),
    )
