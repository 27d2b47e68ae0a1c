"""Finds stretches of a text that repeat a few words over and over, and collapses them.

A run with smallest period ``q`` is a stretch of ``max(12, 2 * q)`` words or more in which words ``q`` apart
are equal. So it equals itself, moved by ``q``, over at least six words: the length of the seeds.

1. Seeds are the places of a text whose six words occur again in it. Most texts have few or none.
2. Periods are looked for by range, from one power of two to the next. A range has a least overlap ``m``;
   its grams have somewhat over half of ``m`` words, and those at every ``step``-th place, the anchors, are
   paired with equal grams whose distance is in the range. Any overlap then holds an anchor, and a text
   of ``n`` words has some ``2 * n`` pairs in a range at most, however often it repeats a word.
3. Pairs of one distance form a diagonal. A table says how far each diagonal is covered: anchors that go on
   from there lie in the same overlap. So each overlap is extended once, by less than a step at both ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitscore.llm.text_arrays import NOT_SPACE, RUN_BASES, mixed, owners, pieces, powers, words_of

LEAST_WORDS = 12
SEED_WORDS = 6
#: Pairs of a text that are held at once.
PAIRS = 1 << 20


class Runs(NamedTuple):
    """Runs in the order of their starts, then periods; places count over all words of a piece."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


class _Grams:
    """Hashes of any stretch of words, from running totals."""

    def __init__(self, words: np.ndarray):
        self.powers = powers(RUN_BASES[0], len(words) + 1)
        self.total = np.zeros(len(words) + 1, np.uint64)
        np.multiply(words, self.powers[:-1], out=self.total[1:])
        np.cumsum(self.total, out=self.total)

    def __call__(self, start: np.ndarray, length: int) -> np.ndarray:
        # Raised to one power for all places, so that equal stretches have equal hashes.
        return mixed((self.total[start + length] - self.total[start]) * self.powers[len(self.total) - 1 - start])


def _seeds(grams: _Grams, text: np.ndarray) -> np.ndarray:
    """Places whose ``SEED_WORDS`` words occur again in their text."""
    at = np.arange(max(len(text) - SEED_WORDS + 1, 0))
    at = at[text[at] == text[at + SEED_WORDS - 1]] if len(at) else at
    key = grams(at, SEED_WORDS) + text[at].astype(np.uint64) * np.uint64(RUN_BASES[1])
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return at[again]


def _chains(anchor: np.ndarray, lag: np.ndarray, last: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joins pieces of a diagonal, from their first to their last anchor, that follow each other."""
    order = np.lexsort((anchor, lag))
    anchor, lag, last = anchor[order], lag[order], last[order]
    new = np.ones(len(anchor), bool)
    new[1:] = (lag[1:] != lag[:-1]) | (anchor[1:] - last[:-1] > step)
    first = np.flatnonzero(new)
    return anchor[first], lag[first], last[np.append(first[1:], len(anchor)) - 1] if len(first) else last


def _equal_grams(key: np.ndarray, at: np.ndarray, least: int, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chains of anchors that equal the gram ``least`` to ``2 * least - 1`` words on."""
    # Grams in order of hash, then place: the partners of an anchor stand together.
    order = np.argsort(key, kind="stable")
    key, at = key[order], at[order]
    group = np.cumsum(np.append(0, key[1:] != key[:-1])) if len(key) else key.astype(np.int64)
    width = int(at.max()) + 2 * least + 1 if len(at) else 1
    places = group * width + at
    anchors = np.flatnonzero(at % step == 0)
    low = np.searchsorted(places, places[anchors] + least)
    high = np.searchsorted(places, places[anchors] + 2 * least)
    held = high > low
    anchors, low, count = anchors[held], low[held], (high - low)[held]
    total = np.cumsum(count)
    found = [(np.zeros(0, np.int64),) * 3]
    begin = 0
    while begin < len(anchors):
        before = total[begin - 1] if begin else 0
        end = max(int(np.searchsorted(total, before + PAIRS, "right")), begin + 1)
        own = slice(begin, end)
        partner = np.arange(total[end - 1] - before) + np.repeat(low[own] - (total[own] - count[own] - before), count[own])
        anchor = np.repeat(at[anchors[own]], count[own])
        found.append(_chains(anchor, at[partner] - anchor, anchor, step))
        begin = end
    return _chains(*map(np.concatenate, zip(*found)), step)


def _extended(grams: _Grams, text: np.ndarray, first: np.ndarray, last: np.ndarray, lag: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Moves both ends of overlaps outwards, by less than ``step`` words, as long as they match."""
    edges = np.flatnonzero(np.diff(text, prepend=-1))
    begins, ends = edges[text[first]], np.append(edges[1:], len(text))[text[first]]
    size = 1 << max(step.bit_length() - 1, 0)
    while size:
        near = np.flatnonzero(first - size >= begins)
        same = near[grams(first[near] - size, size) == grams(first[near] - size + lag[near], size)]
        first[same] -= size
        near = np.flatnonzero(last + lag + size <= ends)
        same = near[grams(last[near], size) == grams(last[near] + lag[near], size)]
        last[same] += size
        size //= 2
    return first, last


def runs_of(words: np.ndarray, text: np.ndarray) -> Runs:
    """All runs in word hashes; ``text`` numbers the text of each word, from 0 and without gaps."""
    grams = _Grams(words)
    seeds = _seeds(grams, text)
    longest = int(np.bincount(text).max()) if len(text) else 0
    ends = np.append(np.flatnonzero(np.diff(text)) + 1, len(text))[text[seeds]] if len(seeds) else seeds
    found = [(np.zeros(0, np.int64),) * 3]
    least = 1
    while 2 * least <= longest and len(seeds):
        overlap = max(least, LEAST_WORDS + 1 - 2 * least, SEED_WORDS)
        length = max(SEED_WORDS, overlap // 2 + 1)
        step = overlap - length + 1
        own = seeds[seeds + length <= ends]
        key = grams(own, length) + text[own].astype(np.uint64) * np.uint64(RUN_BASES[1])
        first, lag, last = _equal_grams(key, own, least, step)
        start, end = _extended(grams, text, first.copy(), last + length, lag, step)
        end = end + lag
        full = end - start >= np.maximum(LEAST_WORDS, 2 * lag)
        found.append((start[full], end[full], lag[full]))
        least *= 2
    start, end, period = map(np.concatenate, zip(*found))
    # A multiple of the period gives the same stretch again.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return Runs(start[order], end[order], period[order])


def _described(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in pieces(batches):
        words, data = words_of(batch.column("text"), NOT_SPACE)
        text = owners(words.first)
        # Texts without words have no number of their own.
        runs = runs_of(words.hash, np.cumsum(np.diff(text, prepend=text[:1]) > 0))
        counts = np.bincount(text[runs.start], minlength=batch.num_rows)
        change = np.zeros(len(text) + 1, np.int64)
        np.add.at(change, runs.start + runs.period, 1)
        np.add.at(change, runs.end, -1)
        kept = np.cumsum(change[:-1]) == 0
        collapsed = []
        for a, b in zip(words.first[:-1], words.first[1:]):
            own = np.flatnonzero(kept[a:b]) + a
            collapsed.append(b" ".join(data[s:e].tobytes() for s, e in zip(words.start[own].tolist(), words.end[own].tolist())))
        found = pa.StructArray.from_arrays(
            [pa.array(x) for x in (runs.start - words.first[text[runs.start]], runs.end - runs.start, runs.period)], fields=list(kind)
        )
        listed = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), found)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in names), pa.array(np.diff(words.first)), listed, pa.array(collapsed, pa.binary()).cast(pa.string())],
            [*names, "n_words", "runs", "collapsed"],
        )


def periodic_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The periodic runs of every text, and the text with one period of each run.

    Returns a row for each input row: the id, ``n_words``, ``runs`` (structs of ``start``, a word number from
    0, ``length`` and ``period`` in words, by start, then period) and ``collapsed``: the words that no run
    contains after its first period, joined by single spaces. No neighbouring word extends a run.

    Words are separated by ASCII white space and compared as they are. Null and empty texts have no words
    and no runs. Repeated rows and null ids are kept, and other columns are ignored.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(
        lambda batches: _described(batches, ["id"]),
        f"id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
    ).withColumnRenamed("id", id_col)
