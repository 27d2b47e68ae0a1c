"""Finds licence notices in documents: text blocks that hold most of the words of a known notice.

This is a set-similarity join of text blocks with notices by containment. All words of notices are
counted over the corpus and ranked from rare to frequent. If a block holds at least t of a notice's n
words, it holds one of the n - t + 1 rarest, so only blocks with such a word are looked at. Blocks with
too few words, or with too few after the first common one, drop out; the rest are verified. Notices that
are wrapped over lines are looked for around the same rare words.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitscore.llm.text_arrays import ALPHANUMERIC, Words, owners, pieces, words_of

#: Short notices and openings of licence texts, each with the licence that it stands for.
NOTICES = {
    "All rights reserved": "all-rights-reserved",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "Released under the MIT License": "mit",
    "Licensed under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation": "gpl",
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
}
#: Phrases that name a kind of licence wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def _hashes(text: str) -> np.ndarray:
    return words_of(pa.array([text]), ALPHANUMERIC, fold=True)[0].hash


class _Vocabulary:
    """The distinct words of all notices; looks words up by hash."""

    def __init__(self, notices: Mapping[str, str]):
        self.labels = notices
        self.sets = {notice: np.unique(_hashes(notice)) for notice in notices}
        self.hashes = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.sets.values()]))
        self.seen = np.zeros(1 << 16, bool)
        self.seen[self.hashes >> np.uint64(48)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are in the vocabulary, and their numbers in it."""
        at = np.flatnonzero(self.seen[hashes >> np.uint64(48)])
        number = np.minimum(np.searchsorted(self.hashes, hashes[at]), max(len(self.hashes) - 1, 0))
        same = self.hashes[number] == hashes[at]
        return at[same], number[same]


def _counts(batches: Iterator[pa.RecordBatch], vocabulary: _Vocabulary) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(vocabulary.hashes), np.int64)
    for batch in pieces(batches):
        number = vocabulary.find(words_of(batch.column("text"), ALPHANUMERIC, fold=True)[0].hash)[1]
        total += np.bincount(number, minlength=len(total))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["word", "count"])


def _blocks(words: Words, data: np.ndarray, length: int) -> np.ndarray:
    """Where blocks begin: at texts, lines, and every ``length`` words of longer lines."""
    breaks = np.searchsorted(words.start, np.flatnonzero(data == 10))
    begins = np.unique(np.concatenate([words.first, breaks]))
    counts = -(-np.diff(begins) // length)
    ends = np.cumsum(counts)
    return np.repeat(begins[:-1], counts) + length * (np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts))


def _reach(size: int) -> int:
    """The words over which those of a notice may be spread. Spread further, they are a chance find."""
    return size + size // 2


def _best_span(where: np.ndarray, which: np.ndarray, starts: range, high: int, reach: int) -> tuple[int, int, int, int]:
    """The most words that one span of up to ``reach`` words holds, in the shortest such span: their
    number, its length below 0, its begin and end."""
    best = (0, 0, 0, 0)
    for i in starts:
        stop = min(high, int(np.searchsorted(where, where[i] + reach)))
        new = np.unique(which[i:stop], return_index=True)[1]
        end = where[i + new.max()] + 1
        best = max(best, (len(new), int(where[i] - end), int(where[i]), int(end)))
    return best


def _notices(words: Words, data: np.ndarray, vocabulary: _Vocabulary, rank: np.ndarray, threshold: float) -> list[tuple]:
    """(text, label, first word, end, containment) for every notice whose words a block holds close together."""
    at, number = vocabulary.find(words.hash)
    ranks_at = rank[number]
    order = {notice: np.sort(rank[np.searchsorted(vocabulary.hashes, s)]) for notice, s in vocabulary.sets.items() if len(s)}
    needed = {notice: ceil(threshold * len(s) - 1e-9) for notice, s in order.items()}
    rare = np.zeros(len(rank), bool)
    for notice, ranks in order.items():
        rare[ranks[: len(ranks) - needed[notice] + 1]] = True
    length = 2 * max(map(len, order.values()), default=1)
    begins = _blocks(words, data, length)
    lines = np.searchsorted(words.start, np.flatnonzero(data == 10))
    found = set()
    hits = at[rare[rank[number]]]
    # A notice may lie across the cut of a long line, so a block reaches one length into the next.
    touched = np.searchsorted(begins, hits, "right") - 1
    touched = np.unique(np.concatenate([touched, touched[touched > 0] - 1]))
    for block in touched:
        begin = begins[block]
        text = int(np.searchsorted(words.first, begin, "right")) - 1
        line = np.searchsorted(lines, begin, "right")
        end = min(begin + 2 * length, words.first[text + 1], lines[line] if line < len(lines) else len(words.start))
        inside = slice(np.searchsorted(at, begin), np.searchsorted(at, end))
        held = np.unique(ranks_at[inside])
        for notice, ranks in order.items():
            if len(held) < needed[notice]:
                continue
            common = np.intersect1d(ranks[: len(ranks) - needed[notice] + 1], held, assume_unique=True)
            if not len(common) or len(held) - np.searchsorted(held, common[0]) < needed[notice]:
                continue
            own = np.flatnonzero(np.isin(ranks_at[inside], ranks))
            where, which = at[inside][own], ranks_at[inside][own]
            shared, _, start, stop = _best_span(where, which, range(len(where)), len(where), _reach(len(ranks)))
            if shared >= needed[notice]:
                first = int(words.first[text])
                found.add((text, vocabulary.labels[notice], start - first, stop - first, shared / len(ranks)))
    return sorted(found)


def _wrapped(words: Words, data: np.ndarray, vocabulary: _Vocabulary, rank: np.ndarray, threshold: float) -> list[tuple]:
    """Like :func:`_notices`, for notices whose words go on over line ends."""
    at, number = vocabulary.find(words.hash)
    ranks = rank[number]
    line = np.searchsorted(np.flatnonzero(data == 10), words.start)
    found = set()
    for notice, own in vocabulary.sets.items():
        if not len(own):
            continue
        order = np.sort(rank[np.searchsorted(vocabulary.hashes, own)])
        needed = ceil(threshold * len(own) - 1e-9)
        places = np.flatnonzero(np.isin(ranks, order))
        where, which, reach = at[places], ranks[places], _reach(len(own))
        for hit in where[np.isin(which, order[: len(own) - needed + 1])]:
            text = int(np.searchsorted(words.first, hit, "right")) - 1
            low = np.searchsorted(where, max(hit - reach + 1, words.first[text]))
            high = np.searchsorted(where, min(hit + reach, words.first[text + 1]))
            if high - low < needed or line[where[low]] == line[where[high - 1]]:
                continue
            shared, _, begin, end = _best_span(where, which, range(low, np.searchsorted(where, hit, "right")), high, reach)
            if shared >= needed and line[begin] != line[end - 1]:
                first = int(words.first[text])
                found.add((text, vocabulary.labels[notice], begin - first, end - first, shared / len(own)))
    return sorted(found)


def _phrases(words: Words, phrases: Mapping[str, str]) -> list[tuple]:
    """(text, label, first word) for every place of a phrase."""
    found, text = [], owners(words.first)
    for phrase, label in phrases.items():
        wanted = _hashes(phrase)
        at = np.flatnonzero(words.hash[: len(words.hash) - len(wanted) + 1] == wanted[0])
        for i, word in enumerate(wanted):
            at = at[words.hash[at + i] == word]
        at = at[text[at] == text[at + len(wanted) - 1]]
        found += [(int(text[a]), label, int(a - words.first[text[a]])) for a in at]
    return found


def licence_notices(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    notices: Mapping[str, str] = NOTICES, phrases: Mapping[str, str] = PHRASES, threshold: float = 0.9,
) -> DataFrame:
    """All licence notices and phrases of every document.

    A block is a line; lines over twice the longest notice are cut into overlapping blocks. Notices that are
    wrapped over lines are found too. A notice's words must lie within one and a half times their number. Words are runs of letters,
    digits and anything outside ASCII, with A-Z in lower case.

    Returns a row for each input row: the id, ``n_words``, ``phrases`` (``label`` and ``start``, the
    first word's number) and ``notices`` (``label``, ``start`` and ``end``, and the share of
    the notice's words that it holds, ``containment``). Null and empty texts have none. Repeated rows
    and null ids are treated like others.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    vocabulary = _Vocabulary(notices)
    counts = docs.select("text").mapInArrow(lambda batches: _counts(batches, vocabulary), "word int, count long")
    count = np.zeros(len(vocabulary.hashes), np.int64)
    for word, n in counts.groupBy("word").agg(F.sum("count")).collect():
        count[word] = n
    rank = np.empty(len(count), np.int64)
    rank[np.lexsort((vocabulary.hashes, count))] = np.arange(len(count))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words, data = words_of(batch.column("text"), ALPHANUMERIC, fold=True)
            lists: tuple[list, list] = [[] for _ in range(batch.num_rows)], [[] for _ in range(batch.num_rows)]
            for text, label, start in _phrases(words, phrases):
                lists[0][text].append({"label": label, "start": start})
            noticed = (find(words, data, vocabulary, rank, threshold) for find in (_notices, _wrapped))
            for text, label, start, end, share in chain(*noticed):
                lists[1][text].append({"label": label, "start": start, "end": end, "containment": share})
            kinds = (
                [("label", pa.string()), ("start", pa.int64())],
                [("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("containment", pa.float64())],
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(words.first)), *(pa.array(x, pa.list_(pa.struct(k))) for x, k in zip(lists, kinds))],
                ["id", "n_words", "phrases", "notices"],
            )

    return docs.mapInArrow(
        scanned,
        f"id {docs.schema['id'].dataType.simpleString()}, n_words long, phrases array<struct<label string, start long>>, "
        "notices array<struct<label string, start long, end long, containment double>>",
    ).withColumnRenamed("id", id_col)
