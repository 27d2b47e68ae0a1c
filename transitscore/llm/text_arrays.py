"""Whole Arrow text columns as NumPy arrays: words, their hashes, and hashes of word runs.

Texts of a record batch are worked on together, as one run of bytes, in pieces of about a megabyte:
the arrays made from a piece take some fifty times as much. A word is a run of bytes of a given set, so
any set that holds all or none of the bytes from 0x80 up splits UTF-8 text at whole characters. Null
texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
PIECE_ROWS = (1 << 16) - 1
#: Bytes whose words are hashed at once; the arrays made take some forty times as much.
HASHED_BYTES = 1 << 18

BYTES = np.arange(256)
#: All but space and the control characters from tab to carriage return.
NOT_SPACE = (BYTES != 32) & ((BYTES < 9) | (BYTES > 13))
#: Digits, ASCII letters and everything outside ASCII.
ALPHANUMERIC = (
    (BYTES >= 128)
    | ((BYTES >= 48) & (BYTES <= 57))
    | ((BYTES >= 65) & (BYTES <= 90))
    | ((BYTES >= 97) & (BYTES <= 122))
)
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)

BYTE_BASE = 0x9E3779B97F4A7C15
RUN_BASES = (0xD1342543DE82EF95, 0xC2B2AE3D27D4EB4F)


class Words(NamedTuple):
    """The words of several texts, in order; ``first`` has each text's first word (and the end)."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after another, and where each begins (and the last one ends)."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8, offsets[-1] - offsets[0], offsets[0]), offsets - offsets[0]


def pieces(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cuts batches into slices whose texts hold about ``limit`` bytes: one row at least, ``PIECE_ROWS`` at most."""
    for batch in batches:
        offsets = flat_bytes(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
            stop = min(max(stop, at + 1), at + PIECE_ROWS, batch.num_rows)
            yield batch.slice(at, stop - at)
            at = stop


@lru_cache(8)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64; sizes are rounded up so that a few tables serve all calls."""
    return _powers(base % 2**64, 1 << max(16, int(size).bit_length()))[:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair, equal wherever the same values stand."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=total[1:], dtype=np.uint64)
    inverse = powers(pow(base, -1, 2**64), len(values) + 1)
    return mixed((total[end] - total[start]) * inverse[start])


def _word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of each word, some text at a time, so that a long one takes little memory."""
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        stop = max(int(np.searchsorted(end, start[at] + HASHED_BYTES, "right")), at + 1)
        low, high = int(start[at]), int(end[stop - 1])
        if high - low <= HASHED_BYTES:
            values = data[low:high].astype(np.uint64) + np.uint64(1)
            out[at:stop] = range_hashes(values, start[at:stop] - low, end[at:stop] - low, BYTE_BASE)
        else:  # one word that is longer: its hash is the sum of its parts, each moved to its place
            total = 0
            for part in range(low, high, HASHED_BYTES):
                values = data[part : min(part + HASHED_BYTES, high)].astype(np.uint64) + np.uint64(1)
                total += int((values * powers(BYTE_BASE, len(values))).sum()) * pow(BYTE_BASE, part - low, 2**64)
            out[at] = mixed(np.array([total % 2**64], np.uint64))[0]
        at = stop
    return out


def words_of(column: pa.Array, letters: np.ndarray, fold: bool = False) -> tuple[Words, np.ndarray]:
    """The words of each text and the texts' bytes; ``fold`` lower-cases A-Z first."""
    data, offsets = flat_bytes(column)
    if fold:
        data = LOWER[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(offsets), np.int64), none.astype(np.uint64)), data
    inside = letters[data]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    ends[:-1] &= ~inside[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(start, end, np.searchsorted(start, offsets), _word_hashes(data, start, end)), data


def owners(first: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def run_starts(words: Words, length: int) -> np.ndarray:
    """Where runs of ``length`` words of one text start."""
    counts = np.maximum(np.diff(words.first) - length + 1, 0)
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.first[:-1] - ends + counts, counts)


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct runs of ``length`` words as sorted 48-bit numbers, and where each begins.

    A shorter text that has words is one run of all of them.
    """
    counts = np.diff(words.first)
    counts = np.where(counts < length, counts > 0, counts - length + 1)
    ends = np.cumsum(counts)
    text = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(len(text)) + np.repeat(words.first[:-1] - ends + counts, counts)
    runs = range_hashes(words.hash, start, np.minimum(start + length, words.first[text + 1]), RUN_BASES[0])
    runs = np.sort(text.astype(np.uint64) << np.uint64(48) | runs >> np.uint64(16))
    runs = runs[np.concatenate([[True], runs[1:] != runs[:-1]])] if len(runs) else runs
    first = np.searchsorted(runs, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(48))
    return runs & np.uint64((1 << 48) - 1), first
