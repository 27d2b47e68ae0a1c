"""Finds passages of benchmark items in documents, small edits included.

A passage that differs from an item of m characters by e edits shares at least m - q + 1 - q * e of
the item's q-grams with it, on diagonals that lie within e of each other. So each document's shared
q-grams are counted per item in diagonal bands, where bands overlap so that one holds all of a match.
Bands with enough of them are aligned with the item, within the band, to get the number of edits.

Items of fewer than ``Q`` characters are one shorter q-gram each, and are found as they are. Long
texts are searched in blocks that overlap, so that memory doesn't grow with a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitscore.llm.expressions import row_name
from transitscore.llm.text_arrays import LOWER, PIECE_BYTES, flat_bytes, mixed, pieces
from transitscore.sources.tables import stored

Q = 12
FILTER_BITS = 23
#: Characters of benchmark items that are indexed at once; more items take further passes.
INDEXED_CHARACTERS = 20_000_000


class Items(NamedTuple):
    """Benchmark items and an index of their q-grams of ``size`` characters, sorted by hash."""

    size: int
    ids: list
    texts: list[np.ndarray]
    longest: int
    edits: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    seen: np.ndarray
    shift: np.uint64


def characters(text: bytes) -> np.ndarray:
    """The code points of UTF-8 bytes."""
    return np.frombuffer(text.decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)


def gram_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` characters from each position on."""
    count = len(text) - size + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    factor = 0x9E3779B97F4A7C15
    total, part, width, done = np.zeros(count, np.uint64), text.astype(np.uint64), 1, 0
    while width <= size:
        moved = np.uint64(pow(factor, width, 2**64))
        if size & width:
            total = total * moved + part[done : done + count]
            done += width
        part = part[:-width] * moved + part[width:]
        width *= 2
    return mixed(total)


def _index(size: int, items: list[tuple], edit_rate: float) -> Items:
    ids, texts = zip(*items)
    sizes = np.array([len(t) for t in texts])
    edits = np.minimum((sizes * edit_rate).astype(int), (sizes - size) // size)
    parts = [gram_hashes(t, size) for t in texts]
    grams, item = np.concatenate(parts), np.repeat(np.arange(len(parts), dtype=np.int32), [len(p) for p in parts])
    place = np.concatenate([np.arange(len(p), dtype=np.int32) for p in parts])
    order = np.argsort(grams, kind="stable")
    bits = min(len(grams).bit_length() + 6, FILTER_BITS)
    seen, shift = np.zeros(1 << bits, bool), np.uint64(64 - bits)
    seen[grams >> shift] = True
    needed = sizes - size + 1 - size * edits
    return Items(size, list(ids), list(texts), int(sizes.max()), edits, needed, grams[order], item[order], place[order], seen, shift)


def indexed(items: list[tuple], edit_rate: float) -> list[Items]:
    """An index for each length of q-gram: ``Q`` for most items, their own length for shorter ones."""
    groups: dict[int, list[tuple]] = {}
    for item_id, text in items:
        letters = characters(LOWER[np.frombuffer(text.encode(), np.uint8)].tobytes())
        groups.setdefault(min(len(letters), Q), []).append((item_id, letters))
    return [_index(size, group, edit_rate) for size, group in groups.items()]


def aligned(item: np.ndarray, text: np.ndarray, edits: int) -> tuple[int, int, int] | None:
    """The fewest edits that turn ``item`` into a part of ``text``, with the part's start and end.

    Diagonal k of the band starts at text[k]; the band covers all that ``text`` has beyond the item.
    None if more than ``edits`` are needed.
    """
    width = max(len(text) - len(item), 0) + 1 + 2 * edits
    padded = np.full(len(item) + width + edits, 2**32 - 1, np.uint32)
    padded[edits : edits + len(text)] = text
    steps = np.arange(width)
    cost, start = np.zeros(width, np.int64), steps - edits
    # Cost and start travel as one number, so that the smallest cost keeps its start.
    scale = np.int64(1) << 32
    row = cost * scale + start + edits
    for i, letter in enumerate(item):
        same = row + (padded[i : i + width] != letter) * scale
        same[:-1] = np.minimum(same[:-1], row[1:] + scale)
        row = np.minimum.accumulate(same - steps * scale) + steps * scale
    k = int(np.argmin(row))
    if row[k] // scale > edits:
        return None
    return int(row[k] // scale), max(int(row[k] % scale) - edits, 0), min(len(item) + k - edits, len(text))


def _matches(text: np.ndarray, hits: np.ndarray, grams: np.ndarray, items: Items) -> Iterator[tuple]:
    """Item, start, end and edits of the matches in one text; ``hits`` are the places of q-grams that some item may have."""
    low = np.searchsorted(items.grams, grams, "left")
    count = np.searchsorted(items.grams, grams, "right") - low
    ends = np.cumsum(count)
    at = np.repeat(hits, count)
    entry = np.arange(len(at)) + np.repeat(low - ends + count, count)
    item = items.item[entry].astype(np.int64)
    if items.size < Q:
        for i, start in zip(item.tolist(), at.tolist()):
            if (text[start : start + items.size] == items.texts[i]).all():
                yield i, start, start + items.size, 0
        return
    diagonal = at - items.place[entry] + items.longest
    # Each band is as wide as two edit budgets and half of it lies in the next one.
    half = items.edits[item] + 1
    keys = np.concatenate([item * (1 << 40) + diagonal // half, item * (1 << 40) + diagonal // half - 1])
    # A q-gram that an item repeats counts once for each place of the text.
    found, shared = np.unique(keys, return_counts=True)
    for key in found[shared >= items.needed[(found + (1 << 39)) >> 40]]:
        i = int((key + (1 << 39)) >> 40)
        wanted, budget = items.texts[i], int(items.edits[i])
        first = int(key - (i << 40)) * (budget + 1) - items.longest
        begin = max(first, 0)
        region = text[begin : first + 2 * (budget + 1) + len(wanted) + budget]
        if match := aligned(wanted, region, budget):
            yield i, begin + match[1], begin + match[2], match[0]


def _spans(data: np.ndarray, offsets: np.ndarray, indexes: list[Items]) -> Iterator[tuple]:
    """Text, index, item, start, end and edits of the matches in texts that lie one after another."""
    text = characters(LOWER[data].tobytes())
    # Characters start at all bytes but those from 0x80 to 0xBF.
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    for k, items in enumerate(indexes):
        grams = gram_hashes(text, items.size)
        hits = np.flatnonzero(items.seen[grams >> items.shift])
        cuts = np.searchsorted(hits, np.stack([starts[:-1], np.maximum(starts[1:] - items.size + 1, starts[:-1])]))
        for i in np.flatnonzero(cuts[1] - cuts[0] >= items.needed.min()).tolist():
            own = hits[cuts[0, i] : cuts[1, i]]
            for match in _matches(text[starts[i] : starts[i + 1]], own - starts[i], grams[own], items):
                yield i, k, *match


def _long_text_spans(data: np.ndarray, indexes: list[Items], block: int) -> Iterator[tuple]:
    """The same for one long text, a block at a time.

    Each block is searched with as much of its neighbours as a match may cover, and keeps the matches
    that start in itself.
    """
    reach = 8 * max(items.longest for items in indexes)

    def whole(at: int) -> int:
        """The start of the character at a byte."""
        while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
            at -= 1
        return min(max(at, 0), len(data))

    before = 0
    for low in range(0, len(data), block):
        left, own, end, right = map(whole, (low - reach, low, low + block, low + block + reach))
        ahead, inside = (int(((data[a:b] & 0xC0) != 0x80).sum()) for a, b in ((left, own), (own, end)))
        for i, k, item, start, stop, edits in _spans(data[left:right], np.array([0, right - left]), indexes):
            if ahead <= start < ahead + inside:
                yield i, k, item, start - ahead + before, stop - ahead + before, edits
        before += inside


def _apart(spans: Iterator[tuple]) -> Iterator[tuple]:
    """Of matches of one item that overlap in a text, the first."""
    last, end = None, -1
    for *of, start, stop, edits in sorted(spans, key=lambda s: (*s[:4], s[5])):
        if of != last or start >= end:
            last, end = of, stop
            yield *of, start, stop, edits


def _found(batches: Iterator[pa.RecordBatch], shared, block: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    indexes: list[Items] = shared.value
    for batch in pieces(batches, limit=block):
        data, offsets = flat_bytes(batch.column("text"))
        spans = _spans(data, offsets, indexes) if len(data) <= block else _long_text_spans(data, indexes, block)
        if rows := list(_apart(spans)):
            at, index, item, start, end, edits = zip(*rows)
            ids = [indexes[k].ids[i] for k, i in zip(index, item)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(at)), *map(pa.array, (ids, start, end, edits))],
                ["id", "item_id", "start", "end", "edits"],
            )


def benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", edit_rate: float = 0.05,
) -> DataFrame:
    """Where documents hold an item of ``benchmark``, with edits in up to ``edit_rate`` of its characters.

    Returns a row for each match: the document's id, the ``item_id``, ``start`` and ``end`` in the
    document (characters, end exclusive) and the number of ``edits``. A-Z count as a-z. Fewer edits
    are allowed where the item is too short for the q-gram count to tell, and none in items of fewer
    than 24 characters. Null texts and null or empty items are skipped; repeated rows and null ids are
    reported like others; an item that comes twice is reported under each id.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    wanted = benchmark.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text")).filter(F.length("text") > 0)
    passes = -(-(wanted.agg(F.sum(F.length("text"))).first()[0] or 0) // INDEXED_CHARACTERS)
    schema = f"id {docs.schema['id'].dataType.simpleString()}, item_id {wanted.schema['item_id'].dataType.simpleString()}, start long, end long, edits long"
    out = spark.createDataFrame([], schema)
    for part in range(passes):
        items = wanted.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == part).collect()
        if items:
            shared = spark.sparkContext.broadcast(indexed(items, edit_rate))
            found = docs.mapInArrow(lambda batches, shared=shared: _found(batches, shared), schema)
            out = found if part == 0 else out.union(found)
    return out.withColumnRenamed("id", id_col)


def without_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = Q
) -> DataFrame:
    """The documents that hold no benchmark item of ``shortest`` characters or more.

    Shorter items are single words or numbers, which clean documents hold by chance. Each document is
    judged by its own text, also where ids are null or repeated.
    """
    row = row_name(id_col, text_col)
    telling = benchmark.filter(F.length(text_col) >= shortest)
    matches = benchmark_passages(documents.select(row.alias("_row"), text_col), telling, "_row", text_col)
    # Once stored, the keys have a known size: few are broadcast, and the documents need no shuffle.
    found = stored(matches.select("_row").distinct(), "benchmark-leaks")
    return documents.join(found, row == found["_row"], "left_anti")
