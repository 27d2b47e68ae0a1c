"""Removes passages that occur more than once in a corpus.

A passage is any run of ``window`` words. Each occurrence goes, the first included. Counting every
run of a corpus exactly would shuffle them all, so a count-min sketch comes first:

1. Every run has an anchor: the smallest hash among its shorter runs of ``ANCHOR_WORDS`` words.
   Equal runs have equal anchors at the same place in them, and neighbouring runs mostly share
   theirs, so that about a tenth of the positions are anchors. Each partition counts its anchors in
   a sketch of two rows; the merged cells never hold less than the true count.
2. A second pass takes the runs whose anchor may occur twice and groups these exactly, by 96 bits
   of hash. Runs that repeat inside one piece of a partition are settled there and send one row on,
   so that a passage found in a third of all documents is no hot key.
3. Documents take the marks of their runs and drop the words that these cover.

The sketch grows with the corpus up to ``MAX_CELL_BITS``. Beyond that more single runs reach the
exact pass, which costs time and never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitscore.llm.expressions import row_name
from transitscore.llm.text_arrays import (
    NOT_SPACE, RUN_BASES, Words, mixed, pieces, range_hashes, run_starts, words_of,
)

ANCHOR_WORDS = 16
MAX_CELL_BITS = 28
BLOCKS = 256
#: Anchors that a partition gathers before it sends its counts on.
GATHERED = 4_000_000
#: Bytes of text within which repeated runs are settled before any are sent on.
SETTLED_BYTES = 1 << 22


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` neighbours, in a logarithm of steps."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The starts of all runs, the anchor of each, and the hash at each distinct anchor position."""
    starts = run_starts(words, window)
    if not len(starts):
        return starts, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    short = min(ANCHOR_WORDS, window)
    at = np.arange(len(words.start) - short + 1)
    grams = range_hashes(words.hash, at, at + short, RUN_BASES[0]) | np.uint64(1)
    width = window - short + 1
    smallest = _sliding(grams, width, np.minimum)
    valid = np.zeros(len(smallest), bool)
    valid[starts] = True
    # A position is an anchor if it holds the smallest hash of any run over it.
    edge = np.zeros(width - 1, np.uint64)
    reached = _sliding(np.concatenate([edge, np.where(valid, smallest, 0), edge]), width, np.maximum)
    return starts, smallest[starts], grams[reached == grams]


def _cells(anchors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each anchor in either row of the sketch."""
    shift = np.uint64(64 - bits)
    return anchors * np.uint64(RUN_BASES[1]) >> shift, mixed(anchors) >> shift


def _partition_sketch(batches: Iterator[pa.RecordBatch], window: int, bits: int) -> Iterator[pa.RecordBatch]:
    gathered: list[np.ndarray] = []

    def counted() -> Iterator[pa.RecordBatch]:
        for row, cells in enumerate(_cells(np.concatenate(gathered), bits)):
            cells, count = np.unique(cells, return_counts=True)
            block = cells >> np.uint64(bits - 8)
            cuts = np.searchsorted(block, np.arange(BLOCKS + 1))
            place = (cells & np.uint64((1 << (bits - 8)) - 1)).astype(np.uint32)
            held = [b for b in range(BLOCKS) if cuts[b] < cuts[b + 1]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row * BLOCKS + b for b in held], pa.int32()),
                    pa.array([place[cuts[b] : cuts[b + 1]].tobytes() for b in held], pa.binary()),
                    pa.array([place[cuts[b] : cuts[b + 1]][count[cuts[b] : cuts[b + 1]] > 1].tobytes() for b in held], pa.binary()),
                ],
                ["block", "cells", "repeated"],
            )
        gathered.clear()

    for batch in pieces(batches):
        found = _anchors(words_of(batch.column("text"), NOT_SPACE)[0], window)[2]
        gathered.append(found)
        if sum(map(len, gathered)) > GATHERED:
            yield from counted()
    if gathered:
        yield from counted()


def _merged_sketch(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Adds up the partitions' counts; only whether a cell reached two is kept."""
    blocks: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, cells, repeated in zip(*(c.to_pylist() for c in batch.columns)):
            count = blocks.setdefault(block, np.zeros(1 << (bits - 8), np.uint8))
            for part in (cells, repeated):
                place = np.frombuffer(part, np.uint32)
                count[place] = np.minimum(count[place] + 1, 2)
    if blocks:
        yield pa.RecordBatch.from_arrays(
            [pa.array(blocks, pa.int32()), pa.array([np.packbits(c > 1).tobytes() for c in blocks.values()], pa.binary())],
            ["block", "cells"],
        )


def _repeated_runs(batches: Iterator[pa.RecordBatch], window: int, bits: int, sketch) -> Iterator[pa.RecordBatch]:
    """Runs that may occur again: a row for each, with its hash, document and place."""
    rows = sketch.value
    for batch in pieces(batches, limit=SETTLED_BYTES):
        words = words_of(batch.column("text"), NOT_SPACE)[0]
        starts, anchors, _ = _anchors(words, window)
        again = np.ones(len(starts), bool)
        for row, cell in zip(rows, _cells(anchors, bits)):
            again &= (row[cell >> np.uint64(3)] >> (7 - (cell & np.uint64(7))).astype(np.uint8)) & 1 > 0
        starts = starts[again]
        if not len(starts):
            continue
        one, two = (range_hashes(words.hash, starts, starts + window, base) for base in RUN_BASES)
        order = np.lexsort((two, one))
        new = np.ones(len(one), bool)
        new[1:] = (np.diff(one[order]) != 0) | (np.diff(two[order]) != 0)
        group = np.cumsum(new) - 1
        # Rows go out in the order of the text, where neighbours have the same document.
        fresh, weight = np.empty(len(one), bool), np.empty(len(one), np.int32)
        fresh[order], weight[order] = new, np.minimum(np.bincount(group)[group], 2)
        # All but the first of equal runs are settled; a hash of their own deals them out evenly.
        own = mixed(one + starts.astype(np.uint64) * np.uint64(RUN_BASES[1]))
        text = np.searchsorted(words.first, starts, "right") - 1
        keys = [batch.column(c).to_numpy(zero_copy_only=False)[text] for c in ("key_one", "key_two")]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.where(fresh, one, own).view(np.int64)),
                pa.array((two >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                *map(pa.array, keys),
                pa.array((starts - words.first[text]).astype(np.int32)),
                pa.array(weight),
            ],
            ["one", "two", "key_one", "key_two", "place", "weight"],
        )


def _without_marked(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        texts, removed, total = [], [], []
        marks = batch.column("places")
        for i, text in enumerate(batch.column("text").cast(pa.large_binary()).to_pylist()):
            found = (text or b"").split()
            total.append(len(found))
            if marks[i].is_valid and len(found) >= window:
                change = np.zeros(len(found) + 1, np.int32)
                places = np.unique(marks[i].values.to_numpy(zero_copy_only=False))
                change[places] += 1
                change[places + window] -= 1
                kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                found = [found[k] for k in kept]
            removed.append(total[-1] - len(found))
            texts.append(b" ".join(found))
        rest = [batch.column(c) for c in batch.schema.names if c not in ("text", "places")]
        names = [c for c in batch.schema.names if c not in ("text", "places")]
        yield pa.RecordBatch.from_arrays(
            [*rest, pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
            [*names, "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_passages(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35
) -> DataFrame:
    """Every document without the words that lie in a repeated run of ``window`` words.

    Returns one row for each input row: the id, ``n_words``, ``n_removed`` and ``kept_text``, whose
    words are joined by single spaces. Words are separated by ASCII white space and compared as they
    are. Null and empty texts have no words; texts shorter than the window stay whole; repeated rows
    are copies of each other and lose all words of runs. Null ids are kept.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = docs.select("*", row_name("id", "text").alias("key")).select("id", "text", F.col("key.one").alias("key_one"), F.col("key.two").alias("key_two"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = int(min(max(size // 8, 1 << 16).bit_length(), MAX_CELL_BITS))

    parts = docs.select("text").mapInArrow(
        lambda batches: _partition_sketch(batches, window, bits), "block int, cells binary, repeated binary"
    )
    merged = parts.repartition("block").mapInArrow(lambda batches: _merged_sketch(batches, bits), "block int, cells binary")
    sketch = np.zeros((2 * BLOCKS, (1 << (bits - 8)) // 8), np.uint8)
    for block, cells in merged.collect():
        sketch[block] = np.frombuffer(cells, np.uint8)
    shared = spark.sparkContext.broadcast(sketch.reshape(2, -1))

    runs = docs.select("key_one", "key_two", "text").mapInArrow(
        lambda batches: _repeated_runs(batches, window, bits, shared),
        "one long, two int, key_one long, key_two long, place int, weight int",
    )
    repeated = runs.withColumn("n", F.sum("weight").over(Window.partitionBy("one", "two"))).filter("n > 1")
    marks = repeated.groupBy("key_one", "key_two").agg(F.collect_list("place").alias("places"))
    kept = docs.join(marks, ["key_one", "key_two"], "left").select("id", "text", "places")
    id_type = docs.schema["id"].dataType.simpleString()
    return kept.mapInArrow(
        lambda batches: _without_marked(batches, window), f"id {id_type}, n_words long, n_removed long, kept_text string"
    ).withColumnRenamed("id", id_col)
