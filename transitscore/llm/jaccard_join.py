"""Finds all texts that share most of their word runs, and groups them.

Texts are compared by their sets of five-word shingles. Texts with equal sets form one node, however
many copies there are; links are sought between nodes only:

1. MinHash values in bands put similar nodes into common buckets. Buckets with one member go, and of
   buckets with the same members one stays.
2. The nodes that are left bring their MinHash values and shingles to their buckets. A bucket is dealt
   out as cells, each comparing two blocks of about ``BLOCK`` members, so that a group of any size
   becomes many bounded tasks. A pair is compared in one bucket only, the first that both are in.
3. A cell compares MinHash values a few at a time. After each step the posterior of the similarity,
   from a flat prior, drops the pairs that will hardly reach the threshold. The rest are verified on
   their shingles. A cell returns numbers of links and one leader for each linked node, no pairs.
4. Linked nodes get the smallest label in reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitscore.llm.expressions import row_name
from transitscore.llm.text_arrays import (
    ALPHANUMERIC, RUN_BASES, Words, mixed, pieces, powers, range_hashes, shingle_sets, words_of,
)
from transitscore.sources.tables import stored

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 28, 5
#: MinHash values compared before pairs are dropped again.
STEP = 20
BLOCK = 1024
PAIRS_AT_ONCE = 1 << 18
#: Rows and nodes are named by 128 bits of hash.
NAME = "struct<one: long, two: long>"


@lru_cache
def _factors() -> tuple[np.ndarray, np.ndarray]:
    numbers = mixed(np.arange(1, 2 * BANDS * BAND_ROWS + 1, dtype=np.uint64))
    return numbers[::2] | np.uint64(1), numbers[1::2]


def min_hashes(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of MinHash values for each set; sets without members get the largest values."""
    held = np.flatnonzero(np.diff(first))
    out = np.full((len(first) - 1, BANDS * BAND_ROWS), 2**32 - 1, np.uint32)
    if len(held):
        values = mixed(shingles)
        for k, (factor, summand) in enumerate(zip(*_factors())):
            hashed = ((values * factor + summand) >> np.uint64(32)).astype(np.uint32)
            out[held, k] = np.minimum.reduceat(hashed, first[held])
    return out


def _band_keys(minima: np.ndarray) -> np.ndarray:
    """The bucket of each set in each band, as 64-bit numbers of which none is 0."""
    rows = minima.reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
    keys = (rows * powers(RUN_BASES[1], BAND_ROWS + 1)[1:]).sum(axis=2, dtype=np.uint64)
    return mixed(keys + np.arange(BANDS, dtype=np.uint64) * np.uint64(RUN_BASES[0])) | np.uint64(1)


def _set_names(words: Words, shingles: np.ndarray, first: np.ndarray) -> pa.StructArray:
    """128 bits that name each text's shingle set."""
    # Shingles have 48 bits, too few where one is all there is; its words are hashed anew.
    single = np.flatnonzero(np.diff(first) == 1)
    begin, end = words.first[single], np.minimum(words.first[single] + SHINGLE_WORDS, words.first[single + 1])
    names = []
    for base in RUN_BASES:
        total = np.zeros(len(shingles) + 1, np.uint64)
        np.cumsum(mixed(shingles + np.uint64(base)), out=total[1:], dtype=np.uint64)
        name = mixed(total[first[1:]] - total[first[:-1]])
        name[single] = range_hashes(words.hash, begin, end, base)
        names.append(pa.array(name.view(np.int64)))
    return pa.StructArray.from_arrays(names, ["one", "two"])


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names each text's shingle set and its buckets."""
    for batch in pieces(batches):
        words = words_of(batch.column("text"), ALPHANUMERIC, fold=True)[0]
        shingles, first = shingle_sets(words, SHINGLE_WORDS)
        keys = _band_keys(min_hashes(shingles, first))
        offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * BANDS
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                batch.column("row_key"),
                _set_names(words, shingles, first),
                pa.ListArray.from_arrays(offsets, keys.view(np.int64).ravel()),
            ],
            ["id", "row_key", "node", "bands"],
        )


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each cell in which a node is compared."""
    for batch in pieces(batches):
        shingles, first = shingle_sets(words_of(batch.column("text"), ALPHANUMERIC, fold=True)[0], SHINGLE_WORDS)
        minima = min_hashes(shingles, first)
        keys = _band_keys(minima).view(np.int64)
        nodes = batch.column("node").field("one").to_numpy(zero_copy_only=False)
        rows: list[tuple] = []
        for i, buckets in enumerate(batch.column("buckets").to_pylist()):
            held = set(keys[i].tolist())
            sizes = {b["bucket"]: b["size"] for b in buckets if b["bucket"] in held}
            own = np.where(np.isin(keys[i], list(sizes)), keys[i], 0).tobytes()
            for bucket, size in sizes.items():
                blocks = -(-size // BLOCK)
                block = int(nodes[i]) % blocks
                for other in range(blocks):
                    cell = (bucket + min(block, other) * RUN_BASES[0] + max(block, other) * RUN_BASES[1]) % 2**64
                    side = int(block > other) if block != other else 2
                    rows.append((cell - 2**63, bucket, side, i, own))
        if rows:
            cell, bucket, side, i, own = zip(*rows)
            # Shingles are 48-bit numbers; the two bytes above are left out.
            packed = shingles.view(np.uint8).reshape(-1, 8)[:, :6]
            sets = pa.array([packed[first[k] : first[k + 1]].tobytes() for k in range(batch.num_rows)], pa.binary())
            signs = pa.array([m.tobytes() for m in minima], pa.binary())
            # A long text is in many cells; a piece of rows at a time keeps the copies few in memory.
            for at in range(0, len(cell), 2000):
                part = slice(at, at + 2000)
                index = pa.array(i[part], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(cell[part], pa.int64()), pa.array(bucket[part], pa.int64()),
                        pa.array(side[part], pa.int32()), batch.column("node").take(index),
                        batch.column("copies").take(index), pa.array(own[part], pa.binary()),
                        signs.take(index), sets.take(index),
                    ],
                    ["cell", "bucket", "side", "node", "copies", "own", "minima", "shingles"],
                )


def fewest_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """For each number of compared values, the fewest equal ones with which a pair stays.

    With m of n values equal and a flat prior, the similarity has a Beta(m + 1, n - m + 1) posterior;
    it reaches the threshold as often as n + 1 draws of that chance give m hits at most.
    """
    out = {}
    for n in range(STEP, BANDS * BAND_ROWS + 1, STEP):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out[n] = m
    return out


def _pairs(cells: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of one cell, some at a time; ``cells`` is sorted."""
    last = np.searchsorted(cells, cells, "right")
    partners = last - np.arange(len(cells)) - 1
    ends = np.cumsum(partners)
    at = 0
    while at < len(cells):
        done = ends[at] - partners[at]
        stop = max(at + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
        left = np.repeat(np.arange(at, stop), partners[at:stop])
        yield left, left + 1 + np.arange(len(left)) - np.repeat(ends[at:stop] - partners[at:stop] - done, partners[at:stop])
        at = stop


def _linked(rows: pa.Table, threshold: float, fewest: dict[int, int]) -> pa.RecordBatch:
    """Compares the rows of whole cells."""
    cell, bucket, side, copies = (rows.column(c).to_numpy() for c in ("cell", "bucket", "side", "copies"))
    node = rows.column("node").combine_chunks()
    one_half, other_half = (node.field(c).to_numpy() for c in ("one", "two"))
    own, minima = (
        np.frombuffer(b"".join(rows.column(c).to_pylist()), kind).reshape(len(cell), -1)
        for c, kind in (("own", np.int64), ("minima", np.uint32))
    )
    packed = rows.column("shingles").to_pylist()
    sizes = np.array([len(s) // 6 for s in packed])
    begins = np.concatenate([[0], np.cumsum(sizes)])
    shingles = np.zeros((begins[-1], 8), np.uint8)
    shingles[:, :6] = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, 6)
    ids = np.unique(shingles.view(np.uint64).ravel(), return_inverse=True)[1]
    marked = np.zeros(begins[-1] + 1, bool)
    ends = np.searchsorted(cell, cell, "right")
    links, leader = np.zeros(len(cell), np.int64), np.arange(len(cell))
    edges = []
    for a, b in _pairs(cell):
        keep = (side[a] != side[b]) | (side[a] == 2)
        # Different nodes only: a text that came twice is no partner of itself.
        keep &= (one_half[a] != one_half[b]) | (other_half[a] != other_half[b])
        # Different sets of one shingle each have none in common.
        keep &= np.maximum(sizes[a], sizes[b]) > 1
        keep &= np.minimum(sizes[a], sizes[b]) >= threshold * np.maximum(sizes[a], sizes[b])
        a, b = a[keep], b[keep]
        same = (own[a] == own[b]) & (own[a] != 0)
        keep = own[a, same.argmax(axis=1)] == bucket[a] if len(a) else np.zeros(0, bool)
        a, b = a[keep], b[keep]
        matches = np.zeros(len(a), np.int64)
        for n, least in fewest.items():
            matches += (minima[a, n - STEP : n] == minima[b, n - STEP : n]).sum(axis=1)
            keep = matches >= least
            a, b, matches = a[keep], b[keep], matches[keep]
        cuts = np.flatnonzero(np.diff(a, prepend=-1))
        for one, partners in zip(a[cuts], np.split(b, cuts[1:])):
            low, high = begins[one + 1], begins[ends[one]]
            mine = ids[begins[one] : begins[one + 1]]
            marked[mine] = True
            total = np.concatenate([[0], np.cumsum(marked[ids[low:high]])])
            marked[mine] = False
            shared = total[begins[partners + 1] - low] - total[begins[partners] - low]
            found = partners[shared >= threshold * (sizes[one] + sizes[partners] - shared) - 1e-9]
            links[one] += copies[found].sum()
            links[found] += copies[one]
            edges.append((np.full(len(found), one), found))
    if edges:
        a, b = map(np.concatenate, zip(*edges))
        before = None
        while before is None or (before != leader).any():
            before = leader.copy()
            low = np.minimum(leader[a], leader[b])
            np.minimum.at(leader, a, low)
            np.minimum.at(leader, b, low)
            leader = leader[leader]
    held = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays(
        [node.take(pa.array(held)), pa.array(links[held]), node.take(pa.array(leader[held]))], ["node", "links", "leader"]
    )


def _compared(batches: Iterator[pa.RecordBatch], threshold: float, tolerance: float) -> Iterator[pa.RecordBatch]:
    """Gathers sorted rows until cells are whole."""
    fewest = fewest_matches(threshold, tolerance)
    waiting: list[pa.RecordBatch] = []
    for batch in (b.slice(at, BLOCK) for b in batches for at in range(0, b.num_rows, BLOCK)):
        waiting.append(batch)
        cells = batch.column("cell").to_numpy()
        if len(cells) and sum(b.num_rows for b in waiting) >= BLOCK and waiting[0].column("cell")[0].as_py() != cells[-1]:
            rows = pa.Table.from_batches(waiting)
            whole = int(np.searchsorted(rows.column("cell").to_numpy(), cells[-1]))
            yield _linked(rows.slice(0, whole), threshold, fewest)
            waiting = rows.slice(whole).combine_chunks().to_batches()
    if waiting:
        yield _linked(pa.Table.from_batches(waiting), threshold, fewest)


def smallest_in_reach(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``node``, ``leader``) is connected with."""
    both = stored(
        edges.union(edges.select("leader", "node")).distinct().toDF("node", "other"), "links"
    )
    labels = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")), "labels")
    while True:
        reached = both.join(labels.toDF("other", "seen"), "other").groupBy("node").agg(F.min("seen").alias("seen"))
        lower = labels.join(reached, "node").select("node", "label", F.least("label", "seen").alias("low"))
        jumped = lower.join(labels.toDF("low", "further"), "low", "left")
        after = stored(
            jumped.select("node", F.least("low", "further").alias("label"), (F.least("low", "further") < F.col("label")).alias("moved")),
            "labels",
        )
        labels = after.select("node", "label")
        if after.filter("moved").isEmpty():
            return labels


def _classes(documents: DataFrame, id_col: str, text_col: str, threshold: float, tolerance: float) -> DataFrame:
    docs = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = docs.withColumn("row_key", row_name("id", "text"))
    id_type = docs.schema["id"].dataType.simpleString()
    signed = stored(docs.mapInArrow(_signed, f"id {id_type}, row_key {NAME}, node {NAME}, bands array<long>"), "minhash")
    nodes = signed.groupBy("node").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row_key")).alias("first"), F.count("*").alias("copies")
    )
    # Copies have equal bands, so any row has those of its node.
    # Half of a name is enough here: nodes that share it get each other's buckets too, and leave them out later.
    places = signed.groupBy("node").agg(F.first("bands").alias("bands")).select(
        F.col("node.one").alias("half"), F.explode("bands").alias("bucket")
    )
    buckets = places.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("half")).alias("members")
    ).filter("size > 1").groupBy("size", "members").agg(F.min("bucket").alias("bucket"))
    suspects = (
        places.join(buckets.select("bucket", "size"), "bucket")
        .groupBy("half").agg(F.collect_list(F.struct("bucket", "size")).alias("buckets"))
        .join(nodes.withColumn("half", F.col("node.one")), "half").select("first.row_key", "node", "copies", "buckets")
    )
    members = docs.select("row_key", "text").join(suspects, "row_key").mapInArrow(
        _members,
        f"cell long, bucket long, side int, node {NAME}, copies long, own binary, minima binary, shingles binary",
    )
    found = stored(
        members.repartition("cell").sortWithinPartitions("cell").mapInArrow(
            lambda batches: _compared(batches, threshold, tolerance), f"node {NAME}, links long, leader {NAME}"
        ),
        "linked",
    )
    labels = smallest_in_reach(found.filter("node <> leader").select("node", "leader"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.join(links, "node", "left").join(labels, "node", "left").select(
        "node", "first", F.coalesce("label", "node").alias("label"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    kept = named.groupBy("label").agg(F.min("first").alias("kept"))
    return signed.select("id", "node").join(named.select("node", "label", "n_links").join(kept, "label"), "node")


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, tolerance: float = 1e-6
) -> DataFrame:
    """The group and the number of near copies of every document.

    Two texts are linked if their sets of five-word shingles have a Jaccard similarity of
    ``threshold`` or more; words are runs of letters and digits, in either case. Returns one row for
    each input row: the id, ``class_id`` (the smallest id that links lead to, its own if there are
    none) and ``n_links`` (how many other rows it is linked with, exact copies included). A pair is
    missed with a chance of about 1e-5 at the threshold itself, less above it.

    A text of fewer than five words is one shingle. Null, empty and wordless texts are copies of each
    other. Repeated rows are copies too. Null ids take part; a group without any id has a null class.
    """
    return _classes(documents, id_col, text_col, threshold, tolerance).select(
        F.col("id").alias(id_col), F.col("kept.id").alias("class_id"), "n_links"
    )


def one_of_each_group(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, tolerance: float = 1e-6
) -> DataFrame:
    """The rows of ``documents`` without near copies: of each group the row with the smallest id stays."""
    kept = _classes(documents, id_col, text_col, threshold, tolerance).select(F.col("kept.row_key").alias("_kept")).distinct()
    key = row_name(id_col, F.coalesce(F.col(text_col), F.lit("")))
    return documents.withColumn("_kept", key).join(kept, "_kept").dropDuplicates(["_kept"]).drop("_kept")
