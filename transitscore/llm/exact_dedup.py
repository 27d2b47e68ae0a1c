"""Finds documents whose texts are equal but for the case of A-Z.

1. Each partition counts the fingerprints of its texts in a counting quotient filter: the high half of a
   fingerprint, the quotient, says where it stands, and the sorted low halves, the remainders, stand there
   with their counts. A filter is sent on by sections of quotients.
2. Sections of the same quotients merge by their sorted remainders. Nothing is lost, so a count of one
   proves that a text is unique.
3. Only texts whose fingerprint counts more than once are compared, byte by byte.

Fingerprints and texts stay distributed. Equal texts collapse before they are sent on, so that one text in
a third of all rows costs no more than any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitscore.llm.group_join import LARGEST, joined_to_groups
from transitscore.sources.tables import stored

#: Documents for each section of the merged filter, and the least number of sections (a power of two).
SECTION_ROWS = 1 << 21
LEAST_SECTION_BITS = 5
#: Fingerprints that a partition gathers before it sends a filter on.
GATHERED = 4_000_000


def _with_fingerprints(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    """Adds the SHA-256 of each lower-cased text and its first 64 bits, and keeps the text on demand."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            texts = pc.ascii_lower(part.column("text"))
            digests = [hashlib.sha256(t.as_buffer()).digest() for t in texts]
            fingerprints = np.frombuffer(b"".join(d[:8] for d in digests), ">i8").astype(np.int64)
            own = [texts] if with_text else []
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(fingerprints), pa.array([d.hex() for d in digests], pa.string()), *own],
                ["id", "fingerprint", "text_sha256", *(["text"] if with_text else [])],
            )


def _sections(fingerprints: np.ndarray, bits: int) -> pa.RecordBatch:
    """The counting quotient filter of some fingerprints, a row for each section that isn't empty."""
    values, counts = np.unique(fingerprints, return_counts=True)
    quotients, remainders = values >> np.uint64(32), values.astype(np.uint32)
    slots, first = np.unique(quotients, return_index=True)
    runs = np.diff(first, append=len(values)).astype(np.uint32)
    section = slots >> np.uint64(32 - bits)
    cuts = np.flatnonzero(np.diff(section, prepend=np.uint64(1 << 40)))
    ends = [*cuts[1:], len(slots)]
    rows = [(int(section[a]), slice(a, b), slice(first[a], first[b] if b < len(slots) else len(values))) for a, b in zip(cuts, ends)]
    packed = lambda array, kind, at: pa.array([array[r[at]].astype(kind).tobytes() for r in rows], pa.binary())
    return pa.RecordBatch.from_arrays(
        [
            pa.array([r[0] for r in rows], pa.int32()), packed(slots, np.uint32, 1), packed(runs, np.uint32, 1),
            packed(remainders, np.uint32, 2), packed(counts, np.int64, 2),
        ],
        ["section", "quotients", "runs", "remainders", "counts"],
    )


def _partition_filter(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    gathered: list[np.ndarray] = []
    for batch in batches:
        gathered.append(batch.column("fingerprint").to_numpy().view(np.uint64))
        if sum(map(len, gathered)) > GATHERED:
            yield _sections(np.concatenate(gathered), bits)
            gathered.clear()
    if sum(map(len, gathered)):
        yield _sections(np.concatenate(gathered), bits)


def _merged_section(section: pa.Table) -> pa.Table:
    """Merges the filters of one section and returns the fingerprints that count more than once."""
    read = lambda name, kind: [np.frombuffer(b, kind) for b in section.column(name).to_pylist()]
    quotients = np.concatenate([np.repeat(q, r) for q, r in zip(read("quotients", np.uint32), read("runs", np.uint32))])
    remainders, counts = np.concatenate(read("remainders", np.uint32)), np.concatenate(read("counts", np.int64))
    values = quotients.astype(np.uint64) << np.uint64(32) | remainders
    order = np.argsort(values, kind="stable")  # merges runs that are sorted already
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.diff(values, prepend=~values[:1]))
    total = np.add.reduceat(counts, first)
    again = total > 1
    return pa.table({"fingerprint": values[first][again].view(np.int64), "n": total[again]})


def _repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """The fingerprints that occur more than once, and how often."""
    bits = min(max((fingerprints.count() // SECTION_ROWS).bit_length(), LEAST_SECTION_BITS), 16)
    filters = fingerprints.select("fingerprint").mapInArrow(
        lambda batches: _partition_filter(batches, bits),
        "section int, quotients binary, runs binary, remainders binary, counts binary",
    )
    return filters.groupBy("section").applyInArrow(_merged_section, "fingerprint long, n long")


def equal_texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document the group of documents with its text, A-Z and a-z being the same.

    Returns a row for each input row: the id, ``keep_id`` (the largest id of the group, whose row stays),
    ``group_size`` in rows, ``kept`` and ``text_sha256`` of the lower-cased text. A null text is empty. Rows
    that repeat both id and text count one by one and stay or go together. Null ids stay only in groups
    without any other id. Other columns are ignored.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    columns = f"id {docs.schema['id'].dataType.simpleString()}, fingerprint long, text_sha256 string"
    keys = stored(docs.mapInArrow(lambda batches: _with_fingerprints(batches, False), columns), "text-keys")
    repeated = stored(_repeated_fingerprints(keys), "repeated-fingerprints")

    texts = docs.mapInArrow(lambda batches: _with_fingerprints(batches, True), f"{columns}, text string")
    frequent = F.broadcast(repeated.orderBy(F.desc("n"), "fingerprint").limit(LARGEST).select("fingerprint"))

    def verified(suspects: DataFrame) -> DataFrame:
        own = suspects.groupBy("fingerprint", "text_sha256", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        return own.filter("group_size > 1").select("text_sha256", "keep_id", "group_size")

    # Texts of frequent fingerprints are counted where they are read; the others first meet their fingerprint.
    rest = texts.join(frequent, "fingerprint", "left_anti").join(repeated.select("fingerprint"), "fingerprint")
    groups = stored(verified(texts.join(frequent, "fingerprint")).unionAll(verified(rest)), "equal-texts")
    found = joined_to_groups(keys.select("id", "text_sha256"), groups, "text_sha256", "group_size")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256",
    )
