"""Timetable archives: zip files of CSV members, parsed on the executors.

Archives arrive as rows of ``path, modification_time, length, content`` (the shape of Spark's
``binaryFile`` source). A zip does not split, so one task unpacks an archive, but it only cuts each
member into blocks of whole records. Parsing, the larger part of the work, is dealt out by block, so a
member of any size keeps many tasks busy. A block knows its header and the number of its first
record, so records are named and numbered where they are parsed.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitscore.config import NA_TOKENS

MEMBER_SCHEMA = "path string, member string, table_name string, member_bytes bigint, columns array<string>"
BLOCK_SCHEMA = "path string, member string, table_name string, columns array<string>, first_row bigint, data string"
RECORD_SCHEMA = "path string, member string, table_name string, row_idx bigint, columns array<string>, cells array<string>"
#: Characters of a member in a block; a longer record makes a longer block.
BLOCK_CHARS = 1 << 22
BATCH_ROWS = 8192

_MEMBER_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("member", pa.string()),
        ("table_name", pa.string()),
        ("member_bytes", pa.int64()),
        ("columns", pa.list_(pa.string())),
    ]
)
_BLOCK_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("member", pa.string()),
        ("table_name", pa.string()),
        ("columns", pa.list_(pa.string())),
        ("first_row", pa.int64()),
        ("data", pa.string()),
    ]
)


class ArchiveError(ValueError):
    """No archive to load, or a ``.zip`` file that is not a readable archive."""


def table_name_of(member: str) -> str:
    """Raw table of a member: its base name without ``.txt``, lower-cased."""
    return member.rsplit("/", 1)[-1][: -len(".txt")].lower()


def _text_members(zf: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [i for i in zf.infolist() if not i.is_dir() and i.filename.endswith(".txt")]


def _open_zip(path: str, content: pa.Scalar) -> zipfile.ZipFile:
    """An archive read in place, without a copy of its bytes."""
    try:
        return zipfile.ZipFile(pa.BufferReader(content.as_buffer()))
    except zipfile.BadZipFile as exc:
        raise ArchiveError(f"{path} is not a readable zip archive") from exc


def _lines(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[str]:
    """The lines of a member with their ends: UTF-8 with an optional byte-order mark, CRLF or LF."""
    return iter(io.TextIOWrapper(zf.open(info), encoding="utf-8-sig", newline=""))


def _records(lines: Iterable[str]) -> Iterator[list[str]]:
    """CSV records with RFC 4180 quoting and cells of any length. Blank lines are skipped."""
    csv.field_size_limit(2**31 - 1)
    return (rec for rec in csv.reader(lines) if rec)


def _whole_records(lines: Iterator[str]) -> Iterator[tuple[str, bool]]:
    """The text of each record, line breaks inside quotes included, and whether it is more than a blank line."""
    for line in lines:
        taken = [line]
        if '"' in line:

            def open_record(line: str = line, taken: list[str] = taken) -> Iterator[str]:
                yield line
                for more in lines:
                    taken.append(more)
                    yield more

            next(csv.reader(open_record()), None)  # takes as many lines as the record has
        yield "".join(taken), line.strip("\r\n") != ""


def _blocks_of(lines: Iterator[str], size: int) -> Iterator[tuple[int, str]]:
    """Blocks of whole records of about ``size`` characters, each with the number of its first record."""
    held: list[str] = []
    chars = first = count = 0
    for text, full in _whole_records(lines):
        held.append(text)
        chars += len(text)
        count += full
        if chars >= size:
            yield first, "".join(held)
            held, chars, first = [], 0, count
    if held:
        yield first, "".join(held)


def _archives_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, zipfile.ZipFile, zipfile.ZipInfo]]:
    """Every text member, one archive at a time."""
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            with _open_zip(path, content) as zf:
                for info in _text_members(zf):
                    yield path, zf, info


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, zf, info in _archives_of(batches):
        header = [h.lower() for h in next(_records(_lines(zf, info)), [])]
        row = (path, info.filename, table_name_of(info.filename), info.file_size, header)
        yield pa.RecordBatch.from_pylist([dict(zip(_MEMBER_ARROW.names, row))], _MEMBER_ARROW)


def _cut_members(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(2**31 - 1)
    for path, zf, info in _archives_of(batches):
        lines = _lines(zf, info)
        header = next((text for text, full in _whole_records(lines) if full), None)
        if header is None:
            continue
        columns = [h.lower() for h in next(_records(io.StringIO(header, newline="")))]
        for first, data in _blocks_of(lines, size):
            row = (path, info.filename, table_name_of(info.filename), columns, first, data)
            yield pa.RecordBatch.from_pylist([dict(zip(_BLOCK_ARROW.names, row))], _BLOCK_ARROW)


def _parse_blocks(batches: Iterator[pa.RecordBatch], layouts: dict[str, list[str]] | None) -> Iterator[pa.RecordBatch]:
    missing = frozenset(NA_TOKENS)
    for block in (b for batch in batches for b in batch.to_pylist()):
        header = block["columns"]
        columns = header if layouts is None else layouts[block["table_name"]]
        places = [header.index(c) if c in header else len(header) for c in columns]
        straight = places == list(range(len(header)))
        records = _records(io.StringIO(block["data"], newline=""))
        at = block["first_row"]
        while rows := list(islice(records, BATCH_ROWS)):
            cells = [[None if v in missing else v for v in rec[: len(header)]] for rec in rows]
            if not straight:
                cells = [[rec[p] if p < len(rec) else None for p in places] for rec in cells]
            same = lambda value, kind: pa.array([value], kind).take(pa.array([0] * len(rows)))
            yield pa.RecordBatch.from_arrays(
                [
                    *(same(block[c], pa.string()) for c in ("path", "member", "table_name")), pa.array(range(at, at + len(rows)), pa.int64()),
                    same(columns, pa.list_(pa.string())), pa.array(cells, pa.list_(pa.string())),
                ],
                ["path", "member", "table_name", "row_idx", "columns", "cells"],
            )
            at += len(rows)


def zip_archives(archives: DataFrame) -> DataFrame:
    """The archive rows whose path ends in ``.zip``, one per task where possible."""
    zips = archives.where(F.col("path").endswith(".zip")).select("path", "content")
    slots = archives.sparkSession.sparkContext.defaultParallelism
    return zips.repartition(slots, "path")


def require_archives(archives: DataFrame) -> None:
    """Fails before anything is replaced when there is no archive to load."""
    if archives.where(F.col("path").endswith(".zip")).limit(1).count() == 0:
        raise ArchiveError("no timetable archive (*.zip) to load")


def archive_members(archives: DataFrame) -> DataFrame:
    """One row per ``.txt`` member (nested ones too) with its table, size and header."""
    return zip_archives(archives).mapInArrow(_list_members, MEMBER_SCHEMA)


def archive_order(archives: DataFrame) -> DataFrame:
    """Archives numbered from 1 in path order. Only the paths are ranked, one row per file,
    so the global ordering moves file names, never contents."""
    paths = archives.where(F.col("path").endswith(".zip")).select("path")
    return paths.select(
        "path", F.row_number().over(Window.orderBy("path")).cast("int").alias("archive_order")
    )


def gtfs_archive_scan(archives: DataFrame) -> DataFrame:
    """Every archive member and the raw table it loads into. Fails if there is no archive."""
    require_archives(archives)
    members = archive_members(archives)
    return members.join(archive_order(archives), "path").select(
        "path", "archive_order", "member", "table_name", "member_bytes"
    )


def csv_records(
    archives: DataFrame, layouts: dict[str, list[str]] | None = None, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Every data record of every member with its number and ``columns``; NA tokens are NULL.

    Cells stand in header order, or in that of the table's columns in ``layouts``, with NULL for those that
    the member lacks. A record may have fewer cells than columns, never more.
    """
    blocks = zip_archives(archives).mapInArrow(lambda b: _cut_members(b, block_chars), BLOCK_SCHEMA)
    slots = archives.sparkSession.sparkContext.defaultParallelism
    dealt = blocks.repartition(4 * slots, "path", "member", "first_row")
    return dealt.mapInArrow(lambda b: _parse_blocks(b, layouts), RECORD_SCHEMA)


def csv_cells(records: DataFrame) -> DataFrame:
    """One row per (member, record, column) with the cell text (long form)."""
    return records.select(
        "path", "member", "table_name", "row_idx", F.posexplode("columns").alias("_pos", "column"), "cells"
    ).select("path", "member", "table_name", "row_idx", "column", F.get("cells", F.col("_pos")).alias("value"))


def table_layouts(members: DataFrame) -> dict[str, list[str]]:
    """The columns of each raw table: the union over its members, in first-appearance order (archive
    path order, then member order). Collects header names only, once for each different header."""
    first = members.groupBy("table_name", "columns").agg(F.min(F.struct("path", "member")).alias("first"))
    layouts: dict[str, list[str]] = {}
    for row in first.orderBy("first").collect():
        own = layouts.setdefault(row["table_name"], [])
        own += [c for c in dict.fromkeys(row["columns"]) if c not in own]
    return layouts


def feed_union(records: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One table's records across all archives, parsed with ``columns`` as its layout: a column absent
    from a member's header is NULL, duplicates and colliding ids stay, no feed column is added."""
    own = records.where(F.col("table_name") == table_name)
    return own.select(*(F.get("cells", F.lit(i)).alias(c) for i, c in enumerate(columns)))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Archives straight from storage (a folder or glob of ``*.zip``) with Spark's
    ``binaryFile`` source, in the same shape as a stored archive table."""
    return spark.read.format("binaryFile").load(path).select(
        "path", "modification_time", "length", "content"
    )
