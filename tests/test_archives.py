"""Archive loading round trips on archives built in the test, and the model-table build."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import random
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from transitscore.plans import archives as ap
from transitscore.sources import archives as az
from transitscore.sources.tables import list_children


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


# Invented feeds: a byte-order mark, upper-case headers, CRLF line ends, doubled quotes,
# an embedded comma, NA values, a nested member, a non-.txt member and differing columns.
FEED_A = _zip({
    "trips.txt": "﻿ROUTE_ID,service_id,trip_id\r\nR1,WK,007\r\nR2,NA,\"T,\"\"x\"\"\"\r\n".encode("utf-8"),
    "stops.txt": b"stop_id,stop_name\n0001,Main\n\n0002,\n",
    "extra/shapes.txt": b"shape_id\nS1\n",
    "readme.md": b"# not a table\n",
})
FEED_B = _zip({
    "trips.txt": b"route_id,trip_id,wheelchair_accessible\nR1,007,1\n",
    "empty.txt": b"",
})


@pytest.fixture(scope="module")
def archives(spark):
    rows = [
        ("/in/b_feed.zip", dt.datetime(2027, 1, 1), len(FEED_B), FEED_B),
        ("/in/a_feed.zip", dt.datetime(2027, 1, 1), len(FEED_A), FEED_A),
        ("/in/notes.txt", dt.datetime(2027, 1, 1), 3, b"abc"),
    ]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def test_scan_lists_text_members(archives):
    got = {(r.path, r.member): (r.archive_order, r.table_name, r.member_bytes)
           for r in az.gtfs_archive_scan(archives).collect()}
    assert got[("/in/a_feed.zip", "extra/shapes.txt")] == (1, "shapes", len(b"shape_id\nS1\n"))
    assert got[("/in/b_feed.zip", "trips.txt")][0] == 2
    assert ("/in/a_feed.zip", "readme.md") not in got
    assert len(got) == 5


def test_cells_and_union(archives):
    cells = {(r.path, r.member, r.row_idx, r.column): r.value
             for r in az.csv_cells(az.csv_records(archives)).collect()}
    assert cells[("/in/a_feed.zip", "trips.txt", 1, "trip_id")] == 'T,"x"'
    assert cells[("/in/a_feed.zip", "trips.txt", 1, "service_id")] is None
    assert cells[("/in/a_feed.zip", "trips.txt", 0, "trip_id")] == "007"
    assert cells[("/in/a_feed.zip", "stops.txt", 1, "stop_name")] is None
    assert ("/in/a_feed.zip", "stops.txt", 2, "stop_id") not in cells
    layouts = az.table_layouts(az.archive_members(archives))
    assert layouts["trips"] == ["route_id", "service_id", "trip_id", "wheelchair_accessible"]
    union = sorted(map(tuple, az.feed_union(az.csv_records(archives, layouts), "trips", layouts["trips"]).collect()),
                   key=repr)
    assert union == sorted([("R1", "WK", "007", None), ("R2", None, 'T,"x"', None), ("R1", None, "007", "1")],
                           key=repr)


def test_raw_load_replaces_and_empties(spark, archives):
    root = tempfile.mkdtemp(prefix="raw-")
    spark.createDataFrame([("x",)], "agency_id string").write.parquet(f"{root}/agency")
    report = {r.table_name: (r.row_count, r.column_count) for r in ap.load_raw_tables(spark, archives, root).collect()}
    assert report == {"trips": (3, 4), "stops": (2, 2), "shapes": (1, 1), "empty": (0, 0)}
    assert spark.read.parquet(f"{root}/agency").count() == 0
    assert "trips" in list_children(spark, root)


def test_bad_and_missing_archives_fail(spark):
    bad = spark.createDataFrame([("/in/x.zip", dt.datetime(2027, 1, 1), 3, b"abc")],
                                "path string, modification_time timestamp, length bigint, content binary")
    with pytest.raises(Exception):
        az.gtfs_archive_scan(bad).collect()
    none = bad.where("path like '%.gz'")
    with pytest.raises(az.ArchiveError):
        ap.load_raw_tables(spark, none, tempfile.mkdtemp(prefix="raw-"))


def test_snapshot_is_byte_equal_and_idempotent(spark, archives):
    root = tempfile.mkdtemp(prefix="snap-") + "/s"
    ap.snapshot_archives(archives, root, "20270104T030000Z")
    ap.snapshot_archives(archives, root, "20270104T030000Z")
    ap.snapshot_archives(archives, root, "20270111T030000Z")
    rows = spark.read.parquet(root).collect()
    assert len(rows) == 4
    by_name = {(r.run_id, r.file_name): bytes(r.content) for r in rows}
    assert by_name[("20270104T030000Z", "a_feed.zip")] == FEED_A


def test_model_build_writes_fourteen_tables(spark, sf0001):
    from transitscore.plans.static import StaticModels, published_routes

    root = tempfile.mkdtemp(prefix="models-")
    published = ap.build_model_tables(spark, StaticModels.from_folder(spark, sf0001), root)
    assert sorted(list_children(spark, root)) == sorted(ap.MODEL_TABLES)
    assert any(c.startswith("arrival_hour=") for c in os.listdir(f"{root}/stg_stop_times"))
    want = sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r)
                  for r in published_routes(spark, sf0001).collect())
    got = sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in published.collect())
    assert got == want


def test_static_refresh_from_sample_archives(spark, sf001):
    got = ap.static_refresh(spark, sf001).collect()
    assert len(got) > 0
    assert all(r.reliability_score is not None for r in got)


def _zipped(members: dict[str, str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return out.getvalue()


def _one_archive(spark, members: dict[str, str]):
    content = _zipped(members)
    return spark.createDataFrame(
        [("/in/one.zip", dt.datetime(2027, 1, 1), len(content), content)],
        "path string, modification_time timestamp, length bigint, content binary",
    )


def test_long_cells_load(spark):
    archives = _one_archive(spark, {"stops.txt": "stop_id,stop_name\nS1," + "n" * 200_000 + "\n"})
    cells = az.csv_records(archives).collect()[0].cells
    assert len(cells[1]) == 200_000


def test_no_archive_fails_the_scan(spark, archives):
    with pytest.raises(az.ArchiveError):
        az.gtfs_archive_scan(archives.limit(0))


def test_refresh_without_stop_times_keeps_the_published_version(spark):
    # An invented timetable: transfers may be missing, stop times may not.
    members = {
        "trips.txt": "route_id,service_id,trip_id\nR1,WK,T1\n", "stops.txt": "stop_id,stop_name\nS1,One\n",
        "stop_times.txt": "trip_id,arrival_time,departure_time,stop_id,stop_sequence\nT1,8:00:00,8:00:00,S1,1\n",
    }
    warehouse = tempfile.mkdtemp(prefix="refresh-")
    ap.refresh_static(spark, _one_archive(spark, members), warehouse, "first")
    assert ap.current_version(spark, warehouse) == "first"
    del members["stop_times.txt"]
    with pytest.raises(Exception):
        ap.refresh_static(spark, _one_archive(spark, members), warehouse, "second")
    assert ap.current_version(spark, warehouse) == "first"


def test_one_member_is_parsed_by_many_tasks(spark):
    """Quoted line breaks, doubled quotes, stray quotes and blank lines at every place of a block."""
    rng = random.Random(1)
    cells = ["x", "", "two\nlines", "\r\n\n", 'a "quoted" word', ",", "é" * 40, '"', "NA"]
    rows = [[str(i), *rng.choices(cells, k=2)] for i in range(6000)]
    out = io.StringIO(newline="")
    writer = csv.writer(out, lineterminator="\r\n")
    writer.writerow(["ID", "first", "second"])
    for row in rows:
        writer.writerow(row)
        out.write(rng.choice(["", "", "", "\n", "\r\n", 'stray,5" pipe,6" pipe\n']))
    text = out.getvalue()
    want = [r for r in csv.reader(io.StringIO(text, newline="")) if r][1:]
    records = az.csv_records(_one_archive(spark, {"parts.txt": text}), block_chars=700)
    got = records.withColumn("task", F.spark_partition_id()).orderBy("row_idx").collect()
    assert [r.row_idx for r in got] == list(range(len(want)))
    assert [[v or "" for v in r.cells] for r in got] == [[("" if v == "NA" else v) for v in r] for r in want]
    assert len({r.task for r in got}) > 8
