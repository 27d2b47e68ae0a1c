"""Transfers at a station that holds nearly all events of a timetable (made up for the test)."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from transitscore.operators.transfers import next_departures, transfer_candidates

BAND = 900


@pytest.fixture(scope="module")
def events():
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        station = "hub" if i % 20 else f"s{i % 7}"
        arrival = rng.randrange(86_400) if i % 5 else rng.randrange(288) * 300
        departure = None if i % 31 == 0 else arrival + rng.choice([0, 0, 30, 300])
        rows.append((f"r{rng.randrange(9)}", f"t{i}", f"{station}-{rng.randrange(3)}", station, None if i % 37 == 0 else arrival, departure))
    return rows


@pytest.fixture
def table(spark, events):
    """The events, with joins that only their keys spread over tasks."""
    own = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in own}
    for name, value in own.items():
        spark.conf.set(name, value)
    yield spark.createDataFrame(
        events, "route_id string, trip_id string, stop_id string, station_id string, arrival_seconds int, departure_seconds int"
    )
    for name, value in before.items():
        spark.conf.set(name, value)


def plain_candidates(events):
    return [
        (r1, r2, p1, p2, s1, t1, t2, a, d, d - a)
        for r1, t1, p1, s1, a, _ in events if a is not None
        for r2, t2, p2, s2, _, d in events if d is not None and s1 == s2 and r1 != r2 and 0 < d - a <= BAND
    ]


def test_busy_station_is_matched_by_many_tasks(table, events):
    found = transfer_candidates(table).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(tuple(r)[:-1] for r in found) == sorted(plain_candidates(events))
    tasks = [r.task for r in found if r.station_id == "hub"]
    assert len(set(tasks)) == 8 and max(map(tasks.count, set(tasks))) < 0.3 * len(tasks)


def test_next_departures_cross_the_borders_of_ranges(table, events):
    best = {}
    for row in plain_candidates(events):
        key, order = (row[5], row[2], row[7], row[1], row[3]), (row[8], row[6], row[0], row[4])
        if key not in best or order < best[key][0]:
            best[key] = order, row
    found = [tuple(r) for r in next_departures(table).collect()]
    assert sorted(found) == sorted(row for _, row in best.values())
    assert any(row[7] // 300 != row[8] // 300 for row in found)


def test_one_busy_range_is_dealt_out_by_route(table, events):
    """Rows meet only if a route departs that is not the arrival's own, so each such route is a key of its own."""
    rush = table.withColumns({"arrival_seconds": F.col("arrival_seconds") % 100, "departure_seconds": 100 + F.col("departure_seconds") % 100})
    found = transfer_candidates(rush).where("station_id = 'hub'").select("to_route_id", F.spark_partition_id().alias("task")).collect()
    rows = [
        (*names, None if a is None else a % 100, None if d is None else 100 + d % 100) for *names, a, d in events
    ]
    assert len(found) == sum(pair[4] == "hub" for pair in plain_candidates(rows))
    assert len({r.task for r in found}) > 1
    assert all(len({r.task for r in found if r.to_route_id == route}) == 1 for route in {r.to_route_id for r in found})
