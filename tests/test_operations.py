"""Checks of the timetable, the feeds and the scores in operation, on small tables made up here."""

from __future__ import annotations

import datetime as dt

import pytest

from transitscore.operators import itineraries, realtime, scores, staging
from transitscore.plans import archives
from transitscore.plans import realtime as plans
from transitscore.sources import messages
from transitscore.sources.gtfs_realtime import feed_message_class

DAY = dt.datetime(2027, 1, 4, tzinfo=dt.timezone.utc)


def test_timetable_audit_counts_rows_of_each_kind(spark):
    stop_times = spark.createDataFrame(
        [
            ("T1", "A", 1, 100, 110), ("T1", "B", 2, 90, 95), ("T1", "C", 3, 110, None),
            ("T1", "A", None, 5, 5), ("gone", "A", 1, 5, 5), ("gone", "?", 1, 4, 4),
        ],
        "trip_id string, stop_id string, stop_sequence int, arrival_seconds int, departure_seconds int",
    )
    trips = spark.createDataFrame([("T1",), ("T1",), ("t1",), ("T2",)], "trip_id string")
    stops = spark.createDataFrame(
        [("A", "S"), ("B", " "), ("C", ""), ("C", None), ("S", None)], "stop_id string, parent_station string"
    )
    transfers = spark.createDataFrame([("A", "B"), ("A", "?"), ("?", "?"), ("?", "?")], "from_stop_id string, to_stop_id string")
    got = dict(map(tuple, staging.timetable_audit(stop_times, trips, stops, transfers).collect()))
    assert got == {
        "repeated_trip": 2, "repeated_stop": 2, "unused_trip": 2, "unknown_trip": 2, "unknown_stop": 1,
        "unknown_station": 1, "unknown_transfer_stop": 3, "time_runs_back": 1,
    }
    empty = staging.timetable_audit(*(t.limit(0) for t in (stop_times, trips, stops, transfers))).collect()
    assert len(empty) == 8 and not any(r.failed_rows for r in empty)


@pytest.fixture(scope="module")
def delays(spark):
    start = int(DAY.timestamp())
    decoded = spark.createDataFrame(
        [
            (0, 1, 0, 0, "T1", "old", "A", start + 1, 0), (0, 2, 0, 0, "T1", "R", "A", start + 500, 0),
            (0, 3, 0, 0, "T1", "R", "A", 0, 0), (0, 1, 0, 1, "T2", "R", "A", start + 90, 0),
            (0, 1, 0, 2, "T2", "R", "unplanned", start + 90, 0),
        ],
        "partition int, offset long, entity_idx int, update_idx int, trip_id string, route_id string, stop_id string, "
        "arrival_time long, feed_timestamp long",
    )
    planned = spark.createDataFrame(
        [("T1", "A", 200), ("T1", "A", 900), ("T2", "A", 100), ("T2", "A", None), ("T2", "unplanned", None)],
        "trip_id string, stop_id string, arrival_seconds int",
    )
    return realtime.trip_delays(decoded, planned, DAY)


def test_delay_is_the_last_prediction_against_the_timetable(delays):
    assert [tuple(r) for r in realtime.schedule_delay(delays).collect()] == [("R", "A", 2, 145.0, 300, 1)]


def test_transfers_are_missed_by_delays_beyond_their_slack(spark, delays):
    transfers = spark.createDataFrame(
        [("T1", "A", "T2", "A", 309, 4), ("T1", "A", "T2", "A", 310, 4), ("T2", "A", "T1", "A", -1, 9), ("T1", "A", "T3", "A", 0, 7)],
        "from_trip_id string, from_stop_id string, to_trip_id string, to_stop_id string, slack_seconds int, risk_tenths int",
    )
    got = sorted(map(tuple, realtime.transfer_risk_backtest(transfers, delays).collect()))
    assert got == [(0.4, 2, 1, 0.5), (0.9, 1, 0, 0.0)]


def test_feed_health_counts_what_each_feed_supplies(spark):
    message = feed_message_class()()
    message.header.gtfs_realtime_version = "2.0"
    message.header.timestamp = 7
    entity = message.entity.add(id="1")
    entity.trip_update.trip.trip_id = ""
    entity.trip_update.stop_time_update.add().arrival.delay = 0
    entity.trip_update.stop_time_update.add().departure.time = 5
    header = [{"key": "feed", "value": b"bus"}]
    rows = [("t", 0, i, None, None, value, head) for i, (value, head) in enumerate(
        [(message.SerializeToString(), header), (b"\x0a\xff", header), (None, None)])]
    got = {r.feed: tuple(r)[1:] for r in messages.realtime_feed_health(spark.createDataFrame(rows, messages.RECORD_SCHEMA)).collect()}
    assert got == {"bus": (2, 1, 2, 0, 1, 1, 0, 7), None: (1, 1, 0, 0, 0, 0, 0, None)}


def test_score_changes(spark):
    def table(*rows):
        return spark.createDataFrame(list(rows), "route_id string, reliability_score double, explanation string")

    old = table(("same", 1.0, "x"), ("label", 1.0, "x"), ("score", 1.0, ""), ("gone", 3.0, ""))
    new = table(("same", 1.0 + 1e-9, "x"), ("label", 1.0, ""), ("score", 3.0, ""), ("new", 4.0, ""))
    got = {r.route_id: (r.score_change, r.change) for r in scores.score_changes(old, new).collect()}
    assert got == {
        "same": (0.0, "same"), "label": (0.0, "changed"), "score": (2.0, "changed"), "gone": (None, "removed"), "new": (None, "added"),
    }


def test_a_request_knows_only_the_windows_before_it(spark):
    """Route R is fine until its window of 08:02, so only the later request turns to route Q."""
    at = lambda hour, minute: dt.datetime(2027, 1, 4, hour, minute)
    windows = spark.createDataFrame(
        [("R", at(6, 0), 0.0, None), ("R", at(8, 2), 1.0, "unstable"), ("R", at(8, 30), 0.0, None)],
        "route_id string, window_end timestamp, realtime_risk double, realtime_explanation string",
    )
    responses = spark.createDataFrame(
        [(1, at(5, 0)), (2, at(8, 1)), (3, at(8, 2)), (4, at(8, 29)), (5, at(11, 0))], "request_id long, received_at timestamp"
    )
    legs = "array<struct<routeId:string>>"
    candidates = spark.createDataFrame(
        [(r, i, [("1:" + route,)] if route else []) for r in range(1, 6) for i, route in enumerate(["", "R", "Q"])],
        f"request_id long, itinerary_idx int, legs {legs}",
    )
    static = spark.createDataFrame([("R", 90.0, ""), ("Q", 80.0, "")], "route_id string, reliability_score double, explanation string")
    known = itineraries.known_route_risk(candidates, responses, windows)
    assert {r.request_id: r.realtime_risk for r in known.collect()} == {2: 0.0, 3: 1.0, 4: 1.0, 5: 0.0}
    scored = itineraries.leg_scores(candidates, static, known)
    got = {r.request_id: tuple(r)[2:] for r in itineraries.request_replay(responses, candidates, scored).collect()}
    assert got == {1: (1, 90.0, 1, False), 2: (1, 90.0, 1, False), 3: (2, 80.0, 1, True), 4: (2, 80.0, 1, True), 5: (1, 90.0, 1, False)}


def test_whole_tables_keep_their_totals(spark, odd):
    health = plans.realtime_feed_health(spark, odd).collect()
    assert sum(r.record_count for r in health) == spark.read.parquet(f"{odd}/feed_messages.parquet").count()
    assert sum(r.corrupt_count for r in health) == plans.corrupt_messages(spark, odd).count()
    changes = {r.change for r in archives.route_score_changes(spark, odd).collect()}
    assert {"added", "removed", "changed"} <= changes
