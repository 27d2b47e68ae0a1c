"""A small timetable worked by hand: transfers, features, scores and explanations.

Stops X1, X2, X3 belong to station X; Y has no parent; Z is missing from stops. Departure
equals arrival. Rules: X1→X2 type 2 with 120 s, X2→X1 type 2 with 420 s, X3→X1 forbidden.
"""

from __future__ import annotations

import pytest

from transitscore.plans.static import StaticModels

TRIPS = [("A", "a1"), ("A", "a2"), ("A", "a3"), ("B", "b1"), ("B", "b2"), ("C", "c1"), ("D", "d1")]
STOP_TIMES = [
    ("a1", 1, "Y", "07:50:00"), ("a1", 2, "X1", "08:00:00"),
    ("a2", 1, "Y", "08:00:00"), ("a2", 2, "X1", "08:10:00"),
    ("a3", 1, "Y", "08:20:00"), ("a3", 2, "X1", "08:30:00"),
    ("b1", 5, "X2", "08:04:00"), ("b2", 5, "X2", "08:12:00"),
    ("c1", 1, "X3", "08:15:00"),
    ("d1", 9, "Z", "25:10:00"), ("d1", 10, "Y", "26:00:00"),
]


@pytest.fixture(scope="module")
def models(spark):
    stop_times = spark.createDataFrame(
        [(t, a, a, s, str(q)) for t, q, s, a in STOP_TIMES],
        "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence string",
    )
    trips = spark.createDataFrame(
        [(r, "WK", t) for r, t in TRIPS], "route_id string, service_id string, trip_id string"
    )
    stops = spark.createDataFrame(
        [("X", None), ("X1", "X"), ("X2", "X"), ("X3", "X"), ("Y", "")],
        "stop_id string, parent_station string",
    )
    transfers = spark.createDataFrame(
        [("X1", "X2", "2", "120"), ("X2", "X1", "2", "420"), ("X3", "X1", "3", None)],
        "from_stop_id string, to_stop_id string, transfer_type string, min_transfer_time string",
    )
    return StaticModels(stop_times, trips, stops, transfers)


def test_transfers(models):
    got = {
        (r.from_trip_id, r.to_trip_id): (r.buffer_minutes, r.required_minutes, r.slack_minutes, r.risk_score)
        for r in models.transfer_risk.collect()
    }
    assert got == {
        ("a1", "b1"): (4.0, 2.0, 2.0, 0.4),
        ("a1", "c1"): (15.0, 3.0, 12.0, 0.1),
        ("a2", "b2"): (2.0, 2.0, 0.0, 0.7),
        ("a2", "c1"): (5.0, 3.0, 2.0, 0.4),
        ("b1", "a2"): (6.0, 7.0, -1.0, 0.9),
        ("b1", "c1"): (11.0, 3.0, 8.0, 0.1),
        ("b2", "c1"): (3.0, 3.0, 0.0, 0.7),
    }


def test_features_scores_and_explanations(models):
    rows = {r.route_id: r for r in models.published_routes.collect()}
    assert sorted(rows) == ["A", "B", "C", "D"]
    a, b, c, d = rows["A"], rows["B"], rows["C"], rows["D"]
    assert (a.avg_stop_connectivity, a.avg_trips_per_hour, a.min_trips_per_hour) == (1.5, 1.5, 1)
    assert a.avg_transfer_risk == 0.4
    assert a.headway_variability_ratio == pytest.approx(0.384900, abs=1e-6)
    assert a.reliability_score == pytest.approx(101.801843, abs=1e-6)
    assert a.explanation == "more even vehicle spacing"
    assert b.avg_transfer_risk == pytest.approx(0.566667, abs=1e-6)
    assert b.headway_variability_ratio is None
    assert b.reliability_score == pytest.approx(98.333333, abs=1e-6)
    assert b.explanation == ""
    assert (c.avg_transfer_risk, c.reliability_score, c.explanation) == (None, 75.0, "")
    assert (d.avg_stop_connectivity, d.reliability_score) == (1.5, 87.5)
    freq = {(r.route_id, r.hour_of_day): r.trips_per_hour for r in models.route_frequency.collect()}
    assert freq == {("A", 7): 1, ("A", 8): 2, ("B", 8): 2, ("C", 8): 1, ("D", 25): 1}
