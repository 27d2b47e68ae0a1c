"""Itinerary scoring and ranking on a hand-worked request, plus invariants on the sample."""

from __future__ import annotations

import json

import pytest

from transitscore.operators import itineraries as it
from transitscore.plans import requests as rq


def _leg(route=None, line=None, frm="P1", to="P2", transit=True, mode="BUS"):
    leg = {"mode": mode, "transitLeg": transit, "from": {"name": frm}, "to": {"name": to}, "duration": 60.0}
    if route is not None:
        leg["routeId"] = route
    if line is not None:
        leg["routeShortName"] = line
    return leg


def _walk(frm="Origin", to="P1"):
    return _leg(frm=frm, to=to, transit=False, mode="WALK")


# Invented planner responses for the test: request 1 is the worked case; 2 has no plan;
# 3 is not JSON; 4 has an empty list and 5 a leg whose routeId is JSON null.
BODIES = {
    1: {"plan": {"itineraries": [
        {"duration": 750, "transfers": 0, "legs": [_walk(), _leg("1:B", "B", "P1", "P2")]},
        {"duration": 1470, "transfers": 1, "legs": [_leg("1:A", "A", "P1", "P2"), _leg("1:C", "C", "P2", "P3")]},
        {"duration": 630, "transfers": 1, "legs": [_leg("1:A", "A", "P1", "P2"), _leg("1:C", "C", "P2", "P3")]},
        {"duration": 810, "transfers": 1, "legs": [_leg("1:A", "A", "P1", "P2"), _leg("1:Q", "Q", "P2", "P4")]},
        {"duration": 3600, "transfers": 0, "legs": [_walk("Origin", "Destination")]},
        {"duration": 100, "transfers": 0, "legs": [_leg("1:A", "A")]},
    ]}},
    2: {"error": {"id": 404}},
    4: {"plan": {"itineraries": []}},
    5: {"plan": {"itineraries": [{"duration": 90, "transfers": 0, "legs": [
        {"mode": "BUS", "transitLeg": True, "routeId": None, "routeShortName": "Z",
         "from": {"name": "X"}, "to": {"name": "Y"}}]}]}},
}


@pytest.fixture(scope="module")
def worked(spark):
    rows = [(k, json.dumps(v)) for k, v in BODIES.items()] + [(3, "{not json")]
    responses = spark.createDataFrame(rows, "request_id bigint, body string")
    explanations = spark.createDataFrame(
        [("A", 101.801843, "more even vehicle spacing"), ("B", 98.333333, ""), ("C", 75.0, ""), ("D", 87.5, "")],
        "route_id string, reliability_score double, explanation string",
    )
    risk = spark.createDataFrame(
        [("A", 0.0, None), ("B", 1.0, "unstable realtime predictions")],
        "route_id string, realtime_risk double, realtime_explanation string",
    )
    models = rq.ItineraryModels(responses)
    models.__dict__["static_scores"] = it.static_score_lookup(models.requested_routes, explanations)
    models.__dict__["realtime_route_risk"] = risk
    models.__dict__["leg_scores"] = it.leg_scores(models.candidates, models.static_scores, risk)
    return models, explanations, risk


def test_scan_and_cap(worked):
    models, _, _ = worked
    scanned = {(r.request_id, r.itinerary_idx) for r in models.scanned.collect()}
    assert scanned == {(1, i) for i in range(6)} | {(5, 0)}
    capped = {(r.request_id, r.itinerary_idx) for r in models.candidates.collect()}
    assert capped == {(1, i) for i in range(5)} | {(5, 0)}
    ids = {(r.request_id, r.itinerary_idx): r.route_ids for r in models.route_ids.collect()}
    assert ids[(1, 3)] == ["A", "Q"] and ids[(1, 4)] == [] and ids[(5, 0)] == []


def test_ranking_of_worked_request(worked):
    models, _, _ = worked
    rows = {r.rank: r for r in models.ranking.where("request_id = 1").collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert [(rows[k].duration_min, rows[k].reliability_score) for k in (1, 2, 3, 4)] == [
        (24, 88.4), (12, 78.67), (14, 50.9), (60, 0.0)
    ]
    assert rows[1].explanation == "A: more even vehicle spacing"
    assert rows[2].explanation == "B: unstable realtime predictions"
    assert rows[3].explanation == "A: more even vehicle spacing, Q: no static data: assumed unreliable"
    assert rows[4].explanation is None
    assert [rows[k].recommended for k in (1, 2, 3, 4)] == [True, False, False, False]
    assert not any(rows[k].fastest for k in rows), "the fastest candidate was a dropped duplicate"
    assert [leg.line for leg in rows[1].legs] == ["A", "C"]


def _of_request(rows, number: int) -> list[tuple]:
    return sorted(tuple(r)[1:] for r in rows.collect() if r.request_id == number)


def test_each_step_of_the_worked_request(worked):
    """Candidates 1 and 2 show the same lines and stops, and 2, the shortest, comes after 1 on equal scores."""
    models, _, _ = worked
    assert [(i, position) for i, _, position in _of_request(models.by_score, 1)] == [(0, 3), (1, 1), (2, 2), (3, 4), (4, 5)]
    assert _of_request(models.by_score, 5) == [(0, 0.0, 1)]
    assert _of_request(models.fastest, 1) == [(0, 12, False), (1, 24, False), (2, 10, True), (3, 14, False), (4, 60, False)]
    assert _of_request(models.fastest, 5) == [(0, 2, True)]  # 90 s is half way, and 2 is even
    assert _of_request(models.deduped, 1) == [(0, 3), (1, 1), (3, 4), (4, 5)]
    assert _of_request(models.ranks, 1) == [(0, 2, False), (1, 1, True), (3, 3, False), (4, 4, False)]


def test_legs_and_identity(worked):
    models, _, _ = worked
    legs = dict(_of_request(models.transit_legs, 1))
    assert legs[0] == [("B", "BUS", "P1", "P2")] and legs[4] == []  # walks aren't shown
    assert legs[3] == [("A", "BUS", "P1", "P2"), ("Q", "BUS", "P2", "P4")]
    assert dict(_of_request(models.transit_legs, 5))[0] == [("Z", "BUS", "X", "Y")]  # shown without a route id
    same = dict(_of_request(models.identity, 1))
    assert same[1] == same[2] == [("A", "P1", "P2"), ("C", "P2", "P3")] and same[4] == []


def test_equal_durations_and_equal_scores(spark):
    """All candidates of the least rounded duration are fastest; equal scores keep the planner's order."""
    durations = spark.createDataFrame([(1, 0, 570), (1, 1, 630), (1, 2, 631), (2, 0, 9)], "request_id long, itinerary_idx int, duration long")
    assert _of_request(it.fastest_flag(durations), 1) == [(0, 10, True), (1, 10, True), (2, 11, False)]
    scores = spark.createDataFrame([(1, 2, 5.0), (1, 0, 5.0), (1, 1, 7.0)], "request_id long, itinerary_idx int, score double")
    assert [(i, p) for i, _, p in _of_request(it.itineraries_by_score(scores), 1)] == [(0, 2), (1, 1), (2, 3)]


def test_response_json(worked):
    models, _, _ = worked
    out = {r.request_id: json.loads(r.response) for r in it.route_response(models.responses, models.ranking).collect()}
    assert out[2] == [] and out[3] == [] and out[4] == []
    assert [x["rank"] for x in out[1]] == [1, 2, 3, 4]
    assert "explanation" in out[1][3] and out[1][3]["explanation"] is None


def test_round_score_uses_exact_binary_value(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (1.005,), (None,)], "x double")
    got = [r[0] for r in df.select(it.round_score("x")).collect()]
    assert got == [2.67, 0.12, 1.0, None]


def test_combined_scores(worked, spark):
    _, explanations, risk = worked
    got = {r.route_id: r for r in it.route_combined_scores(explanations, risk).collect()}
    assert got["B"].blended_score == pytest.approx(98.333333 * 0.8)
    assert got["B"].notes == "B: unstable realtime predictions"
    assert got["C"].notes is None and got["C"].realtime_risk == 0.0


def test_request_endpoints(spark):
    # invented requests and geocoder results for the test
    requests = spark.createDataFrame(
        [
            (1, 1.0, 2.0, 3.0, 4.0, None, None),
            (2, 1.0, 2.0, 3.0, 4.0, "Elm St", None),
            (3, None, 2.0, 3.0, 4.0, None, None),
            (4, 1.0, 2.0, 3.0, 4.0, "Nowhere", "Nowhere Else"),
            (5, 1.0, 2.0, 3.0, 4.0, "", " Elm St"),
            (6, 1.0, 2.0, 3.0, 4.0, None, "Half"),
        ],
        "request_id bigint, from_lat double, from_lon double, to_lat double, to_lon double, from_place string, to_place string",
    )
    hits = spark.createDataFrame(
        [("Elm St", 1, "9.0", "9.0"), ("Elm St", 0, "5.5", "6.5"), ("Half", 0, "7.0", None)],
        "place string, hit_idx int, lat string, lon string",
    )
    got = {r.request_id: tuple(r)[1:] for r in it.request_endpoints(requests, hits).collect()}
    assert got[1] == (1.0, 2.0, 3.0, 4.0, None)
    assert got[2] == (5.5, 6.5, 3.0, 4.0, None)
    assert got[3] == (None, None, None, None, "Provide either coordinates or place names")
    assert got[4] == (None, None, None, None, "Location not found: Nowhere")
    assert got[5] == (None, None, None, None, "Location not found:  Elm St")
    assert got[6] == (None, None, None, None, "Location not found: Half")


def test_sample_invariants(spark, sf001):
    ranking = rq.ranked_itineraries(spark, sf001).collect()
    by_request = {}
    for r in ranking:
        by_request.setdefault(r.request_id, []).append(r)
    for rows in by_request.values():
        ranks = sorted(r.rank for r in rows)
        assert ranks == list(range(1, len(rows) + 1))
        assert sum(r.recommended for r in rows) == 1
        assert len(rows) <= 5
    scores = rq.itinerary_scores(spark, sf001)
    legs = rq.leg_scores(spark, sf001)
    mean = legs.groupBy("request_id", "itinerary_idx").avg("leg_score").collect()
    got = {(r.request_id, r.itinerary_idx): r.score for r in scores.collect()}
    for r in mean:
        assert got[(r.request_id, r.itinerary_idx)] == pytest.approx(r["avg(leg_score)"])


def test_only_whole_json_bodies_count(spark):
    # Invented bodies; the last one writes its duration with a fraction.
    good = '{"plan": {"itineraries": [{"duration": 60.0, "transfers": 0, "legs": []}]}}'
    bodies = [(1, good + " trailing"), (2, good.replace('"', "'")), (3, None), (4, ""), (5, good)]
    rows = it.itinerary_scan(spark.createDataFrame(bodies, "request_id bigint, body string")).collect()
    assert [(r.request_id, r.duration) for r in rows] == [(5, 60)]


def test_answers_of_worked_requests(spark):
    # Invented requests and planner bodies for the test.
    endpoints = spark.createDataFrame([(i, "Location not found: X" if i == 1 else None) for i in range(1, 9)], "request_id long, error string")
    bodies = {1: "{}", 2: "{}", 3: "Service down", 4: None, 5: '{"error": 1}', 6: "[]", 7: "{} {}", 99: "{}"}
    responses = spark.createDataFrame([*bodies.items()], "request_id long, body string")
    answers = responses.selectExpr("request_id", "'[]' AS response")
    got = {r.request_id: tuple(r)[1:] for r in it.request_answers(endpoints, responses, answers).collect()}
    failed = (502, "Could not retrieve routes from OpenTripPlanner", None)
    assert got == {
        1: (400, "Location not found: X", None), 2: (200, None, "[]"), 3: failed, 4: failed,
        5: (200, None, "[]"), 6: (200, None, "[]"), 7: failed, 8: failed,
    }


def test_ranking_from_published_tables_equals_a_full_rebuild(spark, sf0001):
    answers = {r.request_id: r for r in rq.request_answers(spark, sf0001).collect()}
    rebuilt = {r.request_id: r.response for r in rq.route_response(spark, sf0001).collect()}
    assert answers.keys() == {r.request_id for r in rq.read_table(spark, sf0001, "route_requests").collect()}
    answered = [r for r in answers.values() if r.status == 200]
    assert answered and all(json.loads(r.response) == json.loads(rebuilt[r.request_id]) for r in answered)
