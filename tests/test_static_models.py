"""The static models agree with their plain-SQL statements on the sample and odd tables."""

from __future__ import annotations

import pytest

from comparison import assert_same_rows
from transitscore.operators import static_sql
from transitscore.plans import static

CASES = [
    (static.staged_stop_times, static_sql.STG_STOP_TIMES_SQL),
    (static.staged_trips, static_sql.STG_TRIPS_SQL),
    (static.staged_stops, static_sql.STG_STOPS_SQL),
    (static.staged_transfers, static_sql.STG_TRANSFERS_SQL),
    (static.trip_starts, static_sql.TRIP_STARTS_SQL),
    (static.route_frequency, static_sql.ROUTE_FREQUENCY_SQL),
    (static.route_frequency_summary, static_sql.ROUTE_FREQUENCY_SUMMARY_SQL),
    (static.stop_connectivity, static_sql.STOP_CONNECTIVITY_SQL),
    (static.route_stop_connectivity, static_sql.ROUTE_STOP_CONNECTIVITY_SQL),
    (static.headways, static_sql.HEADWAYS_SQL),
    (static.route_headway_stability, static_sql.ROUTE_HEADWAY_STABILITY_SQL),
    (static.transfer_events, static_sql.TRANSFER_EVENTS_SQL),
    (static.transfer_candidates, static_sql.TRANSFER_CANDIDATES_SQL),
    (static.next_departures, static_sql.NEXT_DEPARTURES_SQL),
    (static.transfer_rules, static_sql.TRANSFER_RULES_SQL),
    (static.transfer_risk, static_sql.TRANSFER_RISK_SQL),
    (static.route_transfer_risk, static_sql.ROUTE_TRANSFER_RISK_SQL),
    (static.station_transfer_risk, static_sql.STATION_TRANSFER_RISK_SQL),
    (static.route_features, static_sql.ROUTE_FEATURES_SQL),
    (static.route_reliability, static_sql.ROUTE_RELIABILITY_SQL),
    (static.route_explanations, static_sql.ROUTE_EXPLANATIONS_SQL),
    (static.published_routes, static_sql.PUBLISHED_ROUTES_SQL),
    (static.stop_times_quarantine, static_sql.STOP_TIMES_QUARANTINE_SQL),
    (static.timetable_audit, static_sql.TIMETABLE_AUDIT_SQL),
    (static.trips_per_route, static_sql.TRIPS_PER_ROUTE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), sql, odd)


@pytest.mark.parametrize(
    "query,sql",
    [c for c in CASES if c[0] in (static.published_routes, static.transfer_risk)],
    ids=["transfer_risk", "published_routes"],
)
def test_matches_sql_on_sample(spark, sf001, query, sql):
    assert assert_same_rows(query(spark, sf001), sql, sf001) > 0
