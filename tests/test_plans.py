"""Physical-plan checks: the transfer joins are equi-joins, scans are pruned, and Python runs
only where a job needs it."""

from __future__ import annotations

from transitscore.plans import requests as rq
from transitscore.plans import static


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_transfer_joins_have_no_cartesian_product(spark, sf0001):
    for df in (static.transfer_candidates(spark, sf0001), static.next_departures(spark, sf0001)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan
        assert "station_id" in plan


def test_static_models_stay_in_the_jvm(spark, sf0001):
    plan = _plan(static.published_routes(spark, sf0001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas"):
        assert python_node not in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    df = static.route_frequency(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "track" not in text and "note_id" not in text and "trip_headsign" not in text


def test_ranking_uses_python_only_for_decoding_and_rounding(spark, sf0001):
    plan = _plan(rq.ranked_itineraries(spark, sf0001))
    assert "BatchEvalPython" not in plan
