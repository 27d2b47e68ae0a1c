"""Builds that carry unchanged routes over, against full builds, on a random timetable made up here."""

from __future__ import annotations

import random

import pytest

from transitscore.plans import archives
from transitscore.plans.static import StaticModels
from transitscore.sources.tables import new_run_folder

SCHEMAS = (
    "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence string",
    "route_id string, service_id string, trip_id string",
    "stop_id string, parent_station string",
    "from_stop_id string, to_stop_id string, transfer_type string, min_transfer_time string",
)


def timetable() -> list[list[tuple]]:
    """Six towns with four routes each, which meet at the platforms of two stations. Trips of two routes share
    an id, one platform has two parents, and some rows repeat."""
    rng = random.Random(11)
    stop_times, trips, stops, rules = [], [], [], []
    for town in "ABCDEF":
        platforms = [f"{town}{i}" for i in range(5)]
        stops += [(p, f"{town}-{'east' if i < 3 else 'west'}") for i, p in enumerate(platforms[:4])]
        stops.append((platforms[0], f"{town}-west"))
        rules += [(platforms[0], platforms[1], "2", "240"), (platforms[1], platforms[2], "3", None)]
        for route in range(4):
            for number in range(6):
                trip = f"{town}/{route}/{number}"
                trips.append((f"{town}{route}", "WK", trip))
                for order, stop in enumerate(rng.sample(platforms, 3)):
                    minute = 400 + 10 * number + 7 * order + rng.randrange(6)
                    time = f"{minute // 60:02}:{minute % 60:02}:00" if rng.random() > 0.05 else None
                    stop_times.append((trip, time, time, stop, str(order)))
        trips += [(f"{town}1", "WK", f"{town}/0/0"), trips[-1]]
    return [stop_times + stop_times[:3], trips, stops, rules]


def later(tables: list[list[tuple]]) -> list[list[tuple]]:
    """Another time in town A, a route less in B and one more in C, another station in D, a rule less in E."""
    stop_times, trips, stops, rules = tables
    return [
        [(r[0], "07:31:00", "07:31:00", *r[3:]) if r[0] == "A/0/2" else r for r in stop_times],
        [t for t in trips if t[0] != "B2"] + [("C9", "WK", "C/3/3")],
        [("D1", None) if s[0] == "D1" else s for s in stops],
        [r for r in rules if r[0] != "E1"],
    ]


def built(spark, tables, previous=None) -> str:
    root = new_run_folder(spark, "changes-test")
    models = StaticModels(*(spark.createDataFrame(rows, schema) for rows, schema in zip(tables, SCHEMAS)))
    archives.build_model_tables(spark, models, root, previous=previous)
    return root


def rows(spark, root, name) -> list:
    table = spark.read.parquet(f"{root}/{name}")
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in table.collect()), key=repr)


@pytest.fixture(scope="module")
def before(spark):
    return built(spark, timetable())


def changed_towns(spark, root) -> set[str]:
    return {route[0] for route, changed in rows(spark, archives.changes_folder(root), "route_changes") if changed}


def test_carrying_routes_over_equals_a_full_build(spark, before):
    tables = later(timetable())
    full, partial = built(spark, tables), built(spark, tables, before)
    for name in archives.MODEL_TABLES:
        assert rows(spark, partial, name) == rows(spark, full, name), name
    assert changed_towns(spark, full) == set("ABCDEF") and changed_towns(spark, partial) == set("ABCDE")


def test_an_unchanged_timetable_computes_no_route(spark, before):
    again = built(spark, timetable(), before)
    assert changed_towns(spark, again) == set()
    for name in archives.MODEL_TABLES:
        assert rows(spark, again, name) == rows(spark, before, name), name
