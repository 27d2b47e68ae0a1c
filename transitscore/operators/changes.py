"""Which routes a new timetable changes, so that a refresh computes only those anew.

A route's features follow from its own stop events, from the events of other routes at the stations that it
serves, and from the transfer rules of their platforms. So each route's events at each station get a fingerprint.
A station has changed if one of its fingerprints or rules has, and a route if one of its stations has.
Fingerprints number routes times stations served, which is far less than the events.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitscore.config import DEFAULT, ScoringConfig
from transitscore.operators.transfers import with_station

EVENT_COLUMNS = ("trip_id", "stop_id", "stop_sequence", "departure_hour", "arrival_seconds", "departure_seconds")
RULE_COLUMNS = ("from_stop_id", "to_stop_id", "transfer_type", "min_transfer_time")


def _sum_of_hashes(seed: str, columns: tuple[str, ...]) -> Column:
    """The same for any order of rows, but not for other numbers of equal rows. Hashing skips NULLs, so
    which cells are NULL is hashed too."""
    cells = [F.col(c) for c in columns]
    return F.sum(F.xxhash64(F.lit(seed), *cells, *[c.isNull() for c in cells]).cast("decimal(20,0)"))


def service_prints(stop_events: DataFrame, stg_stops: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """One row per route and station that it serves, with a fingerprint of 128 bits over the events there.
    Another configuration changes all of them."""
    return with_station(stop_events, stg_stops).groupBy("route_id", "station_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        _sum_of_hashes(f"first {config}", EVENT_COLUMNS).alias("first_print"),
        _sum_of_hashes(f"second {config}", EVENT_COLUMNS).alias("second_print"),
    )


def _in_one_only(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that only one of two tables has; neither repeats a row."""
    return old.unionByName(new).groupBy(*new.columns).count().where("count = 1").drop("count")


def matching(rows: DataFrame, keys: DataFrame, *columns: str, how: str = "left_semi") -> DataFrame:
    """The ``rows`` whose ``columns`` are among ``keys`` (or are not, by ``left_anti``); NULL equals NULL."""
    keys = keys.select(*[F.col(c).alias(f"_{c}") for c in columns])
    return rows.join(keys, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]), how)


def route_changes(
    old_prints: DataFrame, new_prints: DataFrame, old_rules: DataFrame, new_rules: DataFrame, stg_stops: DataFrame
) -> DataFrame:
    """Every route of the new timetable, and whether its features may have ``changed``."""
    service = _in_one_only(old_prints, new_prints).select("route_id", "station_id")
    old, new = (rules.groupBy(*RULE_COLUMNS).agg(F.count(F.lit(1)).alias("times")) for rules in (old_rules, new_rules))
    ruled = with_station(_in_one_only(old, new).select(F.col("from_stop_id").alias("stop_id")), stg_stops)
    stations = service.select("station_id").union(ruled.select("station_id")).distinct()
    # A route that has left a station no longer serves it, so it counts by its own rows too.
    changed = matching(new_prints, stations, "station_id").select("route_id").union(service.select("route_id")).distinct()
    routes = new_prints.select("route_id").distinct()
    return matching(routes, changed, "route_id").withColumn("changed", F.lit(True)).union(
        matching(routes, changed, "route_id", how="left_anti").withColumn("changed", F.lit(False))
    )


def carried_over(old: DataFrame, new: DataFrame, routes: DataFrame) -> DataFrame:
    """A table by route: rows of changed routes from ``new``, all others from ``old``. Routes that the new
    timetable lacks are gone."""
    kept = matching(old, routes.where("NOT changed"), "route_id")
    return kept.unionByName(matching(new, routes.where("changed"), "route_id"))
