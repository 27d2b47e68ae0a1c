"""Scheduled transfer matching and risk.

The matching is a range self-join (same station, different route, a departure within the band
after the arrival). Joining on the station alone would compare every pair of events at a hub,
so both sides carry a time range of ``range_seconds``: a departure sits in one range and an arrival is
offered to every range that its band touches. An arrival is offered to each other route that departs in the
range, so events of one route never meet, however many of them a terminal has. The equi-join on
``(station_id, range, route)`` then meets every pair inside the band exactly once and the exact band
is a residual filter. A station's day is many such ranges, so even one that holds a third of all
events is dealt out to many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitscore.config import DEFAULT, ScoringConfig
from transitscore.functions.columns import non_empty

CANDIDATE_COLUMNS = (
    "from_route_id", "to_route_id", "from_stop_id", "to_stop_id", "station_id",
    "from_trip_id", "to_trip_id", "arrival_seconds", "departure_seconds", "buffer_seconds",
)


def with_station(rows: DataFrame, stg_stops: DataFrame) -> DataFrame:
    """``rows`` of stops with their ``station_id``: the stop's non-empty parent, otherwise the stop itself (one
    level; a stop missing from ``stops`` is its own station)."""
    parents = stg_stops.select("stop_id", "parent_station")
    station = F.when(non_empty("parent_station"), F.col("parent_station")).otherwise(F.col("stop_id"))
    return rows.join(parents, "stop_id", "left").withColumn("station_id", station).drop("parent_station")


def transfer_events(stop_events: DataFrame, stg_stops: DataFrame) -> DataFrame:
    """Stop events (stop times with their route) with their station."""
    return with_station(stop_events, stg_stops).select(
        "route_id", "trip_id", "stop_id", "station_id", "arrival_seconds", "departure_seconds"
    )


def _range(seconds: Column, width: int) -> Column:
    """The number of the time range that ``seconds`` lies in."""
    return F.floor(seconds / F.lit(width))


def _band_join(arrivals: DataFrame, departures: DataFrame, band: int, width: int) -> DataFrame:
    """Pairs of arrival and departure rows at one station with ``0 < wait <= band`` and
    different routes, via the equi-join on ranges and routes described in the module docstring."""
    arrival = F.col("arrival_seconds")
    touched = F.sequence(_range(arrival + 1, width), _range(arrival + band, width))
    arr = arrivals.select("*", F.explode(touched).alias("_bucket"))
    dep = departures.withColumn("_bucket", _range(F.col("departure_seconds"), width))
    key = ["station_id", "_bucket"]
    others = dep.select(*key, "to_route_id").distinct()
    offered = arr.join(others, key).where(F.col("from_route_id") != F.col("to_route_id"))
    wait = F.col("departure_seconds") - F.col("arrival_seconds")
    return offered.join(dep, [*key, "to_route_id"]).where((wait > 0) & (wait <= band)).drop("_bucket")


def transfer_candidates(events: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Every ordered pair of an arrival and a departure of another route at the same station
    within the band. Repeated event rows give repeated pairs."""
    arrivals = events.where(F.col("arrival_seconds").isNotNull()).select(
        F.col("route_id").alias("from_route_id"),
        F.col("stop_id").alias("from_stop_id"),
        "station_id",
        F.col("trip_id").alias("from_trip_id"),
        "arrival_seconds",
    )
    departures = events.where(F.col("departure_seconds").isNotNull()).select(
        F.col("route_id").alias("to_route_id"),
        F.col("stop_id").alias("to_stop_id"),
        "station_id",
        F.col("trip_id").alias("to_trip_id"),
        "departure_seconds",
    )
    pairs = _band_join(arrivals, departures, config.transfer_band_seconds, config.candidate_range_seconds)
    return pairs.select(
        *CANDIDATE_COLUMNS[:-1],
        (F.col("departure_seconds") - F.col("arrival_seconds")).alias("buffer_seconds"),
    )


def next_departures(events: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """For each arrival and target (route, platform), the earliest departure in the band;
    ties go to the least ``to_trip_id``, then ``from_route_id``, then ``station_id``.

    A forward as-of join without materializing every candidate pair. Departures are reduced
    to one row per ``(station, target, second)`` holding the least trip (only it can win a
    tie), and each becomes the interval of arrival times it serves: from the previous
    departure second of the same target (or ``band`` seconds earlier, whichever is later) up
    to, not including, its own second. Intervals of a target are disjoint, so an arrival
    meets at most one per target. That window runs over distinct seconds, so even the
    busiest target's partition is bounded by the length of a service day. An interval is
    offered to every time range that it touches, which carries the next departure over the
    borders of ranges, and a final minimum of the struct
    ``(departure, to_trip, from_route, station)`` resolves arrivals that repeat with another
    route or station (colliding ids).
    """
    band, width = config.transfer_band_seconds, config.departure_range_seconds
    arrivals = (
        events.where(F.col("arrival_seconds").isNotNull())
        .select(
            F.col("route_id").alias("from_route_id"),
            F.col("stop_id").alias("from_stop_id"),
            "station_id",
            F.col("trip_id").alias("from_trip_id"),
            "arrival_seconds",
        )
        .distinct()
        .withColumn("_bucket", _range(F.col("arrival_seconds"), width))
    )
    target = ["station_id", "to_route_id", "to_stop_id"]
    departures = (
        events.where(F.col("departure_seconds").isNotNull())
        .groupBy(
            "station_id",
            F.col("route_id").alias("to_route_id"),
            F.col("stop_id").alias("to_stop_id"),
            "departure_seconds",
        )
        .agg(F.min("trip_id").alias("to_trip_id"))
    )
    previous = F.lag("departure_seconds").over(Window.partitionBy(*target).orderBy("departure_seconds"))
    earliest = F.col("departure_seconds") - F.lit(band)
    intervals = (
        departures.withColumn("_lo", F.greatest(F.coalesce(previous, earliest), earliest))
        .withColumn(
            "_bucket",
            F.explode(F.sequence(_range(F.col("_lo"), width), _range(F.col("departure_seconds") - 1, width))),
        )
        .withColumnRenamed("station_id", "_dep_station")
    )
    cond = (
        (F.col("station_id") == F.col("_dep_station"))
        & (arrivals["_bucket"] == intervals["_bucket"])
        & (F.col("from_route_id") != F.col("to_route_id"))
        & (F.col("arrival_seconds") >= F.col("_lo"))
        & (F.col("arrival_seconds") < F.col("departure_seconds"))
    )
    pairs = arrivals.join(intervals, cond)
    group = ["from_trip_id", "from_stop_id", "arrival_seconds", "to_route_id", "to_stop_id"]
    best = pairs.groupBy(*group).agg(
        F.min(
            F.struct("departure_seconds", "to_trip_id", "from_route_id", "station_id")
        ).alias("_best")
    )
    return best.select(
        F.col("_best.from_route_id").alias("from_route_id"),
        "to_route_id",
        "from_stop_id",
        "to_stop_id",
        F.col("_best.station_id").alias("station_id"),
        "from_trip_id",
        F.col("_best.to_trip_id").alias("to_trip_id"),
        "arrival_seconds",
        F.col("_best.departure_seconds").alias("departure_seconds"),
        (F.col("_best.departure_seconds") - F.col("arrival_seconds")).alias("buffer_seconds"),
    )


def transfer_rules(
    next_departures_df: DataFrame, stg_transfers: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Applies the feed's rules on the exact platform pair: every matching rule gives a row,
    forbidden ones are dropped, and a NULL minimum time defaults (``0`` stays 0)."""
    rules = stg_transfers.select(
        "from_stop_id", "to_stop_id", "transfer_type", "min_transfer_time"
    )
    joined = next_departures_df.join(rules, ["from_stop_id", "to_stop_id"], "left")
    kept = joined.where(
        F.col("transfer_type").isNull()
        | (F.col("transfer_type") != F.lit(config.forbidden_transfer_type))
    )
    return kept.select(
        *CANDIDATE_COLUMNS,
        "transfer_type",
        F.coalesce(
            F.col("min_transfer_time"), F.lit(config.default_transfer_seconds)
        ).alias("required_seconds"),
    )


def _risk_tenths(slack: Column, config: ScoringConfig) -> Column:
    b0, b1, b2 = config.slack_bounds_seconds
    t0, t1, t2, t3 = config.risk_tenths
    return (
        F.when(slack < b0, F.lit(t0))
        .when(slack < b1, F.lit(t1))
        .when(slack < b2, F.lit(t2))
        .otherwise(F.lit(t3))
    )


def scored_transfers(transfer_rules_df: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Transfer rules with slack and risk, keeping the risk in integer tenths so averages of
    risks are exact rationals. Thresholds are tested on integer seconds."""
    slack = F.col("buffer_seconds") - F.col("required_seconds")
    return transfer_rules_df.select(
        "*",
        slack.alias("slack_seconds"),
        _risk_tenths(slack, config).alias("risk_tenths"),
    )


def transfer_risk(transfer_rules_df: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """One scored row per applicable transfer, in minutes."""
    s = scored_transfers(transfer_rules_df, config)
    minutes = F.lit(60.0)
    return s.select(
        F.col("from_route_id").alias("route_id"),
        "from_route_id",
        "to_route_id",
        "from_stop_id",
        "to_stop_id",
        "station_id",
        "from_trip_id",
        "to_trip_id",
        (F.col("buffer_seconds").cast("double") / minutes).alias("buffer_minutes"),
        (F.col("required_seconds").cast("double") / minutes).alias("required_minutes"),
        (F.col("slack_seconds").cast("double") / minutes).alias("slack_minutes"),
        (F.col("risk_tenths").cast("double") / F.lit(10.0)).alias("risk_score"),
    )


def route_transfer_risk(scored: DataFrame) -> DataFrame:
    """Mean risk and transfer count per arriving route. The mean is
    ``sum(tenths) / (10 * count)``, one exact division, so all-0.4 routes give exactly 0.4."""
    agg = scored.groupBy(F.col("from_route_id").alias("route_id")).agg(
        F.sum("risk_tenths").alias("_tenths"), F.count(F.lit(1)).alias("transfer_count")
    )
    return agg.select(
        "route_id",
        (
            F.col("_tenths").cast("double") / (F.col("transfer_count") * 10).cast("double")
        ).alias("avg_transfer_risk"),
        "transfer_count",
    )


def station_transfer_risk(scored: DataFrame) -> DataFrame:
    """Mean risk and number of transfers per station and hour of arrival, to find the hubs with
    tight connections. Hours follow the service day and may pass 23; the mean is exact until its
    one division."""
    return scored.groupBy(
        "station_id", F.floor(F.col("arrival_seconds") / 3600).cast("int").alias("arrival_hour")
    ).agg(F.sum("risk_tenths").alias("_tenths"), F.count(F.lit(1)).alias("transfer_count")).select(
        "station_id", "arrival_hour",
        (F.col("_tenths").cast("double") / (F.col("transfer_count") * 10).cast("double")).alias("avg_transfer_risk"),
        "transfer_count",
    )
