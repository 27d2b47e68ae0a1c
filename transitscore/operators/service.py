"""Scheduled-service features: trip starts, hourly frequency, stop connectivity and headways.

Each function takes staged DataFrames and returns a DataFrame; nothing is collected. Every
aggregate is combined map-side first, so a stop or route holding a large share of all rows
(a hub shuttle bay, say) is collapsed before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitscore.config import DEFAULT, ScoringConfig


def stop_events(stg_stop_times: DataFrame, stg_trips: DataFrame) -> DataFrame:
    """Stop times inner-joined to trips on ``trip_id``; every matching pair is one event, so a
    repeated trips row repeats the trip's events."""
    return stg_stop_times.join(stg_trips.select("trip_id", "route_id"), "trip_id")


def trip_starts(stg_stop_times: DataFrame, stg_trips: DataFrame) -> DataFrame:
    """Each trip's first stop event(s) with the trip's route and departure hour.

    The first sequence is an aggregate per trip joined back on ``(trip_id, stop_sequence)``
    rather than a window over the trip, so no single trip has to fit one task; tied and
    repeated first rows all survive.
    """
    first = (
        stg_stop_times.where(F.col("stop_sequence").isNotNull())
        .groupBy("trip_id")
        .agg(F.min("stop_sequence").alias("stop_sequence"))
    )
    starts = stg_stop_times.select("trip_id", "stop_sequence", "departure_hour").join(
        first, ["trip_id", "stop_sequence"]
    )
    return starts.join(stg_trips.select("trip_id", "route_id"), "trip_id").select(
        "route_id", "trip_id", "stop_sequence", "departure_hour"
    )


def route_frequency(trip_starts_df: DataFrame) -> DataFrame:
    """Trip starts per route and departure hour; a NULL hour is its own group."""
    return (
        trip_starts_df.groupBy("route_id", F.col("departure_hour").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("trips_per_hour"))
    )


def route_frequency_summary(route_frequency_df: DataFrame) -> DataFrame:
    """Mean, peak and minimum hourly starts over the hours that have service."""
    return route_frequency_df.groupBy("route_id").agg(
        F.avg("trips_per_hour").alias("avg_trips_per_hour"),
        F.max("trips_per_hour").alias("peak_trips_per_hour"),
        F.min("trips_per_hour").alias("min_trips_per_hour"),
    )


def route_stop_event_counts(events: DataFrame) -> DataFrame:
    """Events per ``(route_id, stop_id)``: the pre-aggregate both connectivity measures share."""
    return events.groupBy("route_id", "stop_id").agg(F.count(F.lit(1)).alias("events"))


def stop_connectivity(events: DataFrame) -> DataFrame:
    """Exact number of distinct routes serving each stop (platform level)."""
    return (
        route_stop_event_counts(events)
        .groupBy("stop_id")
        .agg(F.count("route_id").alias("number_of_routes"))
    )


def route_stop_connectivity(events: DataFrame) -> DataFrame:
    """Mean, over a route's stop events, of the number of routes serving the event's stop.

    Computed as ``sum(events * routes) / sum(events)`` over the ``(route, stop)`` pre-aggregate,
    which is the event-weighted mean with one exact integer division.
    """
    pairs = route_stop_event_counts(events)
    per_stop = pairs.groupBy("stop_id").agg(F.count("route_id").alias("number_of_routes"))
    weighted = pairs.join(per_stop, "stop_id").groupBy("route_id").agg(
        F.sum(F.col("events") * F.col("number_of_routes")).alias("_weighted"),
        F.sum("events").alias("_events"),
    )
    return weighted.select(
        "route_id",
        (F.col("_weighted").cast("double") / F.col("_events").cast("double")).alias(
            "avg_stop_connectivity"
        ),
    )


def headways(events: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Gaps between consecutive arrivals of one route at one stop, kept when within the
    configured bounds (inclusive).

    Equal arrivals pair with each other at a gap of 0, which is always dropped, so the kept
    gaps are exactly those between consecutive *distinct* arrival times. Deduplicating first
    bounds each window partition by the number of distinct seconds in a service day, however
    many events a busy stop has.
    """
    distinct_arrivals = (
        events.where(F.col("arrival_seconds").isNotNull())
        .select("route_id", "stop_id", "arrival_seconds")
        .distinct()
    )
    order = Window.partitionBy("route_id", "stop_id").orderBy("arrival_seconds")
    gap = F.col("next_arrival_seconds") - F.col("arrival_seconds")
    return (
        distinct_arrivals.withColumn("next_arrival_seconds", F.lead("arrival_seconds").over(order))
        .where(gap.between(config.headway_min_seconds, config.headway_max_seconds))
        .select(
            "route_id",
            "stop_id",
            "arrival_seconds",
            "next_arrival_seconds",
            (gap.cast("double") / F.lit(60.0)).alias("headway_minutes"),
        )
    )


def route_headway_stability(headways_df: DataFrame) -> DataFrame:
    """Mean headway, its sample deviation (NULL for one gap) and their ratio, per route."""
    stats = headways_df.groupBy("route_id").agg(
        F.avg("headway_minutes").alias("avg_headway_minutes"),
        F.stddev_samp("headway_minutes").alias("headway_stddev_minutes"),
    )
    return stats.select(
        "route_id",
        "avg_headway_minutes",
        "headway_stddev_minutes",
        F.try_divide("headway_stddev_minutes", "avg_headway_minutes").alias(
            "headway_variability_ratio"
        ),
    )
