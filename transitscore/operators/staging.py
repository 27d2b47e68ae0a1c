"""Staging: type the raw timetable text. One output row per raw row; nothing is dropped."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitscore.functions.columns import as_float, as_int, time_hour, time_seconds
from transitscore.sources.tables import RAW_COLUMNS, with_text_columns


def stg_stop_times(raw: DataFrame) -> DataFrame:
    """Stop events with service-day times parsed to seconds and hours and the small integer
    columns cast. Hours past 23 stay as they are."""
    raw = with_text_columns(raw, RAW_COLUMNS["stop_times"])
    return raw.select(
        "trip_id",
        "arrival_time",
        "departure_time",
        time_seconds("arrival_time").alias("arrival_seconds"),
        time_seconds("departure_time").alias("departure_seconds"),
        time_hour("arrival_time").alias("arrival_hour"),
        time_hour("departure_time").alias("departure_hour"),
        "stop_id",
        as_int("stop_sequence").alias("stop_sequence"),
        as_int("pickup_type").alias("pickup_type"),
        as_int("drop_off_type").alias("drop_off_type"),
        as_int("timepoint").alias("timepoint"),
        "track",
        "note_id",
    )


def stg_trips(raw: DataFrame) -> DataFrame:
    """Trips with direction and wheelchair flags as integers; text copied unchanged."""
    raw = with_text_columns(raw, RAW_COLUMNS["trips"])
    return raw.select(
        "route_id",
        "service_id",
        "trip_id",
        "trip_headsign",
        as_int("direction_id").alias("direction_id"),
        "block_id",
        "shape_id",
        "trip_short_name",
        as_int("wheelchair_accessible").alias("wheelchair_accessible"),
        "peak_offpeak",
    )


def stg_stops(raw: DataFrame) -> DataFrame:
    """Stops with coordinates as doubles and location type and wheelchair boarding as integers.
    An empty or blank ``parent_station`` stays as it is."""
    raw = with_text_columns(raw, RAW_COLUMNS["stops"])
    return raw.select(
        "stop_id",
        "stop_name",
        "stop_desc",
        as_float("stop_lat").alias("stop_lat"),
        as_float("stop_lon").alias("stop_lon"),
        "zone_id",
        "stop_url",
        as_int("location_type").alias("location_type"),
        "parent_station",
        "stop_code",
        as_int("wheelchair_boarding").alias("wheelchair_boarding"),
    )


def stg_transfers(raw: DataFrame) -> DataFrame:
    """Transfer rules with type and minimum time as integers; ``0`` stays 0."""
    raw = with_text_columns(raw, RAW_COLUMNS["transfers"])
    return raw.select(
        "from_stop_id",
        "to_stop_id",
        as_int("transfer_type").alias("transfer_type"),
        as_int("min_transfer_time").alias("min_transfer_time"),
        "from_route_id",
        "to_route_id",
        "from_trip_id",
        "to_trip_id",
    )


def stop_times_quarantine(raw_stop_times: DataFrame, raw_trips: DataFrame) -> DataFrame:
    """Raw stop-time rows that cannot be staged or joined, with the first failing check.

    ``bad_time``: a time text is present but does not parse to seconds. ``bad_sequence``: the
    sequence is not integer text. ``unknown_trip``: no trips row has the trip id. The trip
    check is a left join against the distinct trip ids, so a repeated trips row never repeats a
    stop-time row.
    """
    raw = with_text_columns(raw_stop_times, RAW_COLUMNS["stop_times"])
    known = raw_trips.select("trip_id").distinct().withColumn("_known_trip", F.lit(True))
    arr_sec = time_seconds("arrival_time")
    dep_sec = time_seconds("departure_time")
    reason = (
        F.when(
            (F.col("arrival_time").isNotNull() & arr_sec.isNull())
            | (F.col("departure_time").isNotNull() & dep_sec.isNull()),
            F.lit("bad_time"),
        )
        .when(as_int("stop_sequence").isNull(), F.lit("bad_sequence"))
        .when(F.col("_known_trip").isNull(), F.lit("unknown_trip"))
    )
    cols = list(RAW_COLUMNS["stop_times"])
    return (
        raw.select(*cols)
        .join(known, "trip_id", "left")
        .select(*cols, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


class QuarantineError(ValueError):
    """Raised by a strict load when raw stop times fail validation."""


def require_clean_stop_times(raw_stop_times: DataFrame, raw_trips: DataFrame) -> None:
    """Strict mode: fail the load when any stop-time row would be quarantined."""
    bad = stop_times_quarantine(raw_stop_times, raw_trips).groupBy("reason").count().collect()
    if bad:
        detail = ", ".join(f"{r['reason']}={r['count']}" for r in bad)
        raise QuarantineError(f"stop_times failed validation: {detail}")


def timetable_audit(stop_times: DataFrame, trips: DataFrame, stops: DataFrame, transfers: DataFrame) -> DataFrame:
    """Rows that break what the models assume of keys, references and times, one count per check.

    ``stop_times`` are staged. Rows are counted per id first, so a hub or a busy trip is one row
    when ids are compared. Empty and NULL stations are no reference, and NULL times never fail.
    """
    trip_ids, stop_ids = trips.select("trip_id").distinct(), stops.select("stop_id").distinct()
    station = stops.where("parent_station != ''").groupBy(F.col("parent_station").alias("stop_id"))
    pair = transfers.groupBy("from_stop_id", "to_stop_id").count()
    for side in ("from", "to"):
        known = stop_ids.select(F.col("stop_id").alias(f"{side}_stop_id"), F.lit(True).alias(f"{side}_known"))
        pair = pair.join(known, f"{side}_stop_id", "left")
    earlier = Window.partitionBy("trip_id").orderBy("stop_sequence").rangeBetween(Window.unboundedPreceding, -1)
    left = stop_times.where("stop_sequence IS NOT NULL").withColumn("_left", F.max("departure_seconds").over(earlier))
    failing = {
        "repeated_trip": trips.groupBy("trip_id").count().where("count > 1"),
        "repeated_stop": stops.groupBy("stop_id").count().where("count > 1"),
        "unused_trip": trips.groupBy("trip_id").count().join(stop_times.select("trip_id").distinct(), "trip_id", "left_anti"),
        "unknown_trip": stop_times.groupBy("trip_id").count().join(trip_ids, "trip_id", "left_anti"),
        "unknown_stop": stop_times.groupBy("stop_id").count().join(stop_ids, "stop_id", "left_anti"),
        "unknown_station": station.count().join(stop_ids, "stop_id", "left_anti"),
        "unknown_transfer_stop": pair.where("from_known IS NULL OR to_known IS NULL"),
        "time_runs_back": left.where("arrival_seconds < _left").select(F.lit(1).alias("count")),
    }
    counts = [
        rows.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("failed_rows")).select(F.lit(name).alias("check_name"), "failed_rows")
        for name, rows in failing.items()
    ]
    return reduce(DataFrame.unionAll, counts)
