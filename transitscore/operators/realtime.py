"""Prediction drift and its event-time window statistics (batch forms).

Drift is the change between successive arrival predictions for one trip at one stop, in
arrival order of the records (not event time). Window statistics are tumbling, epoch-aligned
event-time windows over the header time; the batch form keeps every signal, late ones too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitscore.config import DEFAULT, REALTIME_LABEL, ScoringConfig

ORDER = ("partition", "offset", "entity_idx", "update_idx")
DRIFT_COLUMNS = (
    "partition", "offset", "entity_idx", "update_idx", "trip_id", "route_id", "stop_id",
    "feed_timestamp", "arrival_time", "previous_arrival_time", "prediction_drift_seconds",
)
WINDOW_STATS = (
    "avg_abs_prediction_drift_seconds", "stddev_prediction_drift_seconds", "update_count",
    "trip_count",
)

_STATISTICS = (
    "window_start timestamp, window_end timestamp, avg_abs_prediction_drift_seconds double, "
    "stddev_prediction_drift_seconds double, update_count bigint, trip_count bigint"
)
STOP_WINDOW_SCHEMA = f"route_id string, stop_id string, {_STATISTICS}"
ROUTE_WINDOW_SCHEMA = f"route_id string, {_STATISTICS}, stop_count bigint"


def prediction_drift(decoded: DataFrame, block_offsets: int = 1 << 16) -> DataFrame:
    """Each prediction after a key's first, with the previous prediction and the drift.

    The key is ``(trip_id, stop_id)``; order is ``(partition, offset, entity_idx,
    update_idx)``. A key polled very often must not become one task, so its rows are cut into
    blocks of ``block_offsets`` consecutive offsets: the previous prediction comes from a
    window inside the block, and a block's first row takes the last prediction of the key's
    nearest earlier block, found from one summary row per key and block. Both windows are
    bounded (rows of one key within one block; blocks of one key).
    """
    key = ["trip_id", "stop_id"]
    block = ["partition", "_block"]
    rows = decoded.withColumn("_block", F.floor(F.col("offset") / F.lit(block_offsets)))
    in_block = Window.partitionBy(*key, *block).orderBy("offset", "entity_idx", "update_idx")
    rows = rows.withColumn("_prev_in_block", F.lag("arrival_time").over(in_block)).withColumn(
        "_first_in_block", F.row_number().over(in_block) == 1
    )
    last = rows.groupBy(*key, *block).agg(
        F.max_by("arrival_time", F.struct("offset", "entity_idx", "update_idx")).alias("_last")
    )
    blocks = Window.partitionBy(*key).orderBy(*block)
    carried = last.select(
        *key, *block, F.lag("_last").over(blocks).alias("_prev_block_last")
    )
    joined = rows.join(carried, [*key, *block])
    previous = F.when(F.col("_first_in_block"), F.col("_prev_block_last")).otherwise(
        F.col("_prev_in_block")
    )
    return (
        joined.withColumn("previous_arrival_time", previous)
        .where(F.col("previous_arrival_time").isNotNull())
        .withColumn(
            "prediction_drift_seconds", F.col("arrival_time") - F.col("previous_arrival_time")
        )
        .select(*DRIFT_COLUMNS)
    )


def _abs_drift_stats(*extra: F.Column) -> list[F.Column]:
    x = F.abs(F.col("prediction_drift_seconds")).cast("double")
    return [
        F.avg(x).alias("avg_abs_prediction_drift_seconds"),
        F.coalesce(F.stddev_pop(x), F.lit(0.0)).alias("stddev_prediction_drift_seconds"),
        F.count(F.lit(1)).alias("update_count"),
        F.count_distinct("trip_id").alias("trip_count"),
        *extra,
    ]


def event_time(config: ScoringConfig = DEFAULT) -> F.Column:
    return F.timestamp_seconds(F.col("feed_timestamp"))


def route_drift_summary(drift: DataFrame) -> DataFrame:
    """Drift statistics per route and stop over the whole history."""
    return drift.groupBy("route_id", "stop_id").agg(*_abs_drift_stats())


def _windowed(drift: DataFrame, config: ScoringConfig) -> DataFrame:
    return drift.withColumn(
        "_window", F.window(event_time(config), f"{config.window_seconds} seconds")
    )


def stop_reliability_windows(drift: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Drift statistics per route, stop and tumbling event-time window; every signal kept."""
    return (
        _windowed(drift, config)
        .groupBy("route_id", "stop_id", "_window")
        .agg(*_abs_drift_stats())
        .select(
            "route_id", "stop_id",
            F.col("_window.start").alias("window_start"),
            F.col("_window.end").alias("window_end"),
            *WINDOW_STATS,
        )
    )


def route_reliability_windows(drift: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Drift statistics per route and window, with exact distinct trip and stop counts over
    the signals (not sums of stop-level rows)."""
    return (
        _windowed(drift, config)
        .groupBy("route_id", "_window")
        .agg(*_abs_drift_stats(F.count_distinct("stop_id").alias("stop_count")))
        .select(
            "route_id",
            F.col("_window.start").alias("window_start"),
            F.col("_window.end").alias("window_end"),
            *WINDOW_STATS,
            "stop_count",
        )
    )


def latest_route_window(route_windows: DataFrame) -> DataFrame:
    """Each route's row with the greatest ``window_end``, however old; an aggregate of the
    struct led by ``window_end`` rather than a ranking window, so a route with a long history
    is combined map-side."""
    cols = [c for c in route_windows.columns if c != "route_id"]
    ordered = ["window_end", *[c for c in cols if c != "window_end"]]
    latest = route_windows.groupBy("route_id").agg(F.max(F.struct(*ordered)).alias("_w"))
    return latest.select("route_id", *[F.col(f"_w.{c}").alias(c) for c in cols])


def realtime_route_risk(windows: DataFrame, config: ScoringConfig = DEFAULT, *keep: str) -> DataFrame:
    """A 0–1 risk from each window's drift mean and deviation, and the instability label when
    the risk is high and the window has updates and stops. ``keep`` names further columns."""
    scale = F.lit(config.drift_scale_seconds)
    risk = F.lit(config.drift_mean_weight) * F.least(
        F.col("avg_abs_prediction_drift_seconds") / scale, F.lit(1.0)
    ) + F.lit(config.drift_stddev_weight) * F.least(
        F.col("stddev_prediction_drift_seconds") / scale, F.lit(1.0)
    )
    labelled = (
        (F.col("realtime_risk") > F.lit(config.realtime_label_above))
        & (F.col("update_count") > 0)
        & (F.col("stop_count") > 0)
    )
    return windows.withColumn("realtime_risk", risk).select(
        "route_id",
        *keep,
        "realtime_risk",
        F.when(labelled, F.lit(REALTIME_LABEL)).alias("realtime_explanation"),
    )


def window_stability(route_windows: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Each route window with its risk, and whether that earns the instability label."""
    risk = realtime_route_risk(route_windows, config, "window_start", "window_end")
    return risk.select(
        "route_id", "window_start", "window_end", F.col("realtime_explanation").isNotNull().alias("unstable"), "realtime_risk"
    )


def stability_changes(windows: DataFrame, known: DataFrame) -> DataFrame:
    """The windows at which a route turns unstable or settles again.

    ``windows`` are those of :func:`window_stability`; ``known`` has ``unstable`` for routes with earlier
    windows. A route without any counts as stable before its first window.
    """
    before = F.lag("unstable").over(Window.partitionBy("route_id").orderBy("window_start"))
    joined = windows.join(known.select("route_id", F.col("unstable").alias("_known")), "route_id", "left")
    changed = joined.withColumn("_before", F.coalesce(before, "_known", F.lit(False)))
    return changed.filter(F.col("unstable") != F.col("_before")).select(*windows.columns)


def latest_stability(windows: DataFrame, known: DataFrame) -> DataFrame:
    """``known`` brought up to date: whether each route's last window was unstable."""
    last = windows.groupBy("route_id").agg(F.max_by("unstable", "window_start").alias("_last"))
    return known.join(last, "route_id", "full").select("route_id", F.coalesce("_last", "unstable").alias("unstable"))


def drift_timeline(stop_windows: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Dashboard tile: unweighted mean of stop-level window means per window end, for the
    oldest window ends (the limit is the tile's size)."""
    return (
        stop_windows.groupBy("window_end")
        .agg(F.avg("avg_abs_prediction_drift_seconds").alias("drift"))
        .orderBy("window_end")
        .limit(config.drift_timeline_rows)
    )


def trip_delays(decoded: DataFrame, stg_stop_times: DataFrame, day: dt.datetime) -> DataFrame:
    """Seconds between the last predicted arrival of each trip at each stop and its timetable on
    the service day that starts at ``day``; negative when early. Predictions without a time count
    as none, and pairs without a scheduled arrival are left out."""
    key = ["trip_id", "stop_id"]
    final = decoded.where("arrival_time != 0").groupBy(*key).agg(
        F.max_by(F.struct("route_id", "arrival_time"), F.struct(*ORDER)).alias("_final")
    )
    planned = stg_stop_times.where("arrival_seconds IS NOT NULL").groupBy(*key).agg(F.min("arrival_seconds").alias("_planned"))
    return final.join(planned, key).select(
        *key, "_final.route_id",
        (F.col("_final.arrival_time") - F.lit(int(day.timestamp())) - F.col("_planned")).alias("delay_seconds"),
        F.col("_planned").alias("scheduled_seconds"),
    )


def schedule_delay(delays: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Mean and greatest delay per route and stop, and how many arrivals were late enough to bring
    a realtime risk to its maximum."""
    return delays.groupBy("route_id", "stop_id").agg(
        F.count(F.lit(1)).alias("arrival_count"),
        F.avg("delay_seconds").alias("avg_delay_seconds"),
        F.max("delay_seconds").alias("max_delay_seconds"),
        F.count_if(F.col("delay_seconds") >= config.drift_scale_seconds).alias("late_count"),
    )


def transfer_risk_backtest(scored_transfers: DataFrame, delays: DataFrame) -> DataFrame:
    """How often the transfers of each scheduled risk were missed, among those whose two trips were
    both seen. A trip is taken to leave a stop as late as it arrives there."""
    def side(name: str) -> DataFrame:
        return delays.select(
            F.col("trip_id").alias(f"{name}_trip_id"), F.col("stop_id").alias(f"{name}_stop_id"),
            F.col("delay_seconds").alias(f"{name}_delay"),
        )

    seen = scored_transfers.join(side("from"), ["from_trip_id", "from_stop_id"]).join(side("to"), ["to_trip_id", "to_stop_id"])
    missed = F.col("slack_seconds") + F.col("to_delay") - F.col("from_delay") < 0
    counts = seen.groupBy("risk_tenths").agg(F.count(F.lit(1)).alias("transfer_count"), F.count_if(missed).alias("missed_count"))
    return counts.select(
        (F.col("risk_tenths") / F.lit(10.0)).alias("risk_score"), "transfer_count", "missed_count",
        (F.col("missed_count") / F.col("transfer_count")).alias("missed_share"),
    )
