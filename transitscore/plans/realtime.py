"""Realtime drift jobs in batch form: decode, drift, window tables, backfill and retention."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitscore.config import DEFAULT, ScoringConfig
from transitscore.operators import forecasts, realtime
from transitscore.operators.realtime import ROUTE_WINDOW_SCHEMA, STOP_WINDOW_SCHEMA
from transitscore.plans.static import StaticModels
from transitscore.sources import messages
from transitscore.sources.dated_tables import DatedTable
from transitscore.sources.tables import new_run_folder, read_table, stored

STOP_TABLE = "realtime_stop_reliability"
ROUTE_TABLE = "realtime_route_reliability"
WINDOW_SCHEMAS = {STOP_TABLE: STOP_WINDOW_SCHEMA, ROUTE_TABLE: ROUTE_WINDOW_SCHEMA}


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured records, dealt out evenly for decoding: a topic may have fewer partitions than the
    cluster has task slots."""
    records = read_table(spark, data_dir, "feed_messages")
    return records.repartition(spark.sparkContext.defaultParallelism, "partition", "offset")


class RealtimeModels:
    """Decoded predictions, drift signals and window statistics over captured records."""

    def __init__(self, records: DataFrame, config: ScoringConfig = DEFAULT, fail_fast=False):
        self.records = records
        self.config = config
        self.fail_fast = fail_fast

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT):
        use_utc(spark)
        return cls(_records(spark, data_dir), config)

    @cached_property
    def decoded(self) -> DataFrame:
        return messages.trip_update_decode(self.records, fail_fast=self.fail_fast)

    @cached_property
    def drift(self) -> DataFrame:
        """Drift signals. Predictions are stored first: they are read for each row and once more for the last
        one of each block, and decoding takes far longer than reading."""
        return realtime.prediction_drift(stored(self.decoded, "predictions"))

    @cached_property
    def stop_windows(self) -> DataFrame:
        return realtime.stop_reliability_windows(self.drift, self.config)

    @cached_property
    def route_windows(self) -> DataFrame:
        return realtime.route_reliability_windows(self.drift, self.config)

    @cached_property
    def latest_route_window(self) -> DataFrame:
        return realtime.latest_route_window(self.route_windows)

    @cached_property
    def route_risk(self) -> DataFrame:
        return realtime.realtime_route_risk(self.latest_route_window, self.config)


def use_utc(spark: SparkSession) -> None:
    """Event times, window bounds and window dates are UTC; the session zone is pinned so a
    timestamp shows and partitions the same on every cluster."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _models(spark: SparkSession, data_dir: str) -> RealtimeModels:
    return RealtimeModels.from_folder(spark, data_dir)


def trip_update_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).decoded


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).drift


def route_drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return realtime.route_drift_summary(_models(spark, data_dir).drift)


def stop_reliability_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).stop_windows


def route_reliability_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).route_windows


def latest_route_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).latest_route_window


def realtime_route_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).route_risk


def drift_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return realtime.drift_timeline(_models(spark, data_dir).stop_windows)


SERVICE_DAY = dt.datetime(2027, 1, 4, tzinfo=dt.timezone.utc)


def _delays(spark: SparkSession, data_dir: str, day: dt.datetime) -> DataFrame:
    stop_times = StaticModels.from_folder(spark, data_dir).stg_stop_times
    return realtime.trip_delays(_models(spark, data_dir).decoded, stop_times, day)


def schedule_delay(spark: SparkSession, data_dir: str, day: dt.datetime = SERVICE_DAY) -> DataFrame:
    """How late trips really arrive, per route and stop, on one service day."""
    return realtime.schedule_delay(_delays(spark, data_dir, day))


def transfer_risk_backtest(spark: SparkSession, data_dir: str, day: dt.datetime = SERVICE_DAY) -> DataFrame:
    """Checks the scheduled transfer risk against the arrivals of one service day."""
    delays = stored(_delays(spark, data_dir, day), "trip-delays")
    return realtime.transfer_risk_backtest(StaticModels.from_folder(spark, data_dir).scored_transfers, delays)


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far predicted arrivals miss the real ones, per route and time ahead."""
    return forecasts.prediction_accuracy(_models(spark, data_dir).decoded)


def score_backtest(spark: SparkSession, data_dir: str, day: dt.datetime = SERVICE_DAY) -> DataFrame:
    """Checks the static score and its features against which routes ran late on one service day."""
    models = StaticModels.from_folder(spark, data_dir)
    models.keep_stop_events()
    return forecasts.score_backtest(models.route_reliability, schedule_delay(spark, data_dir, day))


def delay_model(spark: SparkSession, data_dir: str, day: dt.datetime = SERVICE_DAY) -> DataFrame:
    """Forecasts of one service day's delays, learnt from its hours before 10:00."""
    return forecasts.delay_forecasts(stored(_delays(spark, data_dir, day), "trip-delays"))


def realtime_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feed sends: how much decodes, and which times and delays it supplies."""
    return messages.realtime_feed_health(_records(spark, data_dir))


def corrupt_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records that do not decode."""
    return messages.corrupt_message_quarantine(_records(spark, data_dir))


def feed_record_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the records to publish to a record table, in the order of their offsets within each
    file, and returns it."""
    records = messages.feed_record_publish(read_table(spark, data_dir, "feed_messages"))
    return stored(records.sortWithinPartitions("source_partition", "source_offset"), "published-records")


# Window tables on storage ---------------------------------------------------------------


def window_tables(spark: SparkSession, root: str) -> dict[str, DatedTable]:
    """Both window tables under ``root``, by the date of ``window_start``."""
    date = F.to_date("window_start")
    return {
        name: DatedTable(spark, f"{root}/{name}", schema, date, ("route_id", "window_start"))
        for name, schema in WINDOW_SCHEMAS.items()
    }


def rebuild_windows(models: RealtimeModels, tables: dict[str, DatedTable], dates: Iterable[dt.date] | None = None) -> None:
    """Rebuilds both window tables from the message history, for some dates or all that it has.

    Dates that aren't rebuilt stay as they are.
    """
    drift = stored(models.drift, "drift")  # both tables come from it
    for name, windows in ((STOP_TABLE, realtime.stop_reliability_windows), (ROUTE_TABLE, realtime.route_reliability_windows)):
        rows = windows(drift, models.config)
        if dates is not None:
            dates = list(dates)
            rows = rows.where(F.to_date("window_start").isin(dates))
        tables[name].replace(rows, dates)


def realtime_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rebuild of both window tables (every window, late signals included); returns the
    route window table as written."""
    models = _models(spark, data_dir)
    tables = window_tables(spark, new_run_folder(spark, "realtime-backfill"))
    rebuild_windows(models, tables)
    return tables[ROUTE_TABLE].read()


def expire_windows(table: DatedTable, now: dt.datetime, config: ScoringConfig = DEFAULT) -> tuple[int, int]:
    """Drops the rows whose ``window_end`` lies before ``now - retention``; one that ends exactly then stays.
    Returns ``(deleted, remaining)`` rows.

    Dates that have expired as a whole go without being read. Only the date in which the limit falls, and the
    one before it, are read and written anew. Readers see the table before or after the change.
    """
    cutoff = now - dt.timedelta(hours=config.retention_hours)
    dates = table.dates()
    # The last window of a date may end at the midnight after it.
    expired = {d for d in dates if d < (cutoff - dt.timedelta(days=1)).date()}
    partly = {d for d in dates if d not in expired and d <= cutoff.date()}
    edge = table.read(partly)
    still = F.col("window_end") >= F.lit(cutoff)
    if expired or not edge.where(~still).isEmpty():
        table.replace(edge.where(still), expired | partly)
    before, after = (sum(s.rows for s in d.values()) for d in (dates, table.dates()))
    return before - after, after


# The instant the retention query is evaluated at by default: a fixed argument, never the
# clock, so reruns over the same history give the same report.
RETENTION_NOW = dt.datetime(2027, 1, 5, 9, 0, 0, tzinfo=dt.timezone.utc)


def realtime_retention(
    spark: SparkSession, data_dir: str, now: dt.datetime = RETENTION_NOW
) -> DataFrame:
    """Builds both window tables, removes the rows older than the retention period before ``now``
    from each and reports how many went and stayed."""
    models = _models(spark, data_dir)
    tables = window_tables(spark, new_run_folder(spark, "realtime-retention"))
    rebuild_windows(models, tables)
    rows = [(name, *expire_windows(table, now)) for name, table in tables.items()]
    for table in tables.values():
        table.remove_replaced()
    return spark.createDataFrame(rows, "table_name string, deleted_rows bigint, remaining_rows bigint")
