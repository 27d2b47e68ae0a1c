"""The static models as one dependency graph, plus the query entry points over a data folder.

:class:`StaticModels` wires staging → intermediate → mart DataFrames lazily; each property is
built once per instance, so a job that needs several models shares their sub-plans. Query
functions take ``(spark, data_dir)`` where ``data_dir`` holds the raw tables as Parquet.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from transitscore.config import DEFAULT, ScoringConfig
from transitscore.operators import changes, scores, service, staging, transfers
from transitscore.sources.tables import read_raw_timetable, stored


class StaticModels:
    """The fourteen static model tables (and their helpers) over four raw text tables."""

    def __init__(
        self,
        raw_stop_times: DataFrame,
        raw_trips: DataFrame,
        raw_stops: DataFrame,
        raw_transfers: DataFrame,
        config: ScoringConfig = DEFAULT,
    ):
        self.raw_stop_times = raw_stop_times
        self.raw_trips = raw_trips
        self.raw_stops = raw_stops
        self.raw_transfers = raw_transfers
        self.config = config

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT):
        return cls(
            read_raw_timetable(spark, data_dir, "stop_times"),
            read_raw_timetable(spark, data_dir, "trips"),
            read_raw_timetable(spark, data_dir, "stops"),
            read_raw_timetable(spark, data_dir, "transfers"),
            config,
        )

    # Staging
    @cached_property
    def stg_stop_times(self) -> DataFrame:
        return staging.stg_stop_times(self.raw_stop_times)

    @cached_property
    def stg_trips(self) -> DataFrame:
        return staging.stg_trips(self.raw_trips)

    @cached_property
    def stg_stops(self) -> DataFrame:
        return staging.stg_stops(self.raw_stops)

    @cached_property
    def stg_transfers(self) -> DataFrame:
        return staging.stg_transfers(self.raw_transfers)

    # Service
    @cached_property
    def stop_events(self) -> DataFrame:
        return service.stop_events(self.stg_stop_times, self.stg_trips)

    def keep_stop_events(self) -> None:
        """Stores the join of stop times and trips, so that connectivity, headways and transfers, which all
        start from it, don't each join them again."""
        self.stop_events = stored(self.stop_events.select("route_id", *changes.EVENT_COLUMNS), "stop-events")

    def around(self, routes: DataFrame) -> StaticModels:
        """The models over only what the features of some ``routes`` depend on: all events at the stations that
        they serve. Rows of other routes are incomplete there."""
        stations = changes.matching(self.service_prints, routes, "route_id").select("station_id").distinct()
        events = changes.matching(self.transfer_events, stations, "station_id")
        stops = stored(events.select("stop_id").distinct(), "stops-around")
        part = StaticModels(self.raw_stop_times, self.raw_trips, self.raw_stops, self.raw_transfers, self.config)
        part.stg_stop_times = changes.matching(self.stg_stop_times, stops, "stop_id")
        part.stg_trips, part.stg_stops, part.stg_transfers = self.stg_trips, self.stg_stops, self.stg_transfers
        part.stop_events = changes.matching(self.stop_events, stops, "stop_id")
        part.transfer_events = events
        return part

    @cached_property
    def service_prints(self) -> DataFrame:
        return changes.service_prints(self.stop_events, self.stg_stops, self.config)

    @cached_property
    def trip_starts(self) -> DataFrame:
        return service.trip_starts(self.stg_stop_times, self.stg_trips)

    @cached_property
    def route_frequency(self) -> DataFrame:
        return service.route_frequency(self.trip_starts)

    @cached_property
    def route_frequency_summary(self) -> DataFrame:
        return service.route_frequency_summary(self.route_frequency)

    @cached_property
    def stop_connectivity(self) -> DataFrame:
        return service.stop_connectivity(self.stop_events)

    @cached_property
    def route_stop_connectivity(self) -> DataFrame:
        return service.route_stop_connectivity(self.stop_events)

    @cached_property
    def headways(self) -> DataFrame:
        return service.headways(self.stop_events, self.config)

    @cached_property
    def route_headway_stability(self) -> DataFrame:
        return service.route_headway_stability(self.headways)

    # Transfers
    @cached_property
    def transfer_events(self) -> DataFrame:
        return transfers.transfer_events(self.stop_events, self.stg_stops)

    @cached_property
    def transfer_candidates(self) -> DataFrame:
        return transfers.transfer_candidates(self.transfer_events, self.config)

    @cached_property
    def next_departures(self) -> DataFrame:
        return transfers.next_departures(self.transfer_events, self.config)

    @cached_property
    def transfer_rules(self) -> DataFrame:
        return transfers.transfer_rules(self.next_departures, self.stg_transfers, self.config)

    @cached_property
    def scored_transfers(self) -> DataFrame:
        return transfers.scored_transfers(self.transfer_rules, self.config)

    @cached_property
    def transfer_risk(self) -> DataFrame:
        return transfers.transfer_risk(self.transfer_rules, self.config)

    @cached_property
    def route_transfer_risk(self) -> DataFrame:
        return transfers.route_transfer_risk(self.scored_transfers)

    @cached_property
    def station_transfer_risk(self) -> DataFrame:
        return transfers.station_transfer_risk(self.scored_transfers)

    # Marts
    @cached_property
    def route_features(self) -> DataFrame:
        return scores.route_features(
            self.route_stop_connectivity,
            self.route_frequency_summary,
            self.route_transfer_risk,
            self.route_headway_stability,
        )

    @cached_property
    def route_reliability(self) -> DataFrame:
        return scores.route_reliability(self.route_features, self.config)

    @cached_property
    def route_explanations(self) -> DataFrame:
        return scores.route_explanations(self.route_reliability, self.config)

    @cached_property
    def published_routes(self) -> DataFrame:
        return scores.published_routes(self.route_reliability, self.config)

    @cached_property
    def stop_times_quarantine(self) -> DataFrame:
        return staging.stop_times_quarantine(self.raw_stop_times, self.raw_trips)


def _models(spark: SparkSession, data_dir: str) -> StaticModels:
    return StaticModels.from_folder(spark, data_dir)


def staged_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed stop times: service-day times in seconds and hours."""
    return _models(spark, data_dir).stg_stop_times


def staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).stg_trips


def staged_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).stg_stops


def staged_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).stg_transfers


def trip_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).trip_starts


def route_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).route_frequency


def route_frequency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).route_frequency_summary


def stop_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).stop_connectivity


def route_stop_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).route_stop_connectivity


def headways(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).headways


def route_headway_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).route_headway_stability


def transfer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).transfer_events


def transfer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).transfer_candidates


def next_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).next_departures


def transfer_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).transfer_rules


def transfer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).transfer_risk


def route_transfer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).route_transfer_risk


def station_transfer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).station_transfer_risk


def route_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).route_features


def route_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).route_reliability


def route_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).route_explanations


def published_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features, score and explanation per route; only the stop events are stored on the way."""
    models = _models(spark, data_dir)
    models.keep_stop_events()
    return models.published_routes


def stop_times_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the stop times that cannot be staged or joined to a table of their own and returns it."""
    return stored(_models(spark, data_dir).stop_times_quarantine, "stop-times-quarantine")


def timetable_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests the timetable for what the models assume of it."""
    models = _models(spark, data_dir)
    return staging.timetable_audit(models.stg_stop_times, models.raw_trips, models.raw_stops, models.raw_transfers)


def trips_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.trips_per_route(read_raw_timetable(spark, data_dir, "trips"))
