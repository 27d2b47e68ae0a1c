"""The request job: score, explain, de-duplicate and rank every stored planner response.

Static scores come from the timetable models and realtime risks from the latest batch route
windows; both are one row per route. Query functions take ``(spark, data_dir)``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from transitscore.config import DEFAULT, ScoringConfig
from transitscore.operators import itineraries as it
from transitscore.operators.realtime import latest_route_window, realtime_route_risk
from transitscore.plans.archives import build_model_tables
from transitscore.plans.realtime import ROUTE_TABLE, RealtimeModels, rebuild_windows, use_utc, window_tables
from transitscore.plans.static import StaticModels
from transitscore.sources.tables import new_run_folder, read_table, stored


class ItineraryModels:
    """Candidates of stored responses and everything derived from them."""

    def __init__(
        self,
        responses: DataFrame,
        static: StaticModels | None = None,
        realtime: RealtimeModels | None = None,
        config: ScoringConfig = DEFAULT,
    ):
        self.responses = responses
        self.static = static
        self.realtime = realtime
        self.config = config

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT):
        use_utc(spark)
        return cls(
            read_table(spark, data_dir, "planner_responses"),
            StaticModels.from_folder(spark, data_dir, config),
            RealtimeModels.from_folder(spark, data_dir, config),
            config,
        )

    @classmethod
    def from_published(
        cls, responses: DataFrame, route_scores: DataFrame, route_windows: DataFrame, config: ScoringConfig = DEFAULT
    ):
        """Ranks from tables that other jobs keep up to date: the scores of the last timetable refresh and
        the route windows of the realtime job or the backfill. Nothing is built anew."""
        models = cls(responses, config=config)
        models.route_scores = route_scores.select("route_id", "reliability_score", "explanation")
        models.route_windows = route_windows
        return models

    def publish(self) -> None:
        """Stores the parsed candidates, the route scores and the route windows once; everything
        after that reads the stored tables."""
        self.static.keep_stop_events()
        self.candidates = stored(self.candidates, "candidates")
        self.route_scores = stored(self.route_scores, "route-scores")
        self.route_windows = stored(self.route_windows, "route-windows")

    @cached_property
    def route_scores(self) -> DataFrame:
        return self.static.route_explanations.select("route_id", "reliability_score", "explanation")

    @cached_property
    def route_windows(self) -> DataFrame:
        return self.realtime.route_windows

    @cached_property
    def route_risk(self) -> DataFrame:
        return realtime_route_risk(latest_route_window(self.route_windows), self.config)

    @cached_property
    def scanned(self) -> DataFrame:
        return it.itinerary_scan(self.responses)

    @cached_property
    def candidates(self) -> DataFrame:
        return it.candidate_cap(self.scanned, self.config)

    @cached_property
    def route_ids(self) -> DataFrame:
        return it.itinerary_route_ids(self.candidates)

    @cached_property
    def requested_routes(self) -> DataFrame:
        return it.requested_routes(self.route_ids)

    @cached_property
    def static_scores(self) -> DataFrame:
        return it.static_score_lookup(self.requested_routes, self.route_scores)

    @cached_property
    def leg_scores(self) -> DataFrame:
        return it.leg_scores(self.candidates, self.static_scores, self.route_risk, self.config)

    @cached_property
    def summaries(self) -> DataFrame:
        return it.itinerary_summaries(self.candidates, self.leg_scores)

    @cached_property
    def by_score(self) -> DataFrame:
        return it.itineraries_by_score(self.summaries)

    @cached_property
    def transit_legs(self) -> DataFrame:
        return it.transit_legs(self.candidates)

    @cached_property
    def identity(self) -> DataFrame:
        return it.itinerary_identity(self.transit_legs)

    @cached_property
    def fastest(self) -> DataFrame:
        return it.fastest_flag(self.candidates)

    @cached_property
    def deduped(self) -> DataFrame:
        return it.itinerary_dedup(self.by_score, self.identity)

    @cached_property
    def ranks(self) -> DataFrame:
        return it.itinerary_rank(self.deduped)

    @cached_property
    def ranking(self) -> DataFrame:
        return it.itinerary_ranking(self.summaries)


def _models(spark: SparkSession, data_dir: str) -> ItineraryModels:
    return ItineraryModels.from_folder(spark, data_dir)


def itinerary_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).scanned


def candidate_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).candidates


def itinerary_route_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).route_ids


def requested_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).requested_routes


def static_score_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).static_scores


def leg_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).leg_scores


def itinerary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).summaries.select(*it.KEY, "score")


def itinerary_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).summaries.select(*it.KEY, "explanation")


def itineraries_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).by_score


def transit_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).transit_legs


def itinerary_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).identity


def fastest_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).fastest


def itinerary_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).deduped


def itinerary_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).ranks


def ranked_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked rows of every request, computed without writing a table."""
    return _models(spark, data_dir).ranking


def write_ranking(models: ItineraryModels, path: str) -> None:
    """Writes the ranked table, one file set per request range, sorted for lookups."""
    (
        models.ranking.repartitionByRange("request_id")
        .sortWithinPartitions("request_id", "rank")
        .write.mode("overwrite")
        .parquet(path)
    )


def itinerary_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request job: builds the static and realtime inputs, ranks every stored response
    and writes the ranked table; returns the table as written."""
    models = _models(spark, data_dir)
    models.publish()
    path = f"{new_run_folder(spark, 'itinerary-ranking')}/ranked_itineraries"
    write_ranking(models, path)
    return spark.read.parquet(path)


def route_response(spark: SparkSession, data_dir: str) -> DataFrame:
    models = _models(spark, data_dir)
    models.publish()
    return it.route_response(models.responses, models.ranking)


def request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all requests from the stored tables as they stood when each response arrived, to see
    where live drift changed the recommendation."""
    models = _models(spark, data_dir)
    models.publish()
    windows = realtime_route_risk(models.route_windows, models.config, "window_end")
    known = it.known_route_risk(models.candidates, models.responses, windows)
    legs = it.leg_scores(models.candidates, models.static_scores, known, models.config)
    return it.request_replay(models.responses, models.candidates, legs)


def route_combined_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    static = StaticModels.from_folder(spark, data_dir)
    rt = RealtimeModels.from_folder(spark, data_dir)
    return it.route_combined_scores(static.route_explanations, rt.route_risk)


def request_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return it.request_endpoints(
        read_table(spark, data_dir, "route_requests"), read_table(spark, data_dir, "geocoder_hits")
    )


def request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes route scores and route windows, answers every trip request from these tables, and writes the
    answers."""
    use_utc(spark)
    root = new_run_folder(spark, "request-answers")
    build_model_tables(spark, StaticModels.from_folder(spark, data_dir), f"{root}/models")
    windows = window_tables(spark, root)
    rebuild_windows(RealtimeModels.from_folder(spark, data_dir), windows)

    scores = spark.read.parquet(f"{root}/models/route_explanations")
    responses = read_table(spark, data_dir, "planner_responses")
    models = ItineraryModels.from_published(responses, scores, windows[ROUTE_TABLE].read())
    answers = it.request_answers(request_endpoints(spark, data_dir), responses, it.route_response(responses, models.ranking))
    return stored(answers, "answers")
