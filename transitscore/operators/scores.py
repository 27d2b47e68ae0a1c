"""Static route scores: feature assembly, the weighted score, explanations and the trips tile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitscore.config import DEFAULT, ScoringConfig
from transitscore.functions.columns import join_non_null

FEATURE_COLUMNS = (
    "avg_stop_connectivity", "avg_trips_per_hour", "min_trips_per_hour",
    "avg_transfer_risk", "headway_variability_ratio",
)


def route_features(
    route_stop_connectivity_df: DataFrame,
    route_frequency_summary_df: DataFrame,
    route_transfer_risk_df: DataFrame,
    route_headway_stability_df: DataFrame,
) -> DataFrame:
    """The five features per route: connectivity and frequency are required (inner join),
    transfer risk and headway ratio are optional (left joins, NULL when absent). All inputs
    are one row per route, so these joins are small."""
    return (
        route_stop_connectivity_df.select("route_id", "avg_stop_connectivity")
        .join(
            route_frequency_summary_df.select(
                "route_id", "avg_trips_per_hour", "min_trips_per_hour"
            ),
            "route_id",
        )
        .join(route_transfer_risk_df.select("route_id", "avg_transfer_risk"), "route_id", "left")
        .join(
            route_headway_stability_df.select("route_id", "headway_variability_ratio"),
            "route_id",
            "left",
        )
        .select("route_id", *FEATURE_COLUMNS)
    )


def reliability_score(config: ScoringConfig = DEFAULT) -> F.Column:
    """The weighted feature sum, unnormalized and unclamped (it may exceed the scale)."""
    risk = F.coalesce(F.col("avg_transfer_risk"), F.lit(config.missing_transfer_risk))
    ratio = F.coalesce(F.col("headway_variability_ratio"), F.lit(config.missing_headway_ratio))
    total = (
        F.lit(config.weight_connectivity) * F.col("avg_stop_connectivity")
        + F.lit(config.weight_avg_frequency) * F.col("avg_trips_per_hour")
        + F.lit(config.weight_min_frequency) * F.col("min_trips_per_hour").cast("double")
        + F.lit(config.weight_transfer) * (F.lit(1.0) - risk)
        + F.lit(config.weight_headway) / (F.lit(1.0) + ratio)
    )
    return F.lit(config.score_scale) * total


def route_reliability(route_features_df: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    return route_features_df.select(
        "route_id", *FEATURE_COLUMNS, reliability_score(config).alias("reliability_score")
    )


def explanation(config: ScoringConfig = DEFAULT) -> F.Column:
    """The labels whose test holds, joined with ``", "`` in fixed order; a NULL feature gives
    no label and no labels give the empty string."""
    labels = []
    for feature, op, bound, text in config.static_labels:
        test = F.col(feature) > F.lit(bound) if op == ">" else F.col(feature) < F.lit(bound)
        labels.append(F.when(test, F.lit(text)))
    return join_non_null(", ", *labels)


def route_explanations(route_reliability_df: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    return route_reliability_df.select(
        "route_id", "reliability_score", explanation(config).alias("explanation")
    )


def published_routes(route_reliability_df: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """The published mart: each route's features, score and explanation in one row."""
    return route_reliability_df.select(
        "route_id", *FEATURE_COLUMNS, "reliability_score", explanation(config).alias("explanation")
    )


def trips_per_route(raw_trips: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Dashboard tile: raw trip rows per route, the first routes in code-point order. The
    limit is a per-partition top-k merged once, never a full sort."""
    return (
        raw_trips.groupBy("route_id")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy("route_id")
        .limit(config.trips_per_route_rows)
    )


def score_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every route of two published score tables with both scores and explanations (NULL where a
    table lacks the route), their difference and whether the route was added, removed, changed or
    stayed the same. Differences under a millionth are rounding and count as 0."""
    def side(routes: DataFrame, name: str) -> DataFrame:
        return routes.select(
            "route_id", F.col("reliability_score").alias(f"{name}_score"), F.col("explanation").alias(f"{name}_explanation"),
            F.lit(True).alias(f"in_{name}"),
        )

    change = F.col("new_score") - F.col("old_score")
    both = side(old, "old").join(side(new, "new"), "route_id", "full").withColumn(
        "score_change", F.when(F.abs(change) < 1e-6, F.lit(0.0)).otherwise(change)
    )
    same = F.col("score_change").eqNullSafe(F.lit(0.0)) & F.col("old_explanation").eqNullSafe(F.col("new_explanation"))
    kind = F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed").when(same, "same").otherwise("changed")
    return both.select("route_id", "old_score", "new_score", "score_change", "old_explanation", "new_explanation", kind.alias("change"))
