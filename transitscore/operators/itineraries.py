"""Scoring, explaining, de-duplicating and ranking candidate itineraries for many requests.

Every request's candidates live in one table keyed by ``(request_id, itinerary_idx)``; the
per-route inputs (static scores, realtime risk) are one row per route and join at leg level.
Groups are per itinerary (its legs) or per request (its capped candidates), so each is small
by construction and no step holds a large group in one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitscore.config import DEFAULT, NO_STATIC_NOTE, ScoringConfig
from transitscore.functions.columns import as_float, non_empty, strip_feed_prefix

LEG_TYPE = (
    "struct<routeId:string,routeShortName:string,mode:string,transitLeg:boolean,"
    "from:struct<name:string>,to:struct<name:string>>"
)
RESPONSE_SCHEMA = (
    f"plan struct<itineraries: array<struct<duration: double, transfers: int, "
    f"legs: array<{LEG_TYPE}>>>>"
)
KEY = ["request_id", "itinerary_idx"]
PLANNER_FAILED = "Could not retrieve routes from OpenTripPlanner"


def itinerary_scan(responses: DataFrame) -> DataFrame:
    """One row per itinerary of each stored planner response, legs kept in order. Bodies
    without a plan, with no itineraries, or not JSON give no rows."""
    # As the one element of an array, a body with text behind it is not valid either.
    bodies = F.from_json(
        F.concat(F.lit("["), "body", F.lit("]")), f"array<struct<{RESPONSE_SCHEMA.replace(' ', ':', 1)}>>", {"allowSingleQuotes": "false"}
    )
    parsed = responses.select("request_id", bodies.alias("_all")).where(F.size("_all") == 1).select(
        "request_id", F.col("_all")[0].alias("_r")
    )
    return parsed.select(
        "request_id", F.posexplode("_r.plan.itineraries").alias("itinerary_idx", "_it")
    ).select(
        "request_id",
        F.col("itinerary_idx").cast("int").alias("itinerary_idx"),
        F.col("_it.duration").cast("bigint").alias("duration"),
        F.col("_it.transfers").alias("transfers"),
        F.col("_it.legs").alias("legs"),
    )


def candidate_cap(itineraries: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """The first candidates of each response in planner order (the planner is asked for
    this many)."""
    return itineraries.where(F.col("itinerary_idx") < config.candidates_per_request)


def _route_id(leg: Column) -> Column:
    return strip_feed_prefix(leg["routeId"])


def itinerary_route_ids(candidates: DataFrame) -> DataFrame:
    """Timetable route ids of the legs that name a route, in leg order, repeats kept."""
    routed = F.filter("legs", lambda leg: leg["routeId"].isNotNull())
    return candidates.select(
        *KEY, F.coalesce(F.transform(routed, _route_id), F.array().cast("array<string>")).alias("route_ids")
    )


def requested_routes(route_ids: DataFrame) -> DataFrame:
    """Distinct route ids over all candidates (combined map-side before the shuffle)."""
    return route_ids.select(F.explode("route_ids").alias("route_id")).distinct()


def static_score_lookup(requested: DataFrame, route_explanations: DataFrame) -> DataFrame:
    """Static score and explanation of every requested route the timetable knows."""
    return route_explanations.select("route_id", "reliability_score", "explanation").join(
        requested, "route_id", "left_semi"
    )


def routed_legs(candidates: DataFrame) -> DataFrame:
    """One row per leg with a route, keeping the leg's position among all legs."""
    legs = candidates.select(*KEY, F.posexplode("legs").alias("leg_idx", "_leg"))
    return legs.where(F.col("_leg.routeId").isNotNull()).select(
        *KEY, F.col("leg_idx").cast("int").alias("leg_idx"), _route_id(F.col("_leg")).alias("route_id")
    )


def _note(route: Column, text: Column) -> Column:
    return F.concat(route, F.lit(": "), text)


def leg_scores(
    candidates: DataFrame,
    static_scores: DataFrame,
    route_risk: DataFrame,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Leg score = static score (0 when unknown) × (1 − penalty × realtime risk (0 when
    unknown)), with the leg's notes in fixed order. Static scores are one row per route; risks
    too, or one per request and route if they have a ``request_id``."""
    legs = routed_legs(candidates)
    static = static_scores.select(
        "route_id", F.col("reliability_score").alias("static_score"), F.col("explanation").alias("_expl")
    )
    risk_key = [c for c in ("request_id", "route_id") if c in route_risk.columns]
    risk = route_risk.select(*risk_key, F.col("realtime_risk").alias("_risk"), "realtime_explanation")
    joined = legs.join(static, "route_id", "left").join(risk, risk_key, "left")
    route = F.col("route_id")
    realtime_risk = F.coalesce(F.col("_risk"), F.lit(0.0))
    notes = F.filter(
        F.array(
            F.when(F.col("static_score").isNull(), _note(route, F.lit(NO_STATIC_NOTE))),
            F.when(non_empty("_expl"), _note(route, F.col("_expl"))),
            F.when(F.col("realtime_explanation").isNotNull(), _note(route, F.col("realtime_explanation"))),
        ),
        lambda n: n.isNotNull(),
    )
    return joined.select(
        *KEY,
        "leg_idx",
        "route_id",
        "static_score",
        realtime_risk.alias("realtime_risk"),
        (
            F.coalesce(F.col("static_score"), F.lit(0.0))
            * (F.lit(1.0) - F.lit(config.leg_realtime_penalty) * realtime_risk)
        ).alias("leg_score"),
        notes.alias("notes"),
    )


def itinerary_summaries(candidates: DataFrame, leg_scores_df: DataFrame) -> DataFrame:
    """Adds ``score`` and ``explanation`` to each candidate, also to those without routed legs.

    Leg scores are added left to right in leg order (a fold over the ordered legs, not an
    unordered ``avg``), so identical leg lists give bit-identical scores; no legs give 0.0.
    Notes are concatenated in leg order; none give NULL.
    """
    per_itinerary = leg_scores_df.groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.struct("leg_idx", "leg_score", "notes"))).alias("_legs")
    )
    total = F.aggregate("_legs", F.lit(0.0), lambda acc, leg: acc + leg["leg_score"])
    notes = F.flatten(F.transform("_legs", lambda leg: leg["notes"]))
    summary = per_itinerary.select(
        *KEY,
        (total / F.size("_legs")).alias("score"),
        F.when(F.size(notes) > 0, F.array_join(notes, ", ")).alias("explanation"),
    )
    return candidates.join(summary, KEY, "left").withColumn("score", F.coalesce("score", F.lit(0.0)))


def itineraries_by_score(scores: DataFrame) -> DataFrame:
    """Position of each candidate in its request: higher score first, planner order on
    ties. The window is per request, which holds only the capped candidates."""
    order = Window.partitionBy("request_id").orderBy(F.desc("score"), F.asc("itinerary_idx"))
    return scores.select(*KEY, "score", F.row_number().over(order).alias("sort_pos"))


def _shown_legs() -> Column:
    transit = F.filter("legs", lambda leg: F.coalesce(leg["transitLeg"], F.lit(False)))
    shown = F.transform(
        transit,
        lambda leg: F.struct(
            leg["routeShortName"].alias("line"),
            leg["mode"].alias("mode"),
            leg["from"]["name"].alias("from"),
            leg["to"]["name"].alias("to"),
        ),
    )
    empty = F.array().cast("array<struct<line:string,mode:string,from:string,to:string>>")
    return F.coalesce(shown, empty)


def transit_legs(candidates: DataFrame) -> DataFrame:
    """Display form of the legs marked as transit (absent or NULL counts as not transit)."""
    return candidates.select(*KEY, _shown_legs().alias("legs"))


def _identity() -> Column:
    return F.transform(
        "legs", lambda leg: F.struct(leg["line"].alias("line"), leg["from"].alias("from"), leg["to"].alias("to"))
    )


def itinerary_identity(transit: DataFrame) -> DataFrame:
    """Ordered ``(line, from, to)`` of the transit legs; mode and times are ignored."""
    return transit.select(*KEY, _identity().alias("identity"))


def _minutes() -> Column:
    return F.bround(F.col("duration") / F.lit(60.0), 0).cast("long")


def _is_fastest() -> Column:
    return F.col("duration_min") == F.min("duration_min").over(Window.partitionBy("request_id"))


def fastest_flag(candidates: DataFrame) -> DataFrame:
    """Rounded minutes (halves to even) and whether they equal the request's least, taken
    over all candidates before de-duplication."""
    return candidates.select(*KEY, _minutes().alias("duration_min")).withColumn("fastest", _is_fastest())


def itinerary_dedup(by_score: DataFrame, identity: DataFrame) -> DataFrame:
    """The best-placed candidate of each identity within a request."""
    first = Window.partitionBy("request_id", "identity").orderBy("sort_pos")
    return (
        by_score.join(identity, KEY)
        .withColumn("_n", F.row_number().over(first))
        .where(F.col("_n") == 1)
        .select(*KEY, "sort_pos")
    )


def itinerary_rank(deduped: DataFrame) -> DataFrame:
    """Ranks 1..n per request in placement order; rank 1 is recommended."""
    order = Window.partitionBy("request_id").orderBy("sort_pos")
    ranked = deduped.withColumn("rank", F.row_number().over(order))
    return ranked.select(*KEY, "rank", (F.col("rank") == 1).alias("recommended"))


def _round_two(scores: pd.Series) -> pd.Series:
    return scores.map(lambda v: None if v is None or pd.isna(v) else round(float(v), 2))


def round_score(c: Column | str) -> Column:
    """Two decimals, halves to even on the exact binary value of the double (2.675 is stored
    just below the half and gives 2.67). Spark's ``bround`` rounds the shortest decimal form
    instead, so this last formatting step uses Python's correctly rounded ``round`` in an
    Arrow-batched pandas UDF over the final rows only."""
    return F.pandas_udf(_round_two, T.DoubleType())(c)


def itinerary_ranking(scored: DataFrame) -> DataFrame:
    """The ranked response rows of every request, from candidates with score and explanation.

    Each candidate carries all that its row shows, so requests are shuffled once and not joined.
    """
    best_first = [F.desc("score"), F.asc("itinerary_idx")]
    rows = scored.withColumns({"duration_min": _minutes(), "legs": _shown_legs()}).withColumn("fastest", _is_fastest())
    copies = Window.partitionBy("request_id", _identity()).orderBy(*best_first)
    distinct = rows.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1")
    ranked = distinct.withColumn("rank", F.row_number().over(Window.partitionBy("request_id").orderBy(*best_first)))
    return ranked.select(
        "request_id", "rank", (F.col("rank") == 1).alias("recommended"), "fastest", "duration_min", "transfers",
        round_score("score").alias("reliability_score"), "explanation", "legs",
    )


def known_route_risk(candidates: DataFrame, responses: DataFrame, window_risk: DataFrame) -> DataFrame:
    """The realtime risk of each route that a request names, as known when its response arrived:
    that of the route's window with the greatest ``window_end`` up to ``received_at``.

    Routes without such a window are left out. ``window_risk`` has ``route_id, window_end,
    realtime_risk, realtime_explanation``. The latest window is looked up within each hour of a
    route, then among the last windows of its earlier hours, so no route is one task.
    """
    hour = F.floor(F.unix_timestamp("at") / 3600).alias("hour")
    known = F.struct("realtime_risk", "realtime_explanation").alias("known")
    windows = window_risk.select("route_id", F.col("window_end").alias("at"), known).select("*", hour)
    asked = (
        routed_legs(candidates).select("request_id", "route_id").distinct()
        .join(responses.select("request_id", F.col("received_at").alias("at")), "request_id")
        .select("*", hour)
    )
    within = Window.partitionBy("route_id", "hour").orderBy("at", F.col("request_id").isNotNull())
    in_hour = windows.unionByName(asked, allowMissingColumns=True).withColumn(
        "in_hour", F.last("known", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0))
    ).where("request_id IS NOT NULL")
    hours = windows.groupBy("route_id", "hour").agg(F.max_by("known", "at").alias("last")).unionByName(
        asked.select("route_id", "hour").distinct(), allowMissingColumns=True
    ).groupBy("route_id", "hour").agg(F.first("last", ignorenulls=True).alias("last"))
    earlier = Window.partitionBy("route_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("route_id", "hour", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    return (
        in_hour.join(carried, ["route_id", "hour"])
        .select("request_id", "route_id", F.coalesce("in_hour", "carried").alias("known"))
        .where("known IS NOT NULL").select("request_id", "route_id", "known.*")
    )


def request_replay(responses: DataFrame, candidates: DataFrame, legs: DataFrame) -> DataFrame:
    """The best candidate of each request by its leg scores, and the one by static scores alone.
    Equal scores go to the smaller position. ``changed`` tells whether the two differ."""
    static_legs = legs.withColumn("leg_score", F.coalesce("static_score", F.lit(0.0)))
    static = itinerary_summaries(candidates.select(*KEY), static_legs).select(*KEY, F.col("score").alias("static_score"))
    scored = itinerary_summaries(candidates.select(*KEY), legs).join(static, KEY)

    def best(score: str) -> Column:
        return F.max(F.struct(score, (-F.col("itinerary_idx")).alias("back")))

    found = scored.groupBy("request_id").agg(best("score").alias("_live"), best("static_score").alias("_static"))
    return responses.select("request_id", "received_at").join(found, "request_id").select(
        "request_id", "received_at", (-F.col("_live.back")).alias("itinerary_idx"), "_live.score",
        (-F.col("_static.back")).alias("static_itinerary_idx"),
        (F.col("_live.back") != F.col("_static.back")).alias("changed"),
    )


def route_response(responses: DataFrame, ranking: DataFrame) -> DataFrame:
    """Each request's ranked rows as the API's JSON list (``[]`` when it has none); NULL
    explanations are written as JSON nulls."""
    row = F.struct(
        "rank", "recommended", "fastest", "duration_min", "transfers",
        "reliability_score", "explanation", "legs",
    )
    lists = ranking.groupBy("request_id").agg(F.sort_array(F.collect_list(row)).alias("_rows"))
    return responses.select("request_id").join(lists, "request_id", "left").select(
        "request_id",
        F.coalesce(
            F.to_json("_rows", {"ignoreNullFields": "false"}), F.lit("[]")
        ).alias("response"),
    )


def _is_json(body: Column) -> Column:
    """Whether a text is one whole JSON value."""
    one = F.concat(F.lit("["), body, F.lit("]"))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # The first reader takes repeated keys, the second one values other than objects.
    as_object = F.size(F.from_json(one, "array<struct<plan: string>>", strict)) == 1
    value = F.try_parse_json(one)
    single = F.try_variant_get(value, "$[0]", "variant").isNotNull() & F.try_variant_get(value, "$[1]", "variant").isNull()
    return F.coalesce(as_object, F.lit(False)) | F.coalesce(single, F.lit(False))


def request_answers(endpoints: DataFrame, responses: DataFrame, answers: DataFrame) -> DataFrame:
    """The status, error text and JSON list that the service gives for each request.

    400 with the reason if the request has no usable ``endpoints``, 502 if the planner gave no JSON, else 200.
    ``answers`` has the list for each planner response.
    """
    planned = responses.select("request_id", _is_json(F.col("body")).alias("_planned")).join(answers, "request_id")
    joined = endpoints.select("request_id", "error").join(planned, "request_id", "left")
    status = F.when(F.col("error").isNotNull(), 400).when(F.coalesce("_planned", F.lit(False)), 200).otherwise(502)
    return joined.withColumn("status", status.cast("int")).select(
        "request_id", "status",
        F.when(F.col("status") == 502, PLANNER_FAILED).otherwise(F.col("error")).alias("detail"),
        F.when(F.col("status") == 200, F.col("response")).alias("response"),
    )


def route_combined_scores(
    route_explanations: DataFrame, route_risk: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Per timetable route: static score, latest realtime risk (0 without windows), the
    blended leg score and the notes a leg on this route would carry."""
    joined = route_explanations.join(
        route_risk.select("route_id", "realtime_risk", "realtime_explanation"), "route_id", "left"
    )
    risk = F.coalesce(F.col("realtime_risk"), F.lit(0.0))
    route = F.col("route_id")
    notes = F.concat_ws(
        ", ",
        F.when(non_empty("explanation"), _note(route, F.col("explanation"))),
        F.when(F.col("realtime_explanation").isNotNull(), _note(route, F.col("realtime_explanation"))),
    )
    return joined.select(
        "route_id",
        "reliability_score",
        risk.alias("realtime_risk"),
        (F.col("reliability_score") * (F.lit(1.0) - F.lit(config.leg_realtime_penalty) * risk)).alias(
            "blended_score"
        ),
        F.when(notes != F.lit(""), notes).alias("notes"),
    )


def request_endpoints(requests: DataFrame, geocoder_hits: DataFrame) -> DataFrame:
    """Origin and destination coordinates per request; a given place name (non-empty, blanks
    count) overrides coordinates with its first geocoder hit. The origin is checked first; an
    unknown place or a missing coordinate gives an error and NULL coordinates."""
    first_hits = geocoder_hits.groupBy("place").agg(
        F.min_by(F.struct("lat", "lon"), "hit_idx").alias("_hit")
    ).select(
        "place",
        as_float(F.col("_hit.lat")).alias("_lat"),
        as_float(F.col("_hit.lon")).alias("_lon"),
    )
    origin = first_hits.select(
        F.col("place").alias("from_place"), F.col("_lat").alias("_from_lat"), F.col("_lon").alias("_from_lon"),
        F.lit(True).alias("_from_known"),
    )
    destination = first_hits.select(
        F.col("place").alias("to_place"), F.col("_lat").alias("_to_lat"), F.col("_lon").alias("_to_lon"),
        F.lit(True).alias("_to_known"),
    )
    joined = requests.join(origin, "from_place", "left").join(destination, "to_place", "left")

    def resolve(side: str):
        given = non_empty(f"{side}_place")
        found = (
            F.col(f"_{side}_known").isNotNull()
            & F.col(f"_{side}_lat").isNotNull()
            & F.col(f"_{side}_lon").isNotNull()
        )
        error = F.when(given & ~found, F.concat(F.lit("Location not found: "), F.col(f"{side}_place")))
        lat = F.when(given, F.col(f"_{side}_lat")).otherwise(F.col(f"{side}_lat"))
        lon = F.when(given, F.col(f"_{side}_lon")).otherwise(F.col(f"{side}_lon"))
        return error, lat, lon

    from_error, from_lat, from_lon = resolve("from")
    to_error, to_lat, to_lon = resolve("to")
    missing = from_lat.isNull() | from_lon.isNull() | to_lat.isNull() | to_lon.isNull()
    error = F.coalesce(
        from_error, to_error, F.when(missing, F.lit("Provide either coordinates or place names"))
    )
    ok = error.isNull()
    return joined.select(
        "request_id",
        F.when(ok, from_lat).alias("from_lat"),
        F.when(ok, from_lon).alias("from_lon"),
        F.when(ok, to_lat).alias("to_lat"),
        F.when(ok, to_lon).alias("to_lon"),
        error.alias("error"),
    )
