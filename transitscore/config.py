"""Thresholds, weights and fixed texts of the scoring model, in one frozen place.

Every job takes a :class:`ScoringConfig`; the defaults are the model's published values, so
results only change when a caller asks for it explicitly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Cell texts that count as missing when a timetable CSV member is parsed (the usual
# spreadsheet and dataframe NA spellings), besides the empty field.
NA_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Positive labels of the static explanation, in output order: (feature, comparison, bound, label).
STATIC_LABELS: tuple[tuple[str, str, float, str], ...] = (
    ("avg_stop_connectivity", ">", 5.0, "strong stop connectivity"),
    ("avg_trips_per_hour", ">", 6.0, "frequent scheduled service"),
    ("min_trips_per_hour", ">", 2.0, "strong minimum service level"),
    ("avg_transfer_risk", "<", 0.4, "lower scheduled transfer risk"),
    ("headway_variability_ratio", "<", 0.5, "more even vehicle spacing"),
)

REALTIME_LABEL = "unstable realtime predictions"
NO_STATIC_NOTE = "no static data: assumed unreliable"


@dataclass(frozen=True)
class ScoringConfig:
    # Headways: gaps kept, inclusive, in seconds.
    headway_min_seconds: int = 60
    headway_max_seconds: int = 7200
    # Transfers: a departure pairs with an arrival when 0 < wait <= band.
    transfer_band_seconds: int = 900
    # Width of the time ranges in which transfer pairs and next departures are matched. It changes no result:
    # narrow ranges spread a busy station over more tasks, and copy more rows.
    candidate_range_seconds: int = 300
    departure_range_seconds: int = 300
    default_transfer_seconds: int = 180
    forbidden_transfer_type: int = 3
    # Transfer risk in tenths by slack: below 0 s, below 120 s, below 300 s, otherwise.
    slack_bounds_seconds: tuple[int, int, int] = (0, 120, 300)
    risk_tenths: tuple[int, int, int, int] = (9, 7, 4, 1)
    # Static score weights and the values used for a missing feature.
    weight_connectivity: float = 0.25
    weight_avg_frequency: float = 0.125
    weight_min_frequency: float = 0.125
    weight_transfer: float = 0.25
    weight_headway: float = 0.25
    missing_transfer_risk: float = 0.5
    missing_headway_ratio: float = 1.0
    score_scale: float = 100.0
    # Realtime drift windows and risk.
    window_seconds: int = 120
    drift_scale_seconds: float = 300.0
    drift_mean_weight: float = 0.5
    drift_stddev_weight: float = 0.5
    realtime_label_above: float = 0.5
    leg_realtime_penalty: float = 0.2
    retention_hours: int = 24
    # Itineraries.
    candidates_per_request: int = 5
    # Dashboard tiles.
    trips_per_route_rows: int = 50
    drift_timeline_rows: int = 200
    static_labels: tuple = field(default=STATIC_LABELS)


DEFAULT = ScoringConfig()
