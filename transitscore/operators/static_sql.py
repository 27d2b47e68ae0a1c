"""Independent DuckDB statements of the static models, used to test the Spark jobs.

Each constant is one self-contained ``SELECT`` over the raw text tables registered as views
under their own names (``stop_times``, ``trips``, ``stops``, ``transfers``). They restate the
models' definitions in plain SQL (window functions, no bucketing), so agreement with the Spark
plans checks the optimizations too.
"""

from __future__ import annotations


def _int(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '\\s*[+-]?[0-9]+\\s*') "
        f"THEN TRY_CAST(trim({x}, ' \t\r\n') AS INTEGER) END)"
    )


def _float(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, "
        f"'\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
        f"THEN TRY_CAST(trim({x}, ' \t\r\n') AS DOUBLE) END)"
    )


def _field(x: str, n: int) -> str:
    return _int(f"split_part({x}, ':', {n})")


def _seconds(x: str) -> str:
    total = (
        f"(CAST({_field(x, 1)} AS BIGINT) * 3600 + CAST({_field(x, 2)} AS BIGINT) * 60 "
        f"+ CAST({_field(x, 3)} AS BIGINT))"
    )
    return f"(CASE WHEN {total} BETWEEN -2147483648 AND 2147483647 THEN CAST({total} AS INTEGER) END)"


STG_STOP_TIMES_SQL = f"""
SELECT trip_id, arrival_time, departure_time,
       {_seconds('arrival_time')} AS arrival_seconds,
       {_seconds('departure_time')} AS departure_seconds,
       {_field('arrival_time', 1)} AS arrival_hour,
       {_field('departure_time', 1)} AS departure_hour,
       stop_id,
       {_int('stop_sequence')} AS stop_sequence,
       {_int('pickup_type')} AS pickup_type,
       {_int('drop_off_type')} AS drop_off_type,
       {_int('timepoint')} AS timepoint,
       track, note_id
FROM stop_times
"""

STG_TRIPS_SQL = f"""
SELECT route_id, service_id, trip_id, trip_headsign,
       {_int('direction_id')} AS direction_id,
       block_id, shape_id, trip_short_name,
       {_int('wheelchair_accessible')} AS wheelchair_accessible,
       peak_offpeak
FROM trips
"""

STG_STOPS_SQL = f"""
SELECT stop_id, stop_name, stop_desc,
       {_float('stop_lat')} AS stop_lat,
       {_float('stop_lon')} AS stop_lon,
       zone_id, stop_url,
       {_int('location_type')} AS location_type,
       parent_station, stop_code,
       {_int('wheelchair_boarding')} AS wheelchair_boarding
FROM stops
"""

STG_TRANSFERS_SQL = f"""
SELECT from_stop_id, to_stop_id,
       {_int('transfer_type')} AS transfer_type,
       {_int('min_transfer_time')} AS min_transfer_time,
       from_route_id, to_route_id, from_trip_id, to_trip_id
FROM transfers
"""

_STAGED = f"""
s_stop_times AS ({STG_STOP_TIMES_SQL}),
s_trips AS ({STG_TRIPS_SQL}),
s_stops AS ({STG_STOPS_SQL}),
s_transfers AS ({STG_TRANSFERS_SQL}),
events AS (
  SELECT st.*, t.route_id FROM s_stop_times st JOIN s_trips t ON st.trip_id = t.trip_id
),
first_seq AS (
  SELECT trip_id, min(stop_sequence) AS first_sequence FROM s_stop_times
  WHERE stop_sequence IS NOT NULL GROUP BY trip_id
),
trip_starts AS (
  SELECT t.route_id, st.trip_id, st.stop_sequence, st.departure_hour
  FROM s_stop_times st
  JOIN first_seq f ON st.trip_id = f.trip_id AND st.stop_sequence = f.first_sequence
  JOIN s_trips t ON st.trip_id = t.trip_id
),
route_frequency AS (
  SELECT route_id, departure_hour AS hour_of_day, count(*) AS trips_per_hour
  FROM trip_starts GROUP BY route_id, departure_hour
),
route_frequency_summary AS (
  SELECT route_id, avg(trips_per_hour) AS avg_trips_per_hour,
         max(trips_per_hour) AS peak_trips_per_hour, min(trips_per_hour) AS min_trips_per_hour
  FROM route_frequency GROUP BY route_id
),
stop_connectivity AS (
  SELECT stop_id, count(DISTINCT route_id) AS number_of_routes FROM events GROUP BY stop_id
),
route_stop_connectivity AS (
  SELECT e.route_id, avg(CAST(c.number_of_routes AS DOUBLE)) AS avg_stop_connectivity
  FROM events e JOIN stop_connectivity c ON e.stop_id = c.stop_id GROUP BY e.route_id
),
headway_pairs AS (
  SELECT route_id, stop_id, arrival_seconds,
         lead(arrival_seconds) OVER (PARTITION BY route_id, stop_id ORDER BY arrival_seconds)
           AS next_arrival_seconds
  FROM events WHERE arrival_seconds IS NOT NULL
),
headways AS (
  SELECT route_id, stop_id, arrival_seconds, next_arrival_seconds,
         CAST(next_arrival_seconds - arrival_seconds AS DOUBLE) / 60 AS headway_minutes
  FROM headway_pairs WHERE next_arrival_seconds - arrival_seconds BETWEEN 60 AND 7200
),
route_headway_stability AS (
  SELECT route_id, avg(headway_minutes) AS avg_headway_minutes,
         stddev_samp(headway_minutes) AS headway_stddev_minutes,
         stddev_samp(headway_minutes) / avg(headway_minutes) AS headway_variability_ratio
  FROM headways GROUP BY route_id
),
transfer_events AS (
  SELECT e.route_id, e.trip_id, e.stop_id,
         CASE WHEN s.parent_station IS NOT NULL AND s.parent_station <> '' THEN s.parent_station
              ELSE e.stop_id END AS station_id,
         e.arrival_seconds, e.departure_seconds
  FROM events e LEFT JOIN s_stops s ON e.stop_id = s.stop_id
),
transfer_candidates AS (
  SELECT a.route_id AS from_route_id, d.route_id AS to_route_id,
         a.stop_id AS from_stop_id, d.stop_id AS to_stop_id, a.station_id,
         a.trip_id AS from_trip_id, d.trip_id AS to_trip_id,
         a.arrival_seconds, d.departure_seconds,
         d.departure_seconds - a.arrival_seconds AS buffer_seconds
  FROM transfer_events a JOIN transfer_events d
    ON a.station_id = d.station_id AND a.route_id <> d.route_id
   AND d.departure_seconds - a.arrival_seconds > 0
   AND d.departure_seconds - a.arrival_seconds <= 900
),
ranked_candidates AS (
  SELECT *, row_number() OVER (
      PARTITION BY from_trip_id, from_stop_id, arrival_seconds, to_route_id, to_stop_id
      ORDER BY departure_seconds, to_trip_id, from_route_id, station_id) AS rn
  FROM transfer_candidates
),
next_departures AS (
  SELECT from_route_id, to_route_id, from_stop_id, to_stop_id, station_id,
         from_trip_id, to_trip_id, arrival_seconds, departure_seconds, buffer_seconds
  FROM ranked_candidates WHERE rn = 1
),
transfer_rules AS (
  SELECT n.*, r.transfer_type, coalesce(r.min_transfer_time, 180) AS required_seconds
  FROM next_departures n LEFT JOIN s_transfers r
    ON n.from_stop_id = r.from_stop_id AND n.to_stop_id = r.to_stop_id
  WHERE r.transfer_type IS NULL OR r.transfer_type <> 3
),
scored AS (
  SELECT *, buffer_seconds - required_seconds AS slack_seconds,
         CASE WHEN buffer_seconds - required_seconds < 0 THEN 9
              WHEN buffer_seconds - required_seconds < 120 THEN 7
              WHEN buffer_seconds - required_seconds < 300 THEN 4 ELSE 1 END AS risk_tenths
  FROM transfer_rules
),
transfer_risk AS (
  SELECT from_route_id AS route_id, from_route_id, to_route_id, from_stop_id, to_stop_id,
         station_id, from_trip_id, to_trip_id,
         CAST(buffer_seconds AS DOUBLE) / 60 AS buffer_minutes,
         CAST(required_seconds AS DOUBLE) / 60 AS required_minutes,
         CAST(slack_seconds AS DOUBLE) / 60 AS slack_minutes,
         CAST(risk_tenths AS DOUBLE) / 10 AS risk_score
  FROM scored
),
route_transfer_risk AS (
  SELECT from_route_id AS route_id,
         CAST(sum(risk_tenths) AS DOUBLE) / CAST(10 * count(*) AS DOUBLE) AS avg_transfer_risk,
         count(*) AS transfer_count
  FROM scored GROUP BY from_route_id
),
route_features AS (
  SELECT c.route_id, c.avg_stop_connectivity, f.avg_trips_per_hour, f.min_trips_per_hour,
         r.avg_transfer_risk, h.headway_variability_ratio
  FROM route_stop_connectivity c
  JOIN route_frequency_summary f ON c.route_id = f.route_id
  LEFT JOIN route_transfer_risk r ON c.route_id = r.route_id
  LEFT JOIN route_headway_stability h ON c.route_id = h.route_id
),
route_reliability AS (
  SELECT *, CAST(100 AS DOUBLE) * (
      CAST(0.25 AS DOUBLE) * avg_stop_connectivity
    + CAST(0.125 AS DOUBLE) * avg_trips_per_hour
    + CAST(0.125 AS DOUBLE) * CAST(min_trips_per_hour AS DOUBLE)
    + CAST(0.25 AS DOUBLE) * (CAST(1 AS DOUBLE) - coalesce(avg_transfer_risk, CAST(0.5 AS DOUBLE)))
    + CAST(0.25 AS DOUBLE) / (CAST(1 AS DOUBLE) + coalesce(headway_variability_ratio, CAST(1 AS DOUBLE)))
  ) AS reliability_score
  FROM route_features
),
route_explanations AS (
  SELECT route_id, reliability_score,
         concat_ws(', ',
           CASE WHEN avg_stop_connectivity > 5 THEN 'strong stop connectivity' END,
           CASE WHEN avg_trips_per_hour > 6 THEN 'frequent scheduled service' END,
           CASE WHEN min_trips_per_hour > 2 THEN 'strong minimum service level' END,
           CASE WHEN avg_transfer_risk < 0.4 THEN 'lower scheduled transfer risk' END,
           CASE WHEN headway_variability_ratio < 0.5 THEN 'more even vehicle spacing' END
         ) AS explanation
  FROM route_reliability
)
"""


def _over_models(select: str) -> str:
    return f"WITH {_STAGED}\n{select}"


TRIP_STARTS_SQL = _over_models("SELECT * FROM trip_starts")
ROUTE_FREQUENCY_SQL = _over_models("SELECT * FROM route_frequency")
ROUTE_FREQUENCY_SUMMARY_SQL = _over_models("SELECT * FROM route_frequency_summary")
STOP_CONNECTIVITY_SQL = _over_models("SELECT * FROM stop_connectivity")
ROUTE_STOP_CONNECTIVITY_SQL = _over_models("SELECT * FROM route_stop_connectivity")
HEADWAYS_SQL = _over_models("SELECT * FROM headways")
ROUTE_HEADWAY_STABILITY_SQL = _over_models("SELECT * FROM route_headway_stability")
TRANSFER_EVENTS_SQL = _over_models("SELECT * FROM transfer_events")
TRANSFER_CANDIDATES_SQL = _over_models("SELECT * FROM transfer_candidates")
NEXT_DEPARTURES_SQL = _over_models("SELECT * FROM next_departures")
TRANSFER_RULES_SQL = _over_models("SELECT * FROM transfer_rules")
TRANSFER_RISK_SQL = _over_models("SELECT * FROM transfer_risk")
ROUTE_TRANSFER_RISK_SQL = _over_models("SELECT * FROM route_transfer_risk")
STATION_TRANSFER_RISK_SQL = _over_models(
    """SELECT station_id, CAST(floor(arrival_seconds / 3600) AS INT) AS arrival_hour,
              CAST(sum(risk_tenths) AS DOUBLE) / CAST(10 * count(*) AS DOUBLE) AS avg_transfer_risk,
              count(*) AS transfer_count
       FROM scored GROUP BY 1, 2"""
)
ROUTE_FEATURES_SQL = _over_models("SELECT * FROM route_features")
ROUTE_RELIABILITY_SQL = _over_models("SELECT * FROM route_reliability")
ROUTE_EXPLANATIONS_SQL = _over_models("SELECT * FROM route_explanations")
PUBLISHED_ROUTES_SQL = _over_models(
    """SELECT r.*, e.explanation FROM route_reliability r
       JOIN route_explanations e ON r.route_id = e.route_id"""
)

STOP_TIMES_QUARANTINE_SQL = _over_models(
    f"""SELECT * FROM (
  SELECT st.trip_id, st.arrival_time, st.departure_time, st.stop_id, st.stop_sequence,
         st.pickup_type, st.drop_off_type, st.timepoint, st.track, st.note_id,
         CASE WHEN (st.arrival_time IS NOT NULL AND {_seconds('st.arrival_time')} IS NULL)
                OR (st.departure_time IS NOT NULL AND {_seconds('st.departure_time')} IS NULL)
                THEN 'bad_time'
              WHEN {_int('st.stop_sequence')} IS NULL THEN 'bad_sequence'
              WHEN NOT EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = st.trip_id)
                THEN 'unknown_trip' END AS reason
  FROM stop_times st) q
WHERE reason IS NOT NULL"""
)

TRIPS_PER_ROUTE_SQL = """
SELECT route_id, count(*) AS trips FROM trips GROUP BY route_id ORDER BY route_id LIMIT 50
"""

TIMETABLE_AUDIT_SQL = f"""
WITH staged AS ({STG_STOP_TIMES_SQL})
SELECT 'repeated_trip' AS check_name, count(*) AS failed_rows
FROM trips WHERE trip_id IN (SELECT trip_id FROM trips GROUP BY trip_id HAVING count(*) > 1)
UNION ALL
SELECT 'repeated_stop', count(*)
FROM stops WHERE stop_id IN (SELECT stop_id FROM stops GROUP BY stop_id HAVING count(*) > 1)
UNION ALL
SELECT 'unused_trip', count(*) FROM trips WHERE trip_id NOT IN (SELECT trip_id FROM stop_times)
UNION ALL
SELECT 'unknown_trip', count(*) FROM stop_times WHERE trip_id NOT IN (SELECT trip_id FROM trips)
UNION ALL
SELECT 'unknown_stop', count(*) FROM stop_times WHERE stop_id NOT IN (SELECT stop_id FROM stops)
UNION ALL
SELECT 'unknown_station', count(*)
FROM stops WHERE parent_station <> '' AND parent_station NOT IN (SELECT stop_id FROM stops)
UNION ALL
SELECT 'unknown_transfer_stop', count(*)
FROM transfers
WHERE from_stop_id NOT IN (SELECT stop_id FROM stops) OR to_stop_id NOT IN (SELECT stop_id FROM stops)
UNION ALL
SELECT 'time_runs_back', count(*)
FROM staged later
WHERE EXISTS (
  SELECT 1 FROM staged earlier
  WHERE earlier.trip_id = later.trip_id AND earlier.stop_sequence < later.stop_sequence
    AND earlier.departure_seconds > later.arrival_seconds)
"""
