"""DuckDB reference SQL for the feature-table queries, over tables named as views.

Each constant restates a query's definition independently of the Spark plan:
resampling is an ASOF JOIN against a per-ship grid, the polygon test uses
the convex right-of-every-edge form, the label is a range EXISTS and lags
are plain ``lag`` windows.
"""

from __future__ import annotations

from bascule.constants import LEGACY_BRIDGE_ZONE, BRIDGE_ZONE, MEASURES, N_LAGS
from bascule.plans import sql_fragments as q

_LAGS = ", ".join(f"lag({m}, {i}) OVER (ORDER BY time) AS {m}_lag{i}"
                  for m in MEASURES for i in range(1, N_LAGS + 1))
_LAG_NAMES = [f"{m}_lag{i}" for m in MEASURES for i in range(1, N_LAGS + 1)]
_ALL_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in (*MEASURES, *_LAG_NAMES))

PARSE_POSITION_TIMES_SQL = f"SELECT ship_id, time, {q.ais_time('time')} AS event_time FROM vessel"

GEOFENCE_POSITIONS_SQL = f"""
SELECT * FROM (SELECT *, {q.ais_time('time')} AS event_time FROM vessel)
WHERE event_time IS NOT NULL AND {q.inside_convex()}
"""


def _geometry(legacy: bool) -> str:
    return f"""
WITH g AS (SELECT ship_id, time, ship_heading, ship_speed, ship_type,
                  {q.bearing()} AS bearing_deg, {q.distance(legacy=legacy)} AS distance_m FROM vessel)
SELECT ship_id, time, bearing_deg, distance_m, {q.flags(legacy)} FROM g
"""


BRIDGE_GEOMETRY_SQL = _geometry(False)
BRIDGE_GEOMETRY_LEGACY_SQL = _geometry(True)

_POSITIONS = f"""
pos AS (
  SELECT * FROM (SELECT *, {q.ais_time('time')} AS event_time FROM vessel) WHERE event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ship_id, event_time ORDER BY time DESC) = 1),
grid AS (
  SELECT ship_id, unnest(generate_series({q.floor15('min(event_time)')}, {q.floor15('max(event_time)')},
                                         INTERVAL 15 MINUTE)) AS grid_time
  FROM pos GROUP BY ship_id)"""

_RESAMPLED_COLUMNS = ("g.grid_time, g.ship_id, p.event_time AS source_time, p.latitude, p.longitude, "
                      "p.length, p.width, p.ship_type, p.ship_heading, p.ship_speed")

RESAMPLE_TRACKS_SQL = f"""
WITH {_POSITIONS}
SELECT {_RESAMPLED_COLUMNS}
FROM grid g ASOF JOIN pos p ON g.ship_id = p.ship_id AND p.event_time >= g.grid_time
"""

RESAMPLE_TRACKS_PREVIOUS_SQL = f"""
WITH {_POSITIONS}
SELECT {_RESAMPLED_COLUMNS}
FROM grid g ASOF JOIN pos p ON g.ship_id = p.ship_id AND p.event_time <= g.grid_time
"""


def _buckets(legacy: bool) -> str:
    return f"""{_POSITIONS},
rs AS (SELECT {_RESAMPLED_COLUMNS}
       FROM grid g ASOF JOIN pos p ON g.ship_id = p.ship_id AND p.event_time >= g.grid_time),
ins AS (SELECT *, {q.bearing()} AS bearing_deg, {q.distance(legacy=legacy)} AS distance_m
        FROM rs WHERE {q.inside_convex()}),
fl AS (SELECT grid_time, ship_id, width, length, {q.flags(legacy)} FROM ins),
agg AS (SELECT grid_time AS time,
               count(*) FILTER (WHERE is_moving) AS moving_boats_count,
               count(DISTINCT ship_id) AS unique_boats_count,
               count(*) FILTER (WHERE heads_to_bridge) AS boats_moving_towards_bridge_count,
               avg(width) AS average_width, avg(length) AS average_length,
               count(*) FILTER (WHERE is_closer_than_1km) AS boats_closer_than_1km,
               count(*) FILTER (WHERE larger_ship_type) AS larger_ship_count
        FROM fl GROUP BY grid_time),
spine AS (SELECT unnest(generate_series(min(time), max(time), INTERVAL 15 MINUTE)) AS time FROM agg),
dense AS (
  SELECT spine.time,
         CAST(coalesce(moving_boats_count, 0) AS BIGINT) AS moving_boats_count,
         CAST(coalesce(unique_boats_count, 0) AS BIGINT) AS unique_boats_count,
         CAST(coalesce(boats_moving_towards_bridge_count, 0) AS BIGINT) AS boats_moving_towards_bridge_count,
         average_width, average_length,
         CAST(coalesce(boats_closer_than_1km, 0) AS BIGINT) AS boats_closer_than_1km,
         CAST(coalesce(larger_ship_count, 0) AS BIGINT) AS larger_ship_count
  FROM spine LEFT JOIN agg USING (time)),
lagged AS (SELECT dense.*, {_LAGS} FROM dense)"""


def _openings(zone: str) -> str:
    return f"""
ev AS (SELECT DISTINCT event_id, state, {q.local_time('formatted_time', zone)} AS event_time FROM bridge_events),
op AS (SELECT DISTINCT event_time FROM ev WHERE state = 1 AND event_time IS NOT NULL)"""


BUCKET_FEATURES_SQL = f"WITH {_buckets(False)} SELECT * FROM dense"

BUCKET_LAGS_SQL = f"WITH {_buckets(False)} SELECT * FROM lagged"


def _features(legacy: bool) -> str:
    zone = LEGACY_BRIDGE_ZONE if legacy else BRIDGE_ZONE
    cols = ", ".join(("time", *MEASURES))
    return f"""WITH {_buckets(legacy)}, {_openings(zone)},
features AS (
  SELECT {cols},
         CAST(CASE WHEN EXISTS (SELECT 1 FROM op WHERE op.event_time BETWEEN lagged.time
                                AND lagged.time + INTERVAL 30 MINUTE) THEN 1 ELSE 0 END AS INT) AS bridge_status,
         {", ".join(_LAG_NAMES)}
  FROM lagged WHERE {_ALL_NOT_NULL})"""


BUILD_BRIDGE_FEATURES_SQL = f"{_features(False)} SELECT * FROM features"
BUILD_BRIDGE_FEATURES_LEGACY_SQL = f"{_features(True)} SELECT * FROM features"

LOCALIZE_BRIDGE_EVENTS_SQL = f"""
SELECT DISTINCT event_id, formatted_time, {q.local_time('formatted_time', BRIDGE_ZONE)} AS event_time, state
FROM bridge_events"""

LOCALIZE_BRIDGE_EVENTS_LEGACY_SQL = f"""
SELECT DISTINCT event_id, formatted_time,
       CAST(try_strptime(formatted_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) + INTERVAL 1 HOUR AS event_time, state
FROM bridge_events"""

HORIZON_LABELS_SQL = f"""
WITH {_openings(BRIDGE_ZONE)},
spine AS (SELECT unnest(generate_series({q.floor15('min(event_time)')} - INTERVAL 30 MINUTE,
                                        {q.floor15('max(event_time)')}, INTERVAL 15 MINUTE)) AS time FROM op)
SELECT time, CAST(CASE WHEN EXISTS (SELECT 1 FROM op WHERE op.event_time BETWEEN spine.time
                                   AND spine.time + INTERVAL 30 MINUTE) THEN 1 ELSE 0 END AS INT) AS bridge_status
FROM spine"""

CLASS_RATIO_SQL = f"""{_features(False)}
SELECT count(*) FILTER (WHERE bridge_status = 0) AS negatives,
       count(*) FILTER (WHERE bridge_status = 1) AS positives,
       CASE WHEN count(*) FILTER (WHERE bridge_status = 1) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE bridge_status = 0) / count(*) FILTER (WHERE bridge_status = 1) END AS ratio
FROM features"""

TRAIN_TEST_SPLIT_SQL = f"""{_features(False)}
SELECT time, bridge_status,
       CASE WHEN CAST(('0x' || substr(md5('42|' || strftime(time, '%Y-%m-%d %H:%M:%S')), 1, 8)) AS UBIGINT)
                 / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS split
FROM features"""

LATEST_FEATURE_ROW_SQL = f"{_features(False)} SELECT * FROM features ORDER BY time DESC LIMIT 1"

PREDICTION_FRAMES_SQL = f"""{_features(False)}
SELECT time, time - INTERVAL 75 MINUTE AS history_from, time AS history_to, time AS forecast_from,
       time + INTERVAL 30 MINUTE AS forecast_to
FROM features"""
