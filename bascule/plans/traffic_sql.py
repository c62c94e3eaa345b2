"""DuckDB reference SQL for the traffic and prediction-quality queries."""

from bascule.constants import BRIDGE_ZONE, MEASURES
from bascule.plans import features_sql as FS
from bascule.plans import sql_fragments as q

_PASSAGES = f"""
pos AS (
  SELECT * FROM (SELECT *, {q.ais_time('time')} AS event_time FROM vessel)
  WHERE event_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ship_id, event_time ORDER BY time DESC) = 1),
ins AS (SELECT *, coalesce({q.inside_convex()}, false) AS ins,
               row_number() OVER (PARTITION BY ship_id ORDER BY event_time) AS n FROM pos),
run AS (SELECT *, {q.distance()} AS distance_m, {q.bearing()} AS bearing_deg,
               n - row_number() OVER (PARTITION BY ship_id ORDER BY event_time) AS passage FROM ins WHERE ins)"""

SHIP_PASSAGES_SQL = f"""
WITH {_PASSAGES}
SELECT ship_id, min(event_time) AS entered, max(event_time) AS last_inside, count(*) AS reports,
       min(distance_m) AS closest_m, max(length) AS length, max(ship_type) AS ship_type
FROM run GROUP BY ship_id, passage"""

PASSAGE_SPEEDS_SQL = f"""
WITH {_PASSAGES},
op AS (SELECT DISTINCT {q.local_time('formatted_time', BRIDGE_ZONE)} AS t FROM bridge_events WHERE state = 1),
f AS (SELECT *, max(event_time) OVER (PARTITION BY ship_id, passage) AS exit_time FROM run
      QUALIFY row_number() OVER (PARTITION BY ship_id, passage ORDER BY event_time) = 1),
o AS (SELECT f.*, (SELECT min(t) FROM op WHERE t BETWEEN f.event_time AND f.exit_time + INTERVAL 30 MINUTE) AS t FROM f)
SELECT ship_id, event_time AS entry_time, exit_time, n > 1 AS entry_seen, ship_type, latitude AS entry_latitude,
       longitude AS entry_longitude, CASE WHEN ship_speed <> 102.3 THEN ship_speed END AS entry_speed,
       CASE WHEN ship_heading <> 511 THEN ship_heading END AS entry_heading, {q.heads()} AS towards_bridge,
       t AS opening_time, t IS NOT NULL AS opened
FROM o"""

OPENING_TRAFFIC_SQL = f"""WITH {FS._buckets(False)},
ev AS (SELECT DISTINCT event_id, state, {q.local_time('formatted_time', BRIDGE_ZONE)} AS event_time
       FROM bridge_events),
op AS (SELECT event_id, event_time, {q.floor15('event_time')} AS bucket_time FROM ev
       WHERE state = 1 AND event_time IS NOT NULL)
SELECT op.event_id, op.event_time, op.bucket_time, d.unique_boats_count, d.moving_boats_count,
       d.boats_closer_than_1km, b.unique_boats_count AS unique_boats_before,
       b.boats_moving_towards_bridge_count AS boats_towards_before, b.larger_ship_count AS larger_ships_before
FROM op LEFT JOIN dense d ON d.time = op.bucket_time
        LEFT JOIN dense b ON b.time = op.bucket_time - INTERVAL 30 MINUTE"""

DAILY_PREDICTION_ACCURACY_SQL = """
WITH d AS (SELECT DISTINCT ON (datetime_from, datetime_to) * FROM bridge_predictions),
c AS (SELECT CAST(timezone('UTC', try_strptime(datetime_from, '%Y-%m-%d %H:%M:%S.%f %z')) AS DATE) AS day,
             CASE WHEN outcome = 'open' THEN 1 ELSE 0 END AS actual,
             CASE WHEN prediction = 'open' THEN 1 ELSE 0 END AS predicted FROM d)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE actual <> predicted) AS errors,
       avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END) AS accuracy, avg(actual::DOUBLE) AS open_rate
FROM c GROUP BY day"""

FEATURE_DRIFT_SQL = f"""{FS._features(False)}
SELECT CAST(time AS DATE) AS day, count(*) AS rows,
       {", ".join(f"avg({m}) AS mean_{m}" for m in MEASURES)},
       avg(bridge_status::DOUBLE) AS positive_rate
FROM features GROUP BY 1"""


FEATURE_PROFILE_SQL = f"""{FS._features(False)},
long AS (UNPIVOT (SELECT bridge_status, COLUMNS(lambda c: c NOT IN ('time', 'bridge_status'))::DOUBLE FROM features)
         ON COLUMNS(* EXCLUDE bridge_status) INTO NAME feature VALUE value)
SELECT feature, bridge_status, count(*) AS rows, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.5) AS p50, max(value) AS max
FROM long GROUP BY feature, bridge_status"""
