"""DuckDB reference SQL for the position-archive and backfill queries."""

from __future__ import annotations

from bascule.plans import sql_fragments as q

_ETA_INT = ", ".join(
    f"CASE WHEN {c} = floor({c}) AND {c} BETWEEN -2147483648 AND 2147483647 THEN CAST({c} AS INT) END AS {c}"
    for c in ("eta_day", "eta_hour", "eta_minute", "eta_month"))
_COLS = ("ship_id, ship_name, latitude, longitude, time, dim_a, dim_b, dim_c, dim_d, length, width, "
         "{eta}, destination, ship_type, ship_heading, ship_speed")
_TYPED = _COLS.format(eta=_ETA_INT)
_PLAIN = _COLS.format(eta="eta_day, eta_hour, eta_minute, eta_month")
_NEAR = ("latitude BETWEEN 59.05765799405289 AND 59.29963293997548 "
         "AND longitude BETWEEN 17.532700031035117 AND 17.78611651007986")

# Distinct archive rows with integer ETA parts and parsed time.
_CLEAN = f"""
d AS (SELECT DISTINCT * FROM position_archive),
t AS (SELECT {_TYPED}, {q.ais_time('time')} AS event_time FROM d),
clean AS (SELECT * FROM t WHERE event_time IS NOT NULL)"""

LOAD_POSITION_ARCHIVE_SQL = f"""WITH {_CLEAN}
SELECT *, coalesce(event_time IS NOT NULL AND ship_id IS NOT NULL AND length IS NOT NULL AND width IS NOT NULL
                   AND ship_type IS NOT NULL AND ship_heading IS NOT NULL AND ship_speed IS NOT NULL
                   AND length <> 0 AND width <> 0 AND ship_type <> 0, false) AS valid
FROM t"""

LATEST_POSITIONS_SQL = f"""WITH {_CLEAN}
SELECT {_PLAIN}, event_time FROM clean
QUALIFY row_number() OVER (PARTITION BY ship_id ORDER BY event_time DESC, time DESC) = 1"""

ELAPSED_SINCE_FIRST_REPORT_SQL = f"""WITH {_CLEAN}
SELECT ship_id, time, event_time,
       (epoch_us(event_time) - epoch_us(min(event_time) OVER (PARTITION BY ship_id))) / 1e6 AS elapsed_s
FROM clean"""

TRACK_LINES_SQL = f"""WITH {_CLEAN}
SELECT ship_id, count(*) AS n_points,
       CASE WHEN count(*) > 1 THEN list({{'lon': longitude, 'lat': latitude}}
            ORDER BY event_time, time, longitude NULLS FIRST, latitude NULLS FIRST) END AS path
FROM clean GROUP BY ship_id"""

TRACK_BOUNDS_SQL = f"""WITH {_CLEAN}
SELECT ship_id, min(longitude) - 0.01 AS min_lon, min(latitude) - 0.01 AS min_lat,
       max(longitude) + 0.01 AS max_lon, max(latitude) + 0.01 AS max_lat
FROM clean GROUP BY ship_id"""

VISITOR_TRACKS_SQL = f"""WITH {_CLEAN}
SELECT ship_id, event_time, time, latitude, longitude, ship_speed, coalesce({_NEAR}, false) AS in_box
FROM clean WHERE ship_id IN (SELECT ship_id FROM clean WHERE {_NEAR})"""

DISTINCT_SHIPS_SQL = "SELECT count(*) AS rows, count(DISTINCT ship_id) AS ships FROM position_archive"

NEAR_BRIDGE_SHIPS_SQL = f"SELECT ship_id, count(*) AS rows_in_box FROM position_archive WHERE {_NEAR} GROUP BY ship_id"

INCONSISTENT_SHIP_TYPES_SQL = """
SELECT ship_id, count(DISTINCT ship_type) AS type_count FROM position_archive GROUP BY ship_id
HAVING count(DISTINCT ship_type) <> 1"""

NEAR_BRIDGE_INCONSISTENT_TYPES_SQL = f"""
SELECT ship_id, count(DISTINCT ship_type) AS type_count FROM position_archive WHERE {_NEAR} GROUP BY ship_id
HAVING count(DISTINCT ship_type) <> 1"""

CONFLICTING_SHIP_TYPES_SQL = """
SELECT ship_id, coalesce(list(DISTINCT ship_type ORDER BY ship_type) FILTER (WHERE ship_type IS NOT NULL),
                         []::INT[]) AS ship_types
FROM position_archive GROUP BY ship_id HAVING count(DISTINCT ship_type) <> 1"""

_NUMERIC = ("ship_id", "latitude", "longitude", "dim_a", "dim_b", "dim_c", "dim_d", "length", "width",
            "eta_day", "eta_hour", "eta_minute", "eta_month", "ship_type", "ship_heading", "ship_speed")

DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
       quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM position_archive"""
    for c in _NUMERIC)

_ALL = ("ship_id", "ship_name", "latitude", "longitude", "time", "dim_a", "dim_b", "dim_c", "dim_d", "length",
        "width", "eta_day", "eta_hour", "eta_minute", "eta_month", "destination", "ship_type", "ship_heading",
        "ship_speed")
_TYPES = {"ship_id": "bigint", "ship_name": "string", "time": "string", "destination": "string",
          "latitude": "double", "longitude": "double", "ship_speed": "double", "eta_day": "double",
          "eta_hour": "double", "eta_minute": "double", "eta_month": "double"}

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, '{_TYPES.get(c, 'int')}' AS data_type, count(*) - count({c}) AS nulls, "
    f"count({c}) AS non_nulls FROM position_archive" for c in _ALL)

CONSTANT_ETA_FIELDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT ship_id, '{c}' AS field, count({c}) AS n, min({c}) AS min_value, max({c}) AS max_value,
       stddev_samp({c}) AS std, min({c}) = max({c}) AS constant
FROM position_archive GROUP BY ship_id HAVING count({c}) > 0"""
    for c in ("eta_day", "eta_hour", "eta_minute", "eta_month"))

SIZE_HISTOGRAM_SQL = """
WITH b AS (SELECT CAST(floor(length / 10) * 10 AS INT) AS lb, CAST(floor(width / 2) * 2 AS INT) AS wb
           FROM position_archive)
SELECT lb AS length_bin, wb AS width_bin, false AS is_total, count(*) AS rows FROM b
WHERE lb IS NOT NULL AND wb IS NOT NULL GROUP BY lb, wb
UNION ALL SELECT lb, NULL, false, count(*) FROM b WHERE lb IS NOT NULL GROUP BY lb
UNION ALL SELECT NULL, wb, false, count(*) FROM b WHERE wb IS NOT NULL GROUP BY wb
UNION ALL SELECT NULL, NULL, true, count(*) FROM b"""

TOP_SHIPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ship_id) AS INT) AS rank, ship_id, count(*) AS rows
FROM position_archive GROUP BY ship_id ORDER BY rank LIMIT 10"""

PREVIEW_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {q.ais_time('time')} NULLS LAST, ship_id, time) AS INT) AS rank, {_TYPED}
FROM position_archive ORDER BY rank LIMIT 5"""

TIME_TO_SECONDS_TEXT_SQL = "SELECT ship_id, time, split_part(time, '.', 1) AS time_seconds FROM position_archive"

BACKFILL_OVERLAP_REPORT_SQL = """
WITH k AS (SELECT DISTINCT ship_id, time FROM position_archive)
SELECT (SELECT count(*) FROM position_archive) AS archive_rows, count(*) AS archive_keys,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM vessel v WHERE v.ship_id IS NOT DISTINCT FROM k.ship_id
                                      AND v.time IS NOT DISTINCT FROM k.time)) AS stored_keys,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM vessel v WHERE v.ship_id IS NOT DISTINCT FROM k.ship_id
                                          AND v.time IS NOT DISTINCT FROM k.time)) AS missing_keys
FROM k"""
