"""DuckDB reference SQL for the message-landing queries.

The lines are parsed with DuckDB's JSON functions and typed by their JSON
token types; consolidation uses ``arg_max`` / ``arg_min`` over a numeric
(event time, sequence) key and running window frames.
"""

from __future__ import annotations

from bascule.plans import sql_fragments as q

_INT = "('UBIGINT', 'BIGINT')"
_NUM = "('UBIGINT', 'BIGINT', 'DOUBLE')"


def _int(path: str) -> str:
    return f"(CASE WHEN json_type(j, '{path}') IN {_INT} THEN TRY_CAST(j->>'{path}' AS INT) END)"


def _dbl(path: str) -> str:
    return f"(CASE WHEN json_type(j, '{path}') IN {_NUM} THEN TRY_CAST(j->>'{path}' AS DOUBLE) END)"


def _obj(path: str) -> str:
    return f"(json_type(j, '{path}') = 'OBJECT')"


def _kind_columns() -> str:
    kinds = [
        ("$.Message.ShipStaticData", "$.Message.ShipStaticData.Dimension", "$.Message.ShipStaticData.Type",
         None, None, "$.Message.ShipStaticData"),
        ("$.Message.AidsToNavigationReport", "$.Message.AidsToNavigationReport.Dimension",
         "$.Message.AidsToNavigationReport.Type", None, None, None),
        ("$.Message.PositionReport", None, None, "$.Message.PositionReport.TrueHeading",
         "$.Message.PositionReport.Sog", None),
        ("$.Message.StandardClassBPositionReport", None, None,
         "$.Message.StandardClassBPositionReport.TrueHeading", "$.Message.StandardClassBPositionReport.Sog", None),
        ("$.Message.ExtendedClassBPositionReport", "$.Message.ExtendedClassBPositionReport.Dimension",
         "$.Message.ExtendedClassBPositionReport.Type", "$.Message.ExtendedClassBPositionReport.TrueHeading",
         None, None),
        ("$.Message.StaticDataReport", "$.Message.StaticDataReport.ReportB.Dimension",
         "$.Message.StaticDataReport.ReportB.ShipType", None, None, None),
        ("$.Message.LongRangeAisBroadcastMessage", None, "$.Message.LongRangeAisBroadcastMessage.ShipType",
         None, None, None),
    ]
    kind = "CASE " + " ".join(f"WHEN {_obj(k[0])} THEN {i}" for i, k in enumerate(kinds)) + " ELSE -1 END"

    def pick(fn) -> str:
        parts = [f"WHEN k = {i} THEN {fn(spec)}" for i, spec in enumerate(kinds) if fn(spec) != "NULL"]
        return ("CASE " + " ".join(parts) + " END") if parts else "NULL"

    dims = {}
    for letter, name in zip("ABCD", ("dim_a", "dim_b", "dim_c", "dim_d")):
        dims[name] = pick(lambda s, L=letter: _int(f"{s[1]}.{L}") if s[1] else "NULL")
    length = pick(lambda s: f"({_int(s[1] + '.A')} + {_int(s[1] + '.B')})" if s[1] else "NULL")
    width = pick(lambda s: f"({_int(s[1] + '.C')} + {_int(s[1] + '.D')})" if s[1] else "NULL")
    eta = {n: pick(lambda s, f=f: _int(f"{s[5]}.Eta.{f}") if s[5] else "NULL")
           for n, f in (("eta_day", "Day"), ("eta_hour", "Hour"), ("eta_minute", "Minute"), ("eta_month", "Month"))}
    dest = pick(lambda s: f"(j->>'{s[5]}.Destination')" if s[5] else "NULL")
    stype = pick(lambda s: _int(s[2]) if s[2] else "NULL")
    heading = pick(lambda s: _int(s[3]) if s[3] else "NULL")
    speed = pick(lambda s: _dbl(s[4]) if s[4] else "NULL")
    cols = [f"CAST({v} AS INT) AS {n}" for n, v in dims.items()]
    cols += [f"CAST({length} AS INT) AS length", f"CAST({width} AS INT) AS width"]
    cols += [f"CAST({v} AS INT) AS {n}" for n, v in eta.items()]
    cols += [f"CAST({dest} AS VARCHAR) AS destination", f"CAST({stype} AS INT) AS ship_type",
             f"CAST({heading} AS INT) AS ship_heading", f"CAST({speed} AS DOUBLE) AS ship_speed"]
    return kind, ", ".join(cols)


_KIND, _PAYLOAD = _kind_columns()

# Every distinct landed line, typed and classified.
CLASSIFIED = rf"""
l AS (SELECT DISTINCT msg_seq, received_at, line FROM ais_messages),
o AS (SELECT *, CASE WHEN json_valid(line) AND NOT regexp_matches(line, ',\s*[}}\]]')
                    THEN json_type(line) = 'OBJECT' ELSE false END AS is_object FROM l),
p AS (SELECT msg_seq, received_at, line, is_object, CASE WHEN is_object THEN CAST(line AS JSON) END AS j FROM o),
m AS (
  SELECT *, coalesce(json_type(j, '$.MessageType') = 'VARCHAR', false) AS has_type,
         coalesce(json_type(j, '$.MetaData') = 'OBJECT'
                  AND list_has_all(json_keys(j, '$.MetaData'), ['MMSI', 'ShipName', 'latitude', 'longitude', 'time_utc']),
                  false) AS has_meta,
         {_KIND} AS k
  FROM p),
d AS (
  SELECT msg_seq, received_at, line, is_object, has_type, has_meta,
         CASE WHEN is_object AND has_type THEN j->>'$.MessageType' END AS message_type,
         CASE WHEN has_meta AND json_type(j, '$.MetaData.MMSI') IN {_INT}
              THEN TRY_CAST(j->>'$.MetaData.MMSI' AS BIGINT) END AS ship_id,
         CASE WHEN has_meta THEN j->>'$.MetaData.ShipName' END AS ship_name,
         CASE WHEN has_meta THEN {_dbl('$.MetaData.latitude')} END AS latitude,
         CASE WHEN has_meta THEN {_dbl('$.MetaData.longitude')} END AS longitude,
         CASE WHEN has_meta THEN j->>'$.MetaData.time_utc' END AS time,
         {_PAYLOAD}
  FROM m),
c AS (
  SELECT d.*, {q.ais_time('time')} AS event_time FROM d),
r AS (
  SELECT c.*, CASE WHEN NOT is_object THEN 'not_json' WHEN NOT has_type THEN 'no_type'
                   WHEN NOT has_meta THEN 'no_metadata' WHEN ship_id IS NULL THEN 'bad_mmsi'
                   WHEN event_time IS NULL THEN 'bad_time' END AS reason
  FROM c),
valid AS (SELECT * FROM r WHERE reason IS NULL)"""

_DECODED = ("msg_seq, received_at, message_type, ship_id, ship_name, latitude, longitude, time, "
            "dim_a, dim_b, dim_c, dim_d, length, width, eta_day, eta_hour, eta_minute, eta_month, "
            "destination, ship_type, ship_heading, ship_speed, event_time")

DECODE_MESSAGES_SQL = f"WITH {CLASSIFIED} SELECT {_DECODED} FROM r WHERE is_object AND has_type"

QUARANTINE_BAD_MESSAGES_SQL = f"WITH {CLASSIFIED} SELECT msg_seq, received_at, reason, line FROM r WHERE reason IS NOT NULL"

FILTER_MESSAGE_TYPES_SQL = f"""WITH {CLASSIFIED}
SELECT msg_seq, message_type FROM r
WHERE is_object AND has_type
  AND message_type NOT IN ('BaseStationReport', 'AidsToNavigationReport')
  AND message_type IN ('PositionReport', 'StandardClassBPositionReport', 'ShipStaticData', 'StaticDataReport',
                       'ExtendedClassBPositionReport', 'LongRangeAisBroadcastMessage')"""

BOX_MESSAGES_SQL = f"""WITH {CLASSIFIED}
SELECT msg_seq, ship_id, latitude, longitude, event_time FROM valid
WHERE latitude BETWEEN 57.11950799373074 AND 61.345101156944445
  AND longitude BETWEEN 15.048625225719368 AND 21.76127140685429"""

_W = f"{q.floor15('event_time', 10)} AS window_start"
_ORD = "(epoch_us(event_time)::HUGEINT * 10000000000 + msg_seq)"
_GUARD_ZERO = ("ship_type", "dim_a", "dim_b", "dim_c", "dim_d", "length", "width")
_OTHER = ("ship_name", "latitude", "longitude", "time", "dim_a", "dim_b", "dim_c", "dim_d", "length", "width",
          "eta_day", "eta_hour", "eta_minute", "eta_month", "destination", "ship_type", "ship_heading",
          "ship_speed")


def _bad(col: str) -> str:
    if col == "ship_name":
        return f"(contains({col}, '@') OR trim({col}, ' \t\n\r\x0b\x0c') = '')"
    return f"({col} = 0)"


def _merged(col: str, guarded: bool) -> str:
    if guarded and col in (*_GUARD_ZERO, "ship_name"):
        return (f"coalesce(arg_max({col}, CASE WHEN NOT {_bad(col)} THEN {_ORD} END), "
                f"arg_min({col}, {_ORD})) AS {col}")
    return f"arg_max({col}, {_ORD}) AS {col}"


def _merge(guarded: bool) -> str:
    cols = ", ".join(_merged(c, guarded) for c in _OTHER)
    return f"""WITH {CLASSIFIED},
w AS (SELECT *, {_W} FROM valid),
t AS (SELECT window_start, ship_id, message_type, count(*) AS n FROM w GROUP BY ALL),
tc AS (SELECT window_start, ship_id, map_from_entries(list((message_type, n))) AS type_counts FROM t GROUP BY ALL),
g AS (SELECT window_start, ship_id, {cols}, count(*) AS messages FROM w GROUP BY window_start, ship_id),
merged AS (
  SELECT g.*, tc.type_counts,
         coalesce(ship_id IS NOT NULL AND length IS NOT NULL AND width IS NOT NULL AND ship_type IS NOT NULL
                  AND ship_heading IS NOT NULL AND ship_speed IS NOT NULL
                  AND length <> 0 AND width <> 0 AND ship_type <> 0, false) AS is_complete
  FROM g JOIN tc USING (window_start, ship_id))"""


_MERGED_OUT = "window_start, ship_id, " + ", ".join(_OTHER) + ", type_counts, is_complete"
MERGE_SHIP_WINDOWS_SQL = f"{_merge(True)} SELECT {_MERGED_OUT} FROM merged"
MERGE_SHIP_WINDOWS_UNGUARDED_SQL = f"{_merge(False)} SELECT {_MERGED_OUT} FROM merged"

INGEST_WINDOW_STATS_SQL = f"""{_merge(True)}
SELECT window_start, CAST(sum(messages) AS BIGINT) AS updates, count(DISTINCT ship_id) AS ships,
       count(*) FILTER (WHERE is_complete) AS complete_ships
FROM merged GROUP BY window_start"""

MESSAGE_TYPE_COUNTS_SQL = f"""WITH {CLASSIFIED}
SELECT {_W}, ship_id, message_type, count(*) AS messages FROM valid GROUP BY ALL"""


def _change(col: str) -> str:
    frame = "OVER (PARTITION BY window_start, ship_id ORDER BY event_time, msg_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    old = (f"coalesce(last_value(CASE WHEN NOT {_bad(col)} THEN {col} END IGNORE NULLS) {frame}, "
           f"first_value({col} IGNORE NULLS) {frame})")
    rejected = _bad(col) if col == "ship_name" else f"({col} = 0 AND old <> 0)"
    return f"""SELECT window_start, ship_id, msg_seq, '{col}' AS attribute, CAST(old AS VARCHAR) AS old_value,
       CAST({col} AS VARCHAR) AS new_value, {rejected} AS rejected
FROM (SELECT *, {old} AS old FROM w)
WHERE {col} IS NOT NULL AND old IS NOT NULL AND CAST({col} AS VARCHAR) <> CAST(old AS VARCHAR)"""


ATTRIBUTE_CHANGES_SQL = f"""WITH {CLASSIFIED},
w AS (SELECT *, {_W} FROM valid)
""" + "\nUNION ALL\n".join(_change(c) for c in ("ship_name", "ship_type", "dim_a", "dim_b", "dim_c", "dim_d",
                                                 "length", "width"))

TOP_UPDATERS_PER_WINDOW_SQL = f"""WITH {CLASSIFIED},
w AS (SELECT *, {_W} FROM valid),
s AS (SELECT window_start, ship_id, count(*) AS updates, min({_ORD}) AS first_key,
             arg_min_null(ship_name, {_ORD}) AS first_name FROM w GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY updates DESC, first_key) AS INT) AS rank
           FROM s)
SELECT window_start, rank, ship_id, updates, first_name FROM ranked WHERE rank <= 3"""

MESSAGE_TYPE_TOTALS_SQL = f"""WITH {CLASSIFIED}
SELECT message_type, count(*) AS messages, count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(DISTINCT ship_id) FILTER (WHERE reason IS NULL) AS ships
FROM r WHERE is_object AND has_type GROUP BY message_type"""

_TIMELY = ("w AS (SELECT *, " + _W + " FROM valid), "
           "timely AS (SELECT * FROM w WHERE timezone('UTC', received_at) <= window_start + INTERVAL 70 MINUTE)")

COLLECT_MESSAGES_SQL = f"""WITH {CLASSIFIED}, {_TIMELY},
g AS (SELECT window_start, ship_id, {", ".join(_merged(c, True) for c in _OTHER)} FROM timely GROUP BY ALL)
SELECT window_start, ship_id, {", ".join(_OTHER)} FROM g
WHERE ship_id IS NOT NULL AND length IS NOT NULL AND width IS NOT NULL AND ship_type IS NOT NULL
  AND ship_heading IS NOT NULL AND ship_speed IS NOT NULL AND length <> 0 AND width <> 0 AND ship_type <> 0"""

STREAM_PROGRESS_SQL = f"""WITH {CLASSIFIED},
v AS (SELECT ship_id, {q.floor15("timezone('UTC', received_at)", 1)} AS tick,
             {q.floor15("timezone('UTC', received_at)", 10)} AS period FROM valid),
t AS (SELECT DISTINCT tick, period FROM v)
SELECT t.tick, t.period AS period_start,
       (SELECT count(*) FROM v WHERE v.period = t.period AND v.tick <= t.tick) AS updates,
       (SELECT count(DISTINCT ship_id) FROM v WHERE v.period = t.period AND v.tick <= t.tick) AS ships
FROM t"""
