"""Reusable DuckDB SQL fragments for the reference queries that test the jobs.

The reference SQL restates each query's definition a different way from the
Spark plan (as-of joins, EXISTS tests, plain window lags), so that agreement
between the two is evidence that both are right.
"""

from __future__ import annotations

from bascule.constants import APPROACH_POLYGON, BRIDGE_LAT, BRIDGE_LON, EARTH_RADIUS_M

_AIS = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.(\d{1,9}))? ([+-])(\d{2})(\d{2})$"


def ais_time(col: str) -> str:
    """DuckDB expression parsing AIS time text to a naive UTC timestamp."""
    s = f"regexp_replace({col}, ' UTC$', '')"

    def g(i: int) -> str:
        return f"regexp_extract({s}, '{_AIS}', {i})"
    base = f"try_strptime({g(1)}, '%Y-%m-%d %H:%M:%S')"
    frac = f"CAST(rpad(substr({g(3)}, 1, 6), 6, '0') AS BIGINT)"
    offset = f"(CASE WHEN {g(4)} = '-' THEN -1 ELSE 1 END) * (CAST({g(5)} AS BIGINT) * 60 + CAST({g(6)} AS BIGINT))"
    return (f"(CASE WHEN regexp_matches({s}, '{_AIS}') AND CAST(substr({g(1)}, 1, 4) AS INT) BETWEEN 1678 AND 2261 "
            f"THEN {base} + to_microseconds(CASE WHEN {g(3)} = '' THEN 0 ELSE {frac} END) "
            f"- to_minutes({offset}) END)")


def local_time(col: str, zone: str) -> str:
    """DuckDB expression reading 'yyyy-MM-dd HH:mm:ss' wall-clock text in ``zone`` as naive UTC."""
    return (f"(CASE WHEN regexp_matches({col}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') "
            f"THEN timezone('UTC', timezone('{zone}', try_strptime({col}, '%Y-%m-%d %H:%M:%S'))) END)")


def floor15(col: str, minutes: int = 15) -> str:
    return f"time_bucket(INTERVAL '{minutes} minutes', {col})"


def inside_convex(lon: str = "longitude", lat: str = "latitude") -> str:
    """Strictly inside the clockwise convex approach polygon: right of every edge."""
    parts = []
    n = len(APPROACH_POLYGON)
    for i in range(n):
        x1, y1 = APPROACH_POLYGON[i]
        x2, y2 = APPROACH_POLYGON[(i + 1) % n]
        parts.append(f"(({x2!r} - {x1!r}) * ({lat} - {y1!r}) - ({y2!r} - {y1!r}) * ({lon} - {x1!r})) < 0")
    return "(" + " AND ".join(parts) + ")"


def bearing(lat: str = "latitude", lon: str = "longitude") -> str:
    la, lo, la0, lo0 = f"radians({lat})", f"radians({lon})", f"radians({BRIDGE_LAT!r})", f"radians({BRIDGE_LON!r})"
    return (f"degrees(atan2(cos({la0}) * sin({lo0} - {lo}), "
            f"cos({la}) * sin({la0}) - sin({la}) * cos({la0}) * cos({lo0} - {lo})))")


def distance(lat: str = "latitude", lon: str = "longitude", legacy: bool = False) -> str:
    la, lo, la0, lo0 = f"radians({lat})", f"radians({lon})", f"radians({BRIDGE_LAT!r})", f"radians({BRIDGE_LON!r})"
    if legacy:
        a = f"(pow(sin(({lo0} - {lo}) / 2), 2) + cos({la}) * cos({lo}) * pow(sin(({la0} - {la}) / 2), 2))"
    else:
        a = f"(pow(sin(({la0} - {la}) / 2), 2) + cos({la}) * cos({la0}) * pow(sin(({lo0} - {lo}) / 2), 2))"
    return f"({EARTH_RADIUS_M!r} * 2 * atan2(sqrt({a}), sqrt(1 - {a})))"


def heads(heading: str = "ship_heading", bearing_expr: str = "bearing_deg", legacy: bool = False) -> str:
    if legacy:
        return f"coalesce(abs({heading} - {bearing_expr}) <= 10, false)"
    diff = f"({heading} - {bearing_expr} + 180)"
    wrapped = f"({diff} - 360 * floor({diff} / 360))"
    return f"coalesce({heading} <> 511 AND abs({wrapped} - 180) <= 10, false)"


def flags(legacy: bool = False) -> str:
    """Select-list fragment of the four flags over columns bearing_deg and distance_m."""
    return (f"{heads(legacy=legacy)} AS heads_to_bridge, "
            "coalesce(ship_speed > 0, false) AS is_moving, "
            "coalesce(distance_m < 1000, false) AS is_closer_than_1km, "
            "coalesce(ship_type BETWEEN 70 AND 79 OR ship_type BETWEEN 80 AND 88 OR ship_type = 36, false) "
            "AS larger_ship_type")
