"""Planar and spherical geometry as column expressions.

Bearing and distance to a fixed target, heading tests, box and polygon
containment.  They replace per-row geometry-library calls with arithmetic
Catalyst can fold and code-generate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from bascule.constants import EARTH_RADIUS_M, HEADING_TOLERANCE_DEG, UNKNOWN_HEADING


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bearing_deg(lat: str | Column, lon: str | Column, lat0: float, lon0: float) -> Column:
    """Initial great-circle bearing from the boat towards the target, in [-180, 180]."""
    la, lo = F.radians(_col(lat)), F.radians(_col(lon))
    la0, lo0 = F.radians(F.lit(lat0)), F.radians(F.lit(lon0))
    dlon = lo0 - lo
    y = F.cos(la0) * F.sin(dlon)
    x = F.cos(la) * F.sin(la0) - F.sin(la) * F.cos(la0) * F.cos(dlon)
    return F.degrees(F.atan2(y, x))


def distance_m(lat: str | Column, lon: str | Column, lat0: float, lon0: float,
               legacy: bool = False) -> Column:
    """Haversine distance in metres from the boat to the target.

    ``legacy=True`` reproduces the legacy variant, which
    swaps the two deltas and takes the boat's longitude as a latitude.
    """
    la, lo = F.radians(_col(lat)), F.radians(_col(lon))
    la0, lo0 = F.radians(F.lit(lat0)), F.radians(F.lit(lon0))
    dlat, dlon = la0 - la, lo0 - lo
    if legacy:
        a = F.pow(F.sin(dlon / 2), 2) + F.cos(la) * F.cos(lo) * F.pow(F.sin(dlat / 2), 2)
    else:
        a = F.pow(F.sin(dlat / 2), 2) + F.cos(la) * F.cos(la0) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(EARTH_RADIUS_M) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def heads_towards(heading: str | Column, bearing: str | Column,
                  tolerance: float = HEADING_TOLERANCE_DEG, legacy: bool = False) -> Column:
    """Whether a 0-359 heading points within ``tolerance`` degrees of a bearing.

    The default wraps the difference onto [-180, 180) and treats heading 511
    ("not available") as not heading anywhere.  ``legacy=True`` compares the
    raw numbers without wrapping (the legacy test).  Null
    inputs give false.
    """
    h, b = _col(heading), _col(bearing)
    if legacy:
        test = F.abs(h - b) <= tolerance
    else:
        test = (h != UNKNOWN_HEADING) & (F.abs(F.pmod(h - b + 180, F.lit(360.0)) - 180) <= tolerance)
    return F.coalesce(test, F.lit(False))


def box_predicate(lat: str | Column, lon: str | Column, box: Sequence[float]) -> Column:
    """Inclusive latitude/longitude box ``(lat_a, lat_b, lon_a, lon_b)`` as a filter.

    Corners may come in either order.  Plain range comparisons, so a filter
    on it reaches the Parquet scan and skips row groups by their statistics;
    null coordinates give null, which a filter drops.
    """
    la1, la2, lo1, lo2 = box
    return (_col(lat).between(min(la1, la2), max(la1, la2))
            & _col(lon).between(min(lo1, lo2), max(lo1, lo2)))


def in_box(lat: str | Column, lon: str | Column, box: Sequence[float]) -> Column:
    """The box test as a boolean value: null coordinates are outside (false)."""
    return F.coalesce(box_predicate(lat, lon, box), F.lit(False))


def polygon_bounds(polygon: Sequence[tuple[float, float]]) -> tuple[float, float, float, float]:
    """The polygon's bounding box as ``(lat_min, lat_max, lon_min, lon_max)``."""
    xs = [p[0] for p in polygon]
    ys = [p[1] for p in polygon]
    return min(ys), max(ys), min(xs), max(xs)


def strictly_inside(lon: str | Column, lat: str | Column,
                    polygon: Sequence[tuple[float, float]]) -> Column:
    """Whether (lon, lat) lies strictly inside a simple polygon of (x, y) vertices.

    Even-odd ray casting decides inside against outside; a point on an edge
    or a vertex counts as outside.  A bounding-box test comes first so most
    far-away points cost two comparisons.  Null coordinates are outside.
    """
    x, y = _col(lon), _col(lat)
    xs = [p[0] for p in polygon]
    ys = [p[1] for p in polygon]
    crossings = []
    on_edge = []
    n = len(polygon)
    for i in range(n):
        x1, y1 = polygon[i]
        x2, y2 = polygon[(i + 1) % n]
        straddles = (y > y1) != (y > y2)
        if y1 != y2:
            x_cross = F.lit(x2 - x1) * (y - y1) / F.lit(y2 - y1) + x1
            crossings.append(F.when(straddles & (x < x_cross), 1).otherwise(0))
        cross = F.lit(x2 - x1) * (y - y1) - F.lit(y2 - y1) * (x - x1)
        on_edge.append((cross == 0)
                       & x.between(min(x1, x2), max(x1, x2))
                       & y.between(min(y1, y2), max(y1, y2)))
    odd = F.pmod(sum(crossings[1:], crossings[0]), F.lit(2)) == 1
    edge = on_edge[0]
    for e in on_edge[1:]:
        edge = edge | e
    in_bounds = x.between(min(xs), max(xs)) & y.between(min(ys), max(ys))
    return F.coalesce(in_bounds & odd & ~edge, F.lit(False))
