"""Ship paths by day, without the points that a map can do without."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kept_points(x: np.ndarray, y: np.ndarray, tolerance: float) -> list[int]:
    """The points of a path that remain, by place.

    The ends stay.  Between two kept neighbours the point farthest from the
    segment that joins them stays too if it is farther away than ``tolerance``,
    the earliest on ties; this repeats until there is none.
    """
    kept, open_ = {0, len(x) - 1}, [(0, len(x) - 1)]
    while open_:
        a, b = open_.pop()
        if b - a < 2:
            continue
        dx, dy = x[b] - x[a], y[b] - y[a]
        px, py = x[a + 1:b] - x[a], y[a + 1:b] - y[a]
        length = dx * dx + dy * dy
        along = np.clip((px * dx + py * dy) / length, 0, 1) if length else np.zeros(len(px))
        away = np.hypot(px - along * dx, py - along * dy)
        far = int(away.argmax())
        if away[far] > tolerance:
            middle = a + 1 + far
            kept.add(middle)
            open_ += [(a, middle), (middle, b)]
    return sorted(kept)


def simplified_tracks(rows: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """One path for each ship and UTC day: n_points before, and the kept (lon, lat) points in order.

    ``rows`` are distinct archive rows with their ``event_time``.  Positions that
    are null or not finite are left out, and a single point has no path.  Each
    group holds one ship's day, however long its history is.
    """
    @F.pandas_udf("array<int>")
    def kept(lon: pd.Series, lat: pd.Series) -> pd.Series:
        return pd.Series([kept_points(np.asarray(x), np.asarray(y), tolerance) for x, y in zip(lon, lat)])

    finite = " and ".join(f"{c} is not null and not isnan({c}) and abs({c}) < double('infinity')" for c in ("longitude", "latitude"))
    point = F.struct("event_time", "time", F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
    days = (rows.where(finite).groupBy("ship_id", F.to_date("event_time").alias("day"))
            .agg(F.sort_array(F.collect_list(point)).alias("points")))
    places = F.transform(kept("points.lon", "points.lat"), lambda i: F.struct(
        F.col("points")[i]["lon"].alias("lon"), F.col("points")[i]["lat"].alias("lat")))
    return days.select("ship_id", "day", F.size("points").cast("long").alias("n_points"),
                       F.when(F.size("points") > 1, places).alias("path"))
