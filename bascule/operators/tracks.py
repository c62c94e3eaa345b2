"""Per-ship track operators: event times, geometry flags, resampling.

The resampler is the heart of the feature table.  It puts each ship's
irregular reports on a regular grid without any per-ship Python loop:
a window over (ship, time slice) finds every report's neighbour, and each
report then owns a contiguous run of grid times that ``explode`` emits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bascule.constants import (APPROACH_POLYGON, BRIDGE_LAT, BRIDGE_LON, GRID_MINUTES,
                               HEADING_TOLERANCE_DEG, NEAR_RADIUS_M)
from bascule.functions.geo import (bearing_deg, box_predicate, distance_m, heads_towards, polygon_bounds,
                                   strictly_inside)
from bascule.functions.time import ceil_to_grid, floor_to_grid, minutes, parse_ais_time

# Columns a grid row carries from the report it was filled from.
TRACK_VALUES = ("latitude", "longitude", "length", "width", "ship_type", "ship_heading", "ship_speed")


def with_event_time(df: DataFrame, text_col: str = "time", out_col: str = "event_time") -> DataFrame:
    """Add the parsed UTC instant of the raw AIS time text (null when it does not parse)."""
    return df.withColumn(out_col, parse_ais_time(text_col))


def parsed_positions(df: DataFrame) -> DataFrame:
    """Positions with a parseable time only, each with its ``event_time``."""
    return with_event_time(df).where(F.col("event_time").isNotNull())


def inside_approach(polygon=APPROACH_POLYGON) -> Column:
    """Whether a row's position lies strictly inside the approach polygon."""
    return strictly_inside(F.col("longitude"), F.col("latitude"), polygon)


def geofence_filter(df: DataFrame, polygon=APPROACH_POLYGON) -> DataFrame:
    """Rows whose (longitude, latitude) lies strictly inside ``polygon``.

    The polygon's bounding box is stated as a separate range filter, which
    reaches the Parquet scan; the exact test runs on what remains.
    """
    return df.where(box_predicate("latitude", "longitude", polygon_bounds(polygon))
                    & inside_approach(polygon))


def geometry_columns(lat: str = "latitude", lon: str = "longitude",
                     heading: str = "ship_heading", legacy: bool = False,
                     target: tuple[float, float] = (BRIDGE_LAT, BRIDGE_LON)) -> dict[str, Column]:
    """Bearing and distance to the bridge, as named columns."""
    bearing = bearing_deg(lat, lon, *target)
    return {
        "bearing_deg": bearing,
        "distance_m": distance_m(lat, lon, *target, legacy=legacy),
    }


def flag_columns(legacy: bool = False, bearing: Column | None = None,
                 distance: Column | None = None,
                 radius_m: float = NEAR_RADIUS_M,
                 tolerance: float = HEADING_TOLERANCE_DEG) -> dict[str, Column]:
    """The four flags behind the traffic measures; null inputs give false.

    ``larger_ship_type`` covers AIS types 70-79 (cargo), 80-88 (tanker) and
    36 (sailing); 89 is deliberately left out.
    """
    geo = geometry_columns(legacy=legacy)
    bearing = geo["bearing_deg"] if bearing is None else bearing
    distance = geo["distance_m"] if distance is None else distance
    speed = F.col("ship_speed")
    ship_type = F.col("ship_type")
    return {
        "heads_to_bridge": heads_towards(F.col("ship_heading"), bearing, tolerance, legacy=legacy),
        "is_moving": F.coalesce(speed > 0, F.lit(False)),
        "is_closer_than_1km": F.coalesce(distance < radius_m, F.lit(False)),
        "larger_ship_type": F.coalesce(ship_type.between(70, 79) | ship_type.between(80, 88)
                                       | (ship_type == 36), F.lit(False)),
    }


def bridge_geometry(df: DataFrame, legacy: bool = False) -> DataFrame:
    """Per position: bearing and distance to the bridge plus the four flags."""
    geo = geometry_columns(legacy=legacy)
    with_geo = df.withColumns(geo)
    flags = flag_columns(legacy=legacy, bearing=F.col("bearing_deg"), distance=F.col("distance_m"))
    return with_geo.withColumns(flags)


def resample(df: DataFrame, key: str = "ship_id", step_minutes: int = GRID_MINUTES,
             fill: str = "next", keep: Column | None = None,
             values=TRACK_VALUES, slice_minutes: int = 1440) -> DataFrame:
    """Put each ship's reports on a regular grid of ``step_minutes``.

    Input rows need a non-null ``event_time`` and the raw ``time`` text.
    Reports of one ship with equal ``event_time`` collapse to the one with the
    greatest raw text.  Each ship's grid runs from the floor of its first
    report to the floor of its last.

    ``fill="next"``: a grid time takes the first report at or after it, however
    long the gap, so a report whose predecessor lies in bucket p fills the
    grid times after p up to its own bucket.  ``fill="previous"``: a grid
    time takes the last report at or before it; grid times before the first
    report are omitted.

    ``keep`` is a predicate on the report (e.g. inside the approach polygon);
    a report failing it lends its values to no grid time, and no other report
    stands in for it.

    Skew: work is partitioned by (ship, time slice), not by ship alone, so a
    ship sending a large share of all reports is spread over many tasks.  A
    small per-slice summary carries each slice's neighbour across slice
    borders.  ``slice_minutes`` must be a multiple of ``step_minutes``.
    """
    if fill not in ("next", "previous"):
        raise ValueError("fill must be 'next' or 'previous'")
    if slice_minutes % step_minutes:
        raise ValueError("slice_minutes must be a multiple of step_minutes")
    step = minutes(step_minutes)
    cols = [key, "event_time", "time", *values]
    rows = df.select(*cols).withColumn("_slice", floor_to_grid("event_time", slice_minutes))
    within = Window.partitionBy(key, "_slice").orderBy("event_time", "time")

    # One report per (ship, event_time): the last in raw-text order.
    rows = (rows.withColumn("_next_same", F.lead("event_time").over(within))
                .where(F.col("_next_same").isNull() | (F.col("_next_same") != F.col("event_time")))
                .drop("_next_same"))

    # Neighbours across slice borders, from a per-(ship, slice) summary.
    across = Window.partitionBy(key).orderBy("_slice")
    borders = (rows.groupBy(key, "_slice")
                   .agg(F.min("event_time").alias("_first"), F.max("event_time").alias("_last"))
                   .select(key, "_slice",
                           F.lag("_last").over(across).alias("_carry_prev"),
                           F.lead("_first").over(across).alias("_carry_next")))
    rows = rows.join(borders, on=[key, "_slice"], how="inner")

    t = F.col("event_time")
    if fill == "next":
        prev = F.coalesce(F.lag("event_time").over(within), F.col("_carry_prev"))
        start = F.when(prev.isNull(), floor_to_grid(t, step_minutes)) \
                 .otherwise(floor_to_grid(prev, step_minutes) + step)
        end = floor_to_grid(t, step_minutes)
    else:
        nxt = F.coalesce(F.lead("event_time").over(within), F.col("_carry_next"))
        start = ceil_to_grid(t, step_minutes)
        end = F.when(nxt.isNull(), floor_to_grid(t, step_minutes)) \
               .otherwise(ceil_to_grid(nxt, step_minutes) - step)
    rows = rows.withColumns({"_start": start, "_end": end})
    if keep is not None:
        rows = rows.where(keep)
    rows = rows.where(F.col("_start") <= F.col("_end"))
    grid = F.explode(F.sequence(F.col("_start"), F.col("_end"), step))
    return rows.select(grid.alias("grid_time"), key, F.col("event_time").alias("source_time"), *values)
