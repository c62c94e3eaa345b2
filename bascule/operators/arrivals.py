"""Ships due at the bridge by dead reckoning: distance over speed, without a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bascule.constants import GRID_MINUTES, HORIZON_MINUTES
from bascule.functions.time import ceil_to_grid, floor_to_grid, minutes
from bascule.operators.buckets import add_label, grid_spine
from bascule.operators.tracks import bridge_geometry, parsed_positions

UNKNOWN_SPEED = 102.3
METRES_PER_NAUTICAL_MILE = 1852


def reports_until_next(reports: DataFrame, key: str = "ship_id") -> DataFrame:
    """One report for each ship and moment, with ``valid_until``, the ship's next report; null for its last.

    Of reports of the same moment the one with the greatest time text stays.
    Ships are handled day by day; a small table of first reports carries the
    next report across days without one.
    """
    dated = reports.withColumn("_day", floor_to_grid("event_time", 1440))
    within = Window.partitionBy(key, "_day").orderBy("event_time", "time")
    across = Window.partitionBy(key).orderBy("_day")
    first_later = (dated.groupBy(key, "_day").agg(F.min("event_time").alias("_first"))
                   .select(key, "_day", F.lead("_first").over(across).alias("_later")))
    following = F.lead("event_time").over(within)
    return (dated.withColumn("_next", following).where("_next is null or _next <> event_time")
            .join(first_later, [key, "_day"]).withColumn("valid_until", F.coalesce("_next", "_later"))
            .drop("_day", "_next", "_later"))


def arrivals_due(vessel: DataFrame, openings: DataFrame, step_minutes: int = GRID_MINUTES,
                 horizon_minutes: int = HORIZON_MINUTES) -> DataFrame:
    """For every grid time, the approaching ships that arrive within the horizon, and whether the bridge opens in it.

    A ship stands for its latest report.  A report gives one arrival time and
    counts from the moment it was sent until the next one, so it belongs to two
    or three grid times at most, which it is copied to: no report meets a range of
    times in a join.
    """
    reports = parsed_positions(vessel).where("latitude is not null and longitude is not null").select(
        "ship_id", "event_time", "time", "latitude", "longitude", "ship_type", "ship_heading", "ship_speed")
    span = reports.agg(floor_to_grid(F.min("event_time"), step_minutes).alias("lo"),
                       floor_to_grid(F.max("event_time"), step_minutes).alias("hi"))
    approaching = bridge_geometry(reports_until_next(reports)).where(
        F.col("is_moving") & F.col("heads_to_bridge") & (F.col("ship_speed") != UNKNOWN_SPEED))
    seconds = F.col("distance_m") / (F.col("ship_speed") * METRES_PER_NAUTICAL_MILE / 3600)
    arrival = F.date_trunc("second", F.timestamp_micros(F.unix_micros("event_time") + (seconds * 1_000_000).cast("long")))
    timed = approaching.withColumn("arrival", arrival).withColumns({
        "_from": F.greatest(ceil_to_grid("event_time", step_minutes),
                            ceil_to_grid(F.col("arrival") - minutes(horizon_minutes), step_minutes)),
        "_to": floor_to_grid("arrival", step_minutes)}).where("_from <= _to")
    due = (timed.select("ship_id", "arrival", "larger_ship_type", "valid_until",
                        F.explode(F.sequence("_from", "_to", minutes(step_minutes))).alias("time"))
           .where("valid_until is null or time < valid_until")
           .groupBy("time").agg(F.count("*").alias("ships_due"), F.count_if("larger_ship_type").alias("large_ships_due"),
                                F.min(F.struct("arrival", "ship_id")).alias("first")))
    times = add_label(grid_spine(span, step_minutes), openings, step_minutes, horizon_minutes)
    return times.join(due, "time", "left").select(
        "time", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("ships_due", "large_ships_due")],
        F.col("first.arrival").alias("first_arrival"), F.col("first.ship_id").alias("first_ship_id"), "bridge_status")
