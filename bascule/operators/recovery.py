"""Completing ship snapshots that lack type or size with what the ship sent earlier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bascule.functions.time import floor_to_grid
from bascule.operators.merge import GUARDED_ZERO, with_window
from bascule.operators.tracks import parsed_positions
from bascule.schemas import VESSEL_COLUMNS

#: The columns that a ship sends seldom and that rarely change; 0 stands for unknown.
STATIC_COLUMNS = GUARDED_ZERO
REQUIRED = ("length", "width", "ship_type")


def _known(name: str) -> Column:
    return F.when(F.col(name) != 0, F.col(name))


def recover_snapshots(merged: DataFrame, archive: DataFrame) -> DataFrame:
    """Incomplete snapshots with heading and speed whose type and size follow from earlier windows.

    ``merged`` has one row for each window and ship, ``archive`` the snapshots
    kept before.  Each unknown static value, by itself, takes the ship's latest
    known one from an earlier window, the largest if that window has several.
    Returned are those that then have a type, a length and a width.

    Values are carried forward within a day, and from day to day by a summary
    with one row for each ship and day, so no ship's history meets in one task.
    """
    sources = [rows.groupBy("window_start", "ship_id").agg(*[F.max(_known(c)).alias(c) for c in STATIC_COLUMNS])
               for rows in (merged, with_window(parsed_positions(archive)))]
    known = (sources[0].unionByName(sources[1]).groupBy("window_start", "ship_id")
             .agg(*[F.max(c).alias(c) for c in STATIC_COLUMNS]).withColumn("_day", floor_to_grid("window_start", 1440)))
    earlier = Window.partitionBy("ship_id", "_day").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    days_before = Window.partitionBy("ship_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (known.groupBy("ship_id", "_day")
               .agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("window_start"))).alias(c) for c in STATIC_COLUMNS])
               .select("ship_id", "_day", *[F.last(c, ignorenulls=True).over(days_before).alias(f"_before_{c}") for c in STATIC_COLUMNS]))
    history = (known.select("window_start", "ship_id", "_day",
                            *[F.last(c, ignorenulls=True).over(earlier).alias(f"_today_{c}") for c in STATIC_COLUMNS])
               .join(carried, ["ship_id", "_day"])
               .select("window_start", "ship_id", *[F.coalesce(f"_today_{c}", f"_before_{c}").alias(f"_old_{c}") for c in STATIC_COLUMNS]))
    lacking = merged.where("not is_complete and ship_heading is not null and ship_speed is not null")
    filled = lacking.join(history, ["window_start", "ship_id"]).withColumns(
        {c: F.coalesce(_known(c), F.col(f"_old_{c}"), F.col(c)) for c in STATIC_COLUMNS})
    return filled.where(" and ".join(f"{c} <> 0" for c in REQUIRED)).select("window_start", *VESSEL_COLUMNS)
