"""A register of ships: the period in which each name, type and size held."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bascule.functions.time import floor_to_grid
from bascule.operators.merge import invalid_update
from bascule.operators.tracks import parsed_positions

REGISTERED = ("ship_name", "ship_type", "length", "width")


def _joined_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Neighbouring runs (valid_from, last_seen, reports) of the same value become one."""
    order = Window.partitionBy(*keys).orderBy("valid_from")
    changed = F.lag("value").over(order).eqNullSafe(F.col("value"))
    numbered = runs.withColumn("_new", (~changed).cast("int")).withColumn("_run", F.sum("_new").over(order))
    return numbered.groupBy(*keys, "_run").agg(
        F.first("value").alias("value"), F.min("valid_from").alias("valid_from"), F.max("last_seen").alias("last_seen"),
        F.sum("reports").alias("reports")).drop("_run")


def ship_register(*snapshots: DataFrame) -> DataFrame:
    """One row for each unbroken run of equal values of a ship's attribute, over all ``snapshots``.

    Snapshots are dated by their ``time`` text.  Values that may not replace an
    earlier one (see :func:`bascule.operators.merge.invalid_update`) are left out;
    of several at one moment the greatest counts.  ``valid_to`` is when the next
    value begins, null for the current one.

    Runs are formed within a day first and then joined across days, so what a
    busy ship brings together is a few rows a day.
    """
    def values(rows: DataFrame) -> DataFrame:
        name = F.regexp_replace("ship_name", r"(?U)^\s+|\s+$", "")
        kinds = [F.struct(F.lit(c).alias("attribute"),
                          F.when(~invalid_update(c, F.col(c)), F.lit(0) if c == "ship_name" else F.col(c)).alias("number"),
                          (name if c == "ship_name" else F.col(c).cast("string")).alias("value")) for c in REGISTERED]
        return (parsed_positions(rows.select("ship_id", "time", *REGISTERED))
                .select("ship_id", F.col("event_time").alias("valid_from"), F.inline(F.array(*kinds))).where("number is not null"))

    every = values(snapshots[0])
    for more in snapshots[1:]:
        every = every.union(values(more))
    moments = (every.groupBy("ship_id", "attribute", "valid_from").agg(F.max(F.struct("number", "value")).alias("best"))
               .select("ship_id", "attribute", "valid_from", F.col("best.value").alias("value"), F.col("valid_from").alias("last_seen"),
                       F.lit(1).alias("reports"), floor_to_grid("valid_from", 1440).alias("_day")))
    runs = _joined_runs(_joined_runs(moments, ["ship_id", "attribute", "_day"]), ["ship_id", "attribute"])
    following = F.lead("valid_from").over(Window.partitionBy("ship_id", "attribute").orderBy("valid_from"))
    return runs.select("ship_id", "attribute", "value", "valid_from", "last_seen", following.alias("valid_to"), "reports")
