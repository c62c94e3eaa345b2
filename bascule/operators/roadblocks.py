"""How long the open bridge blocks the road, by local weekday and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bascule.constants import BRIDGE_ZONE
from bascule.functions.time import floor_to_grid, minutes


def _hours(spans: DataFrame) -> DataFrame:
    """Divide spans (lo, hi) at full hours: (hour, seconds)."""
    cut = spans.where("lo <= hi").select("lo", "hi", F.explode(F.sequence(
        floor_to_grid("lo", 1440), floor_to_grid("hi", 1440), minutes(1440))).alias("_day"))
    cut = cut.select("lo", "hi", F.explode(F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.timestamp_seconds(
        F.unix_seconds("_day") + h * 3600))).alias("hour"))
    seconds = F.least(F.unix_seconds("hi"), F.unix_seconds("hour") + 3600) - F.greatest(F.unix_seconds("lo"), F.unix_seconds("hour"))
    return cut.withColumn("seconds", seconds).where("seconds > 0").select("hour", "seconds")


def road_blocked_hours(events: DataFrame, zone: str = BRIDGE_ZONE) -> DataFrame:
    """Openings, blocked and observed seconds for each of the 168 hours of the local week.

    ``events`` have an ``event_id``, an ``event_time`` and a ``state``.  An opening
    directly followed by a closing blocks the road in between; how long others
    last is unknown, and they add no time.  The zone's clock differs from UTC by
    whole hours, so an hour there is an hour of UTC.
    """
    moves = events.where("event_time is not null and state in (0, 1)").select("event_id", "event_time", "state")
    # one bridge makes a few dozen moves a day, so they can be put in order together
    order = Window.orderBy("event_time", "event_id")
    paired = moves.withColumns({"_next": F.lead("event_time").over(order), "_then": F.lead("state").over(order)})
    blocked = _hours(paired.where("state = 1 and _then = 0").select(F.col("event_time").alias("lo"), F.col("_next").alias("hi")))
    observed = _hours(moves.agg(F.min("event_time").alias("lo"), F.max("event_time").alias("hi")))
    opened = moves.where("state = 1").select(F.col("event_time").alias("hour"), F.lit(1).alias("n"))

    def by_hour(rows: DataFrame, value: str, name: str) -> DataFrame:
        local: Column = F.from_utc_timestamp("hour", zone)
        return (rows.groupBy((F.weekday(local) + 1).alias("weekday"), F.hour(local).alias("hour"))
                .agg(F.sum(value).cast("long").alias(name)))

    week = events.sparkSession.range(168).select((F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"),
                                                 (F.col("id") % 24).cast("int").alias("hour"))
    parts = [(opened, "n", "openings"), (blocked, "seconds", "blocked_seconds"), (observed, "seconds", "observed_seconds")]
    for rows, value, name in parts:
        week = week.join(by_hour(rows, value, name), ["weekday", "hour"], "left")
    week = week.fillna(0, [name for _, _, name in parts])
    return week.withColumn("blocked_share", F.when(F.col("observed_seconds") > 0, F.col("blocked_seconds") / F.col("observed_seconds")))
