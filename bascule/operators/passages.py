"""Ship passages through the approach polygon and the traffic behind each opening."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bascule.constants import BRIDGE_LAT, BRIDGE_LON, GRID_MINUTES, HORIZON_MINUTES
from bascule.functions.geo import distance_m
from bascule.functions.time import floor_to_grid, minutes
from bascule.operators.tracks import TRACK_VALUES, flag_columns, inside_approach, parsed_positions

# What AIS sends for a speed or heading that is not known.
UNKNOWN_SPEED, UNKNOWN_HEADING = 102.3, 511


def inside_reports(vessel: DataFrame) -> DataFrame:
    """Reports inside the approach polygon with the number of their ship's passage.

    A passage is a longest run of a ship's successive reports inside.
    ``entry_seen`` is false for a passage that begins with the ship's first
    report.  Runs are found within a day; what a ship did last before a day,
    and how often it had entered by then, comes from a row for each of its days.
    """
    rows = (parsed_positions(vessel).where("latitude is not null and longitude is not null")
            .groupBy("ship_id", "event_time").agg(F.max_by(F.struct("time", *TRACK_VALUES), "time").alias("r"))
            .select("ship_id", "event_time", "r.*").withColumn("_day", F.to_date("event_time"))
            .withColumn("_in", F.coalesce(inside_approach(), F.lit(False))))
    within = Window.partitionBy("ship_id", "_day").orderBy("event_time")
    by_day = Window.partitionBy("ship_id").orderBy("_day")
    last = (rows.groupBy("ship_id", "_day").agg(F.max_by("_in", "event_time").alias("_last"))
            .select("ship_id", "_day", F.lag("_last").over(by_day).alias("_earlier")))
    rows = (rows.withColumn("_before", F.lag("_in").over(within)).join(last, ["ship_id", "_day"])
            .withColumn("_before", F.coalesce("_before", "_earlier"))
            .withColumn("_entry", (F.col("_in") & ~F.coalesce("_before", F.lit(False))).cast("int")))
    entries = (rows.groupBy("ship_id", "_day").agg(F.sum("_entry").alias("_n"))
               .select("ship_id", "_day", (F.sum("_n").over(by_day) - F.col("_n")).alias("_offset")))
    return (rows.withColumn("_local", F.sum("_entry").over(within)).join(entries, ["ship_id", "_day"])
            .where("_in").withColumn("passage", F.col("_offset") + F.col("_local"))
            .withColumn("entry_seen", F.col("_before").isNotNull())
            .select("ship_id", "passage", "event_time", "entry_seen", *TRACK_VALUES))


def ship_passages(vessel: DataFrame) -> DataFrame:
    """One row per passage: first and last report inside, how many, and the closest distance to the bridge."""
    away = distance_m("latitude", "longitude", BRIDGE_LAT, BRIDGE_LON)
    return (inside_reports(vessel).groupBy("ship_id", "passage")
            .agg(F.min("event_time").alias("entered"), F.max("event_time").alias("last_inside"),
                 F.count("*").alias("reports"), F.min(away).alias("closest_m"),
                 F.max("length").alias("length"), F.max("ship_type").alias("ship_type"))
            .drop("passage"))


def passage_speeds(vessel: DataFrame, openings: DataFrame, after_minutes: int = HORIZON_MINUTES) -> DataFrame:
    """Speed and heading of each ship as it enters, and the first opening until ``after_minutes`` after it left.

    Passages meet ``openings`` (event_time) by day: a passage is copied to the
    days it touches, one or two as a rule, and each day has a short list of openings.
    """
    first = F.struct("event_time", "entry_seen", *TRACK_VALUES)
    found = (inside_reports(vessel).groupBy("ship_id", "passage")
             .agg(F.min_by(first, "event_time").alias("f"), F.max("event_time").alias("exit_time"))
             .select("ship_id", "f.*", "exit_time"))
    until = F.col("exit_time") + minutes(after_minutes)
    by_day = openings.groupBy(F.to_date("event_time").alias("_day")).agg(F.sort_array(F.collect_set("event_time")).alias("_openings"))
    near = F.filter("_openings", lambda t: t.between(F.col("event_time"), until))
    kept = [c for c in found.columns if c not in ("ship_id", "event_time")]
    met = (found.withColumn("_day", F.explode(F.sequence(F.to_date("event_time"), F.to_date(until))))
           .join(by_day, "_day", "left").groupBy("ship_id", "event_time")
           .agg(F.first(F.struct(*kept)).alias("p"), F.min(F.get(near, F.lit(0))).alias("opening_time"))
           .select("ship_id", "event_time", "p.*", "opening_time"))
    return (met.withColumns({"heads": flag_columns()["heads_to_bridge"]})
            .select("ship_id", F.col("event_time").alias("entry_time"), "exit_time", "entry_seen", "ship_type",
                    F.col("latitude").alias("entry_latitude"), F.col("longitude").alias("entry_longitude"),
                    F.when(F.col("ship_speed") != UNKNOWN_SPEED, F.col("ship_speed")).alias("entry_speed"),
                    F.when(F.col("ship_heading") != UNKNOWN_HEADING, F.col("ship_heading")).alias("entry_heading"),
                    F.col("heads").alias("towards_bridge"), "opening_time",
                    F.col("opening_time").isNotNull().alias("opened")))


def opening_traffic(openings: DataFrame, buckets: DataFrame, lead_minutes: int = 30,
                    step_minutes: int = GRID_MINUTES) -> DataFrame:
    """For each opening, the traffic in its own bucket and in the bucket ``lead_minutes`` before.

    ``openings`` has event_id and event_time; ``buckets`` is the dense bucket
    table, read once: an opening asks it for both times in one join.
    """
    names = {"unique_boats_count": ("now", "unique_boats_count"), "moving_boats_count": ("now", "moving_boats_count"),
             "boats_closer_than_1km": ("now", "boats_closer_than_1km"),
             "unique_boats_before": ("before", "unique_boats_count"),
             "boats_towards_before": ("before", "boats_moving_towards_bridge_count"),
             "larger_ships_before": ("before", "larger_ship_count")}
    own = floor_to_grid("event_time", step_minutes)
    wanted = openings.select("event_id", "event_time", own.alias("bucket_time"), F.explode(F.array(
        F.struct(F.lit("now").alias("role"), own.alias("time")),
        F.struct(F.lit("before").alias("role"), (own - minutes(lead_minutes)).alias("time")))).alias("w"))
    joined = wanted.select("*", "w.*").drop("w").join(buckets, "time", "left")
    return (joined.groupBy("event_id", "event_time", "bucket_time")
            .agg(*[F.max(F.when(F.col("role") == role, F.col(c))).alias(n) for n, (role, c) in names.items()]))
