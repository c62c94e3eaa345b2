"""Bucket operators: traffic measures per grid time, dense grids, lags, labels.

Bucket tables hold one row per 15 minutes, so they stay small whatever the
number of ships.  Lags are still computed as a shifted equi-join (each
bucket row is copied to the 1..n later times that read it) rather than a
global ``lag`` window, so they run in parallel; only gap filling orders the
occupied buckets in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bascule.constants import GRID_MINUTES, HORIZON_MINUTES, LABEL, MEASURES, N_LAGS
from bascule.functions.time import ceil_to_grid, floor_to_grid, minutes

COUNT_MEASURES = ("moving_boats_count", "unique_boats_count", "boats_moving_towards_bridge_count",
                  "boats_closer_than_1km", "larger_ship_count")


def bucket_measures(flagged: DataFrame, time_col: str = "grid_time") -> DataFrame:
    """Seven traffic measures per occupied grid time.

    Input: one row per (ship, grid time) with the four flags, ``width`` and
    ``length``.  Because a ship appears at most once per grid time, the
    number of distinct ships equals the row count, which avoids a
    distinct aggregate (and its extra shuffle).
    """
    return (flagged.groupBy(F.col(time_col).alias("time"))
                   .agg(F.count_if("is_moving").alias("moving_boats_count"),
                        F.count(F.lit(1)).alias("unique_boats_count"),
                        F.count_if("heads_to_bridge").alias("boats_moving_towards_bridge_count"),
                        F.avg("width").alias("average_width"),
                        F.avg("length").alias("average_length"),
                        F.count_if("is_closer_than_1km").alias("boats_closer_than_1km"),
                        F.count_if("larger_ship_type").alias("larger_ship_count")))


def grid_spine(lo_hi: DataFrame, step_minutes: int = GRID_MINUTES) -> DataFrame:
    """Every grid time from ``lo`` to ``hi`` (inclusive) of a one-row frame.

    Days are generated first and each day expanded into its grid times, so
    no single array grows with the length of the time span.
    """
    day = minutes(1440)
    step = minutes(step_minutes)
    days = (lo_hi.where(F.col("lo").isNotNull() & (F.col("lo") <= F.col("hi")))
                 .select("lo", "hi", F.explode(F.sequence(floor_to_grid("lo", 1440),
                                                          floor_to_grid("hi", 1440), day)).alias("_day")))
    first = F.greatest(ceil_to_grid("_day", step_minutes), F.col("lo"))
    last = F.least(F.col("_day") + day - step, F.col("hi"))
    return (days.where(first <= last)
                .select(F.explode(F.sequence(first, last, step)).alias("time")))


def dense_buckets(measures: DataFrame, step_minutes: int = GRID_MINUTES) -> DataFrame:
    """Every grid time from the first to the last bucket; empty ones get counts 0, null means.

    Each occupied bucket emits itself and the empty grid times up to the next
    occupied one, found with ``lead`` over time.  That window has no
    partition key, but its input holds one row per occupied 15-minute
    bucket (at most 96 a day, whatever the traffic), and it lets the
    measures be read once instead of once for the bounds and once for a join.
    """
    step = minutes(step_minutes)
    nxt = F.lead("time").over(Window.orderBy("time"))
    with_next = measures.withColumn("_next", nxt)
    gap_end = F.coalesce(F.col("_next") - step, F.col("time"))
    filled = with_next.select("*", F.explode(F.sequence(F.col("time"), gap_end, step)).alias("_t"))
    occupied = F.col("_t") == F.col("time")
    return filled.select(F.col("_t").alias("time"),
                         *[F.when(occupied, F.col(m)).otherwise(F.lit(0) if m in COUNT_MEASURES else None)
                           .alias(m) for m in MEASURES])


def lag_features(dense: DataFrame, cols: Sequence[str] = MEASURES, n: int = N_LAGS,
                 step_minutes: int = GRID_MINUTES, keep: Sequence[str] = ()) -> DataFrame:
    """Add ``<col>_lag1..n``: the value of ``col`` 1..n grid steps earlier.

    ``dense`` must hold every grid time between its first and last (so a lag
    by rows equals a lag by time).  A lag reaching before the first row is
    null.  Computed as a shifted equi-join: each row is copied to the n
    later times that read it, then one aggregation per target time gathers
    them.  This is a hash shuffle on time, fully parallel, where a global
    window would run in a single task.  Output order: time, ``keep``, the
    columns, then the lags column by column.
    """
    k = F.col("_k")
    shifted = dense.select("time", *keep, *cols, F.explode(F.sequence(F.lit(0), F.lit(n))).alias("_k"))
    shifted = shifted.withColumn("_target", F.col("time") + F.make_dt_interval(
        F.lit(0), F.lit(0), k * step_minutes))
    aggs = [F.max(F.when(k == 0, F.lit(1))).alias("_present")]
    aggs += [F.max(F.when(k == 0, F.col(c))).alias(c) for c in (*keep, *cols)]
    aggs += [F.max(F.when(k == i, F.col(c))).alias(f"{c}_lag{i}") for c in cols for i in range(1, n + 1)]
    out = shifted.groupBy(F.col("_target").alias("time")).agg(*aggs)
    return out.where(F.col("_present").isNotNull()).drop("_present")


def opening_times(events: DataFrame) -> DataFrame:
    """Instants at which the bridge opened (state 1, parsed time).

    Repeated events are not removed here: every consumer reduces the
    openings to distinct grid times, which absorbs the copies in one shuffle.
    """
    return (events.where((F.col("state") == 1) & F.col("event_time").isNotNull())
                  .select("event_time"))


def labelled_times(openings: DataFrame, step_minutes: int = GRID_MINUTES,
                   horizon_minutes: int = HORIZON_MINUTES) -> DataFrame:
    """Grid times t with an opening in the closed range [t, t + horizon].

    Each opening e labels the grid times from ceil(e - horizon) to floor(e),
    two or three of them, so the range test becomes an equi-join key instead
    of a nested-loop join of buckets against events.
    """
    e = F.col("event_time")
    first = ceil_to_grid(e - minutes(horizon_minutes), step_minutes)
    last = floor_to_grid(e, step_minutes)
    return (openings.select(F.explode(F.sequence(first, last, minutes(step_minutes))).alias("time"))
                    .distinct())


def horizon_labels(openings: DataFrame, step_minutes: int = GRID_MINUTES,
                   horizon_minutes: int = HORIZON_MINUTES) -> DataFrame:
    """Label every grid time from floor(first opening) - horizon to floor(last opening)."""
    lo_hi = openings.agg(
        (floor_to_grid(F.min("event_time"), step_minutes) - minutes(horizon_minutes)).alias("lo"),
        floor_to_grid(F.max("event_time"), step_minutes).alias("hi"))
    spine = grid_spine(lo_hi, step_minutes)
    return add_label(spine, openings, step_minutes, horizon_minutes)


def add_label(frame: DataFrame, openings: DataFrame, step_minutes: int = GRID_MINUTES,
              horizon_minutes: int = HORIZON_MINUTES) -> DataFrame:
    """Add ``bridge_status``: 1 when an opening lies in [time, time + horizon], else 0."""
    positive = labelled_times(openings, step_minutes, horizon_minutes).withColumn("_pos", F.lit(1))
    return (frame.join(positive, on="time", how="left")
                 .withColumn(LABEL, F.coalesce(F.col("_pos"), F.lit(0)).cast("int"))
                 .drop("_pos"))
