"""Consolidation of valid messages into one snapshot per ship and window.

The collector's per-message fold ("accept the first value, then let only
valid values overwrite") equals an ordinary aggregate: the last valid
non-null value in (event_time, msg_seq) order, else the first non-null one.
That makes consolidation a single hash-partitioned aggregation with
map-side partial results, in batch and in Structured Streaming alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bascule.constants import WINDOW_MINUTES
from bascule.functions.time import floor_to_grid
from bascule.schemas import ARCHIVE_COLUMNS

GROUP = ("window_start", "ship_id")
GUARDED_ZERO = ("ship_type", "dim_a", "dim_b", "dim_c", "dim_d", "length", "width")
CHANGE_ATTRIBUTES = ("ship_name", "ship_type", "dim_a", "dim_b", "dim_c", "dim_d", "length", "width")
MERGED_COLUMNS = (*GROUP, *ARCHIVE_COLUMNS[1:])


def invalid_update(name: str, value: Column) -> Column:
    """Whether a non-null value may not replace an earlier one.

    Names: containing '@' or only white space.  Type and dimensions: 0.
    """
    if name == "ship_name":
        return value.contains("@") | value.rlike(r"(?U)^\s*$")
    if name in GUARDED_ZERO:
        return value == 0
    return F.lit(False)


def with_window(df: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Add ``window_start``: the start of the UTC event-time window holding the message."""
    return df.withColumn("window_start", floor_to_grid("event_time", minutes))


def _order() -> Column:
    return F.struct(F.col("event_time"), F.col("msg_seq"))


def _picks(name: str, guarded: bool) -> dict[str, Column]:
    """Aggregates, all of them maxima, from which a column's consolidated value follows.

    Each is the greatest (event_time, msg_seq, value) of some messages; the
    first message is the greatest of negated times.  Maxima of parts combine,
    so a group can be aggregated in steps.
    """
    c = F.col(name)
    place = F.struct("event_time", "msg_seq", c.alias("v"))
    picks = {"last": F.max(F.when(c.isNotNull(), place))}
    if guarded and name in (*GUARDED_ZERO, "ship_name"):
        picks["valid"] = F.max(F.when(c.isNotNull() & ~invalid_update(name, c), place))
        picks["first"] = F.max(F.when(c.isNotNull(), F.struct(
            (-F.unix_micros("event_time")).alias("event_time"), (-F.col("msg_seq")).alias("msg_seq"), c.alias("v"))))
    return {f"_{name}_{kind}": pick for kind, pick in picks.items()}


def _merged_value(name: str, picks: dict[str, Column]) -> Column:
    """The last valid non-null value, else the first non-null one; the last non-null one where no guard applies."""
    if f"_{name}_valid" in picks:
        return F.coalesce(F.col(f"_{name}_valid.v"), F.col(f"_{name}_first.v")).alias(name)
    return F.col(f"_{name}_last.v").alias(name)


def is_complete() -> Column:
    """A snapshot the archive accepts: identity, size, type, heading and speed present, size and type not 0."""
    present = [F.col(c).isNotNull() for c in ("ship_id", "length", "width", "ship_type",
                                              "ship_heading", "ship_speed")]
    test = present[0]
    for p in present[1:]:
        test = test & p
    test = test & (F.col("length") != 0) & (F.col("width") != 0) & (F.col("ship_type") != 0)
    return F.coalesce(test, F.lit(False))


def complete_vessels(snapshots: DataFrame) -> DataFrame:
    """Snapshots the archive accepts (see :func:`is_complete`); name, ETA and destination are optional."""
    return snapshots.where(is_complete())


def type_counts(windowed: DataFrame) -> DataFrame:
    """Messages per (window_start, ship_id, message_type)."""
    return windowed.groupBy(*GROUP, "message_type").agg(F.count(F.lit(1)).alias("messages"))


def merge_windows(valid: DataFrame, guarded: bool = True, minutes: int = WINDOW_MINUTES,
                  with_type_counts: bool = True) -> DataFrame:
    """One consolidated snapshot per (window_start, ship_id).

    Columns: the group, the 18 other archive columns, ``messages`` (the
    group's message count), ``type_counts`` (message type to count) when
    asked for, and ``is_complete``.
    """
    windowed = with_window(valid, minutes)
    columns = [c for c in ARCHIVE_COLUMNS if c != "ship_id"]
    picks = {n: p for c in columns for n, p in _picks(c, guarded).items()}
    count = F.count("*").alias("messages")
    if with_type_counts:
        # first by message type as well, then the few types of a group together
        by_type = windowed.groupBy(*GROUP, "message_type").agg(*[p.alias(n) for n, p in picks.items()], count)
        kinds = F.map_from_entries(F.sort_array(F.collect_list(F.struct("message_type", "messages"))))
        merged = by_type.groupBy(*GROUP).agg(*[F.max(n).alias(n) for n in picks], kinds.alias("type_counts"),
                                             F.sum("messages").alias("messages"))
    else:
        merged = windowed.groupBy(*GROUP).agg(*[p.alias(n) for n, p in picks.items()], count)
    return (merged.select(*GROUP, *[_merged_value(c, picks) for c in columns], "messages",
                          *["type_counts"] * with_type_counts)
            .withColumn("is_complete", is_complete()))


def attribute_changes(valid: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Each change of name, type or a dimension within a group, and whether the guard kept the old value.

    For every message and attribute with a non-null value, ``old`` is the
    guarded consolidated value over the group's earlier messages, computed
    with a running window frame that ends one row before the message.
    """
    windowed = with_window(valid, minutes)
    earlier = (Window.partitionBy(*GROUP).orderBy("event_time", "msg_seq")
               .rowsBetween(Window.unboundedPreceding, -1))
    olds = {}
    for name in CHANGE_ATTRIBUTES:
        c = F.col(name)
        last_valid = F.last(F.when(~invalid_update(name, c), c), ignorenulls=True).over(earlier)
        first = F.first(c, ignorenulls=True).over(earlier)
        olds[f"_old_{name}"] = F.coalesce(last_valid, first)
    windowed = windowed.select(*GROUP, "event_time", "msg_seq", *CHANGE_ATTRIBUTES).withColumns(olds)
    changes = []
    for name in CHANGE_ATTRIBUTES:
        c, old = F.col(name), F.col(f"_old_{name}")
        if name == "ship_name":
            rejected = invalid_update(name, c)
        else:
            rejected = (c == 0) & (old != 0)
        changes.append(F.struct(F.lit(name).alias("attribute"), old.cast("string").alias("old_value"),
                                c.cast("string").alias("new_value"), rejected.alias("rejected")))
    exploded = windowed.select(*GROUP, "msg_seq", F.inline(F.array(*changes)))
    return exploded.where(F.col("old_value").isNotNull() & F.col("new_value").isNotNull()
                          & (F.col("old_value") != F.col("new_value")))


def window_stats(merged: DataFrame) -> DataFrame:
    """Per window: valid messages, distinct ships and complete snapshots."""
    return (merged.groupBy("window_start")
                  .agg(F.sum("messages").cast("bigint").alias("updates"),
                       F.count(F.lit(1)).alias("ships"),
                       F.count_if("is_complete").alias("complete_ships")))


def top_updaters(valid: DataFrame, k: int = 3, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Per window, the ``k`` ships with most messages; ties to the ship heard first.

    ``first_name`` is the name in the ship's first message of the window.
    """
    per_ship = (with_window(valid, minutes)
                .groupBy(*GROUP)
                .agg(F.count(F.lit(1)).alias("updates"),
                     F.min(_order()).alias("_first"),
                     F.min_by("ship_name", _order()).alias("first_name")))
    w = Window.partitionBy("window_start").orderBy(F.col("updates").desc(), F.col("_first"))
    return (per_ship.withColumn("rank", F.row_number().over(w))
                    .where(F.col("rank") <= k)
                    .select("window_start", "rank", "ship_id", "updates", "first_name"))
