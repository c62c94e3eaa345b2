"""Distributed ordering helpers: consecutive row numbers and exact percentiles.

``row_number()`` over a window without ``partitionBy`` (or over one huge
partition, such as the busiest ship's whole history) runs in a single task.
These helpers number the rows of each part of the data and add the sizes of
the parts before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bascule.sources.tables import stage


def consecutive_rank(df: DataFrame, order: Sequence[str], out: str = "seq") -> DataFrame:
    """Number rows 1..n in ascending ``order``, whose first column is a timestamp; ties in any order.

    Rows are numbered within their UTC day and offset by the rows of earlier
    days, so the numbers do not depend on how the data is partitioned.
    """
    dated = df.withColumn("_day", F.coalesce(F.to_date(order[0]), F.lit("0001-01-01").cast("date")))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dated.groupBy("_day").agg(F.count("*").alias("_n"))
               .select("_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")))
    local = F.row_number().over(Window.partitionBy("_day").orderBy(*order))
    return (dated.withColumn("_local", local).join(F.broadcast(offsets), "_day")
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("int")).drop("_day", "_local", "_offset"))


def exact_percentiles(long: DataFrame, group: str, value: str, qs: Sequence[float],
                      partitions: int | None = None) -> DataFrame:
    """Linearly interpolated percentiles of ``value`` per ``group``, exactly.

    For n values sorted ascending, percentile q is the value at position
    (n - 1) * q counting from 0, interpolated between its two neighbours.
    Equal values are first collapsed to (value, count) pairs with map-side
    partial aggregation; the pairs are range-partitioned by (group, value),
    written to the shared folder with the number of their partition, and
    numbered with cumulative counts, so no group is ever gathered into a
    single task and all steps see the same partitions.  Returns one row per group with ``n`` and ``p<q>``
    columns (q in percent, e.g. p25).
    """
    n = partitions or int(long.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    vals = long.where(F.col(value).isNotNull()).select(group, F.col(value).cast("double").alias("_v"))
    counts = vals.groupBy(group, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranged = stage(long.sparkSession, counts.repartitionByRange(n, group, "_v").withColumn(
        "_pid", F.spark_partition_id()), "percentiles")
    part_sizes = ranged.groupBy(group, "_pid").agg(F.sum("_c").alias("_pn"))
    offsets = part_sizes.select(
        group, "_pid",
        (F.sum("_pn").over(Window.partitionBy(group).orderBy("_pid")) - F.col("_pn")).alias("_off"))
    local = Window.partitionBy("_pid", group).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cum = (ranged.withColumn("_cum_local", F.sum("_c").over(local))
                 .join(F.broadcast(offsets), on=[group, "_pid"])
                 .select(group, "_v", "_c", (F.col("_off") + F.col("_cum_local")).alias("_cum")))
    totals = ranged.groupBy(group).agg(F.sum("_c").alias("n"))
    targets = totals.select(group, "n", F.explode(F.array(*[F.lit(q) for q in qs])).alias("_q"))
    pos = (F.col("n") - 1) * F.col("_q")
    targets = targets.select(group, "n", "_q", F.floor(pos).cast("long").alias("_lo"),
                             F.ceil(pos).cast("long").alias("_hi"), (pos - F.floor(pos)).alias("_frac"))
    # A value covers 0-based positions [_cum - _c, _cum).
    def covers(idx: Column) -> Column:
        return (F.col("c._cum") - F.col("c._c") <= idx) & (idx < F.col("c._cum"))

    # Targets hold at most two positions per percentile and group: safe to broadcast.
    t, c = F.broadcast(targets).alias("t"), cum.alias("c")
    lo = t.join(c, (F.col(f"t.{group}") == F.col(f"c.{group}")) & covers(F.col("t._lo"))) \
          .select(F.col(f"t.{group}").alias(group), "t._q", F.col("c._v").alias("_lo_v"))
    hi = t.join(c, (F.col(f"t.{group}") == F.col(f"c.{group}")) & covers(F.col("t._hi"))) \
          .select(F.col(f"t.{group}").alias(group), "t._q", F.col("c._v").alias("_hi_v"), "t._frac", "t.n")
    both = lo.join(hi, on=[group, "_q"])
    value_at = F.col("_lo_v") + (F.col("_hi_v") - F.col("_lo_v")) * F.col("_frac")
    return (both.groupBy(group, "n")
                .pivot("_q", list(qs))
                .agg(F.first(value_at))
                .select(group, "n", *[F.col(f"`{q}`").alias(f"p{round(q * 100)}") for q in qs]))
