"""Daily summaries of the position archive that are kept and combined for any range of days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bascule.functions.time import parse_ais_time
from bascule.operators.archive import NUMERIC_COLUMNS, clean_archive
from bascule.sources.partitioned import PartitionedTable

SUMMARY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("column", T.StringType()), T.StructField("count", T.LongType()),
    T.StructField("values", T.BinaryType()), T.StructField("ranks", T.BinaryType())])
#: Sizes of the sketches: distinct counts within about 1 %, ranks within about 0.3 %.
DISTINCT_LOG_SIZE = 14
RANK_SIZE = 1000


def summary_store(spark: SparkSession, path: str) -> PartitionedTable:
    """The kept summaries, keyed on day and column, partitioned by month."""
    return PartitionedTable(spark, path, SUMMARY_SCHEMA, ["day", "column"], F.date_format("day", "yyyy-MM"))


def daily_summaries(archive: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """For each UTC day and numeric column the number of values, and sketches of its distinct values and its ranks.

    Repeated rows count once; rows whose time does not parse are left out.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])
    return (clean_archive(archive).select(F.to_date("event_time").alias("day"), F.inline(values))
            .groupBy("day", "column").agg(
                F.count("value").alias("count"),
                F.hll_sketch_agg(F.when(F.col("value").isNotNull(), F.xxhash64("value")), DISTINCT_LOG_SIZE).alias("values"),
                F.kll_sketch_agg_double("value", RANK_SIZE).alias("ranks")))


def renew_summaries(store: PartitionedTable, archive: DataFrame, new_rows: DataFrame | None = None) -> None:
    """Summarise again the days that ``new_rows`` of the archive belong to; all days without ``new_rows``."""
    if new_rows is not None:
        day = F.to_date(parse_ais_time("time")).alias("_day")
        archive = archive.select("*", day).join(new_rows.select(day).distinct(), "_day", "left_semi").drop("_day")
    store.upsert(daily_summaries(archive))


def rolling_profile(summaries: DataFrame, days: int = 7, qs: Sequence[float] = (0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Count, distinct values and percentiles of each column over the ``days`` days that end with each day.

    Only the summaries are read.  Each is copied to the ranges that hold its day.
    """
    ends = summaries.select("day").distinct()
    spread = summaries.withColumn("day", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    merged = spread.join(F.broadcast(ends), "day", "left_semi").groupBy("day", "column").agg(
        F.sum("count").alias("count"), F.hll_union_agg("values").alias("values"), F.kll_merge_agg_double("ranks").alias("ranks"))
    filled = F.col("count") > 0
    return merged.select(
        "day", "column", "count", F.when(filled, F.hll_sketch_estimate("values")).otherwise(0).alias("distinct_approx"),
        *[F.when(filled, F.kll_sketch_get_quantile_double("ranks", F.lit(q))).alias(f"p{round(q * 100)}") for q in qs])
