"""Position-archive operators: loading, validation, profiles, tracks and data checks.

All aggregations are keyed by ship or column and use map-side partial
aggregation, so a ship sending a large share of all rows adds work to many
tasks instead of one.  Per-ship paths are assembled from day-sized chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bascule.functions.geo import in_box
from bascule.functions.time import parse_ais_time
from bascule.operators.ranking import consecutive_rank, exact_percentiles
from bascule.schemas import ARCHIVE_COLUMNS, ETA_COLUMNS

NUMERIC_COLUMNS = ("ship_id", "latitude", "longitude", "dim_a", "dim_b", "dim_c", "dim_d", "length", "width",
                   "eta_day", "eta_hour", "eta_minute", "eta_month", "ship_type", "ship_heading", "ship_speed")
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def whole_int(c: Column) -> Column:
    """A float column holding whole numbers as INT; anything else becomes null."""
    return F.when((c == F.floor(c)) & c.between(INT_MIN, INT_MAX), c.cast("int"))


def typed_archive(archive: DataFrame) -> DataFrame:
    """The 19 archive columns with ETA parts as INT."""
    return archive.select(*[whole_int(F.col(c)).alias(c) if c in ETA_COLUMNS else F.col(c)
                            for c in ARCHIVE_COLUMNS])


def validity() -> Column:
    """A row the downstream jobs can use: parsed time, identity, size, type, heading, speed."""
    present = [F.col(c).isNotNull() for c in ("event_time", "ship_id", "length", "width", "ship_type",
                                              "ship_heading", "ship_speed")]
    test = present[0]
    for p in present[1:]:
        test = test & p
    return F.coalesce(test & (F.col("length") != 0) & (F.col("width") != 0) & (F.col("ship_type") != 0),
                      F.lit(False))


def load_archive(archive: DataFrame) -> DataFrame:
    """Distinct archive rows, ETA parts as INT, ``event_time`` and a ``valid`` flag."""
    return (typed_archive(archive.dropDuplicates())
            .withColumn("event_time", parse_ais_time("time"))
            .withColumn("valid", validity()))


def clean_archive(archive: DataFrame) -> DataFrame:
    """Distinct archive rows whose time parses, with ``event_time`` (ETA parts as INT)."""
    return (typed_archive(archive.dropDuplicates())
            .withColumn("event_time", parse_ais_time("time"))
            .where(F.col("event_time").isNotNull()))


def latest_per_ship(rows: DataFrame) -> DataFrame:
    """Each ship's row with the greatest event_time, ties by the greatest raw time text.

    A ``max_by`` aggregation keeps only one candidate per ship per task
    before the shuffle, so a very busy ship costs no more than a quiet one.
    """
    cols = [c for c in rows.columns if c != "ship_id"]
    best = F.max_by(F.struct(*cols), F.struct("event_time", "time"))
    return rows.groupBy("ship_id").agg(best.alias("_r")).select("ship_id", "_r.*")


def elapsed_since_first(rows: DataFrame) -> DataFrame:
    """Seconds from each ship's first report to every report, with microsecond fraction.

    The per-ship minimum is a partially aggregated group-by joined back on
    ship_id; adaptive execution splits a skewed join partition.
    """
    first = rows.groupBy("ship_id").agg(F.min("event_time").alias("_first"))
    elapsed = (F.unix_micros("event_time") - F.unix_micros("_first")) / F.lit(1e6)
    return rows.join(first, "ship_id").select("ship_id", "time", "event_time", elapsed.alias("elapsed_s"))


def busiest_ship(rows: DataFrame) -> DataFrame:
    """One-row frame: the ship with the most rows, ties to the smaller id."""
    return (rows.groupBy("ship_id").agg(F.count(F.lit(1)).alias("_n"))
                .orderBy(F.col("_n").desc(), F.col("ship_id")).limit(1).select("ship_id"))


def ship_series(rows: DataFrame, ship_id: int | None = None) -> DataFrame:
    """One ship's rows numbered by ``seq`` in (event_time, raw time) order.

    Numbering is distributed over days, because the default ship is the busiest one.
    """
    if ship_id is None:
        one = rows.join(F.broadcast(busiest_ship(rows)), "ship_id", "left_semi")
    else:
        one = rows.where(F.col("ship_id") == F.lit(ship_id))
    numbered = consecutive_rank(one, ["event_time", "time"])
    return numbered.select("seq", "event_time", "time", "latitude", "longitude", "ship_speed", "ship_heading")


def track_lines(rows: DataFrame) -> DataFrame:
    """Per ship: the number of points and the time-ordered (lon, lat) path; null for one point.

    Reports of the same moment are in order of longitude and latitude.
    Points are first sorted within (ship, day) chunks, in parallel; the
    per-ship path then concatenates the day chunks in order.
    """
    point = F.struct("event_time", "time", F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
    chunks = (rows.groupBy("ship_id", F.to_date("event_time").alias("_day"))
                  .agg(F.sort_array(F.collect_list(point)).alias("_pts"), F.count(F.lit(1)).alias("_n")))
    per_ship = (chunks.groupBy("ship_id")
                      .agg(F.sum("_n").alias("n_points"),
                           F.sort_array(F.collect_list(F.struct("_day", "_pts"))).alias("_chunks")))
    path = F.transform(F.flatten(F.transform("_chunks", lambda c: c["_pts"])),
                       lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat")))
    return per_ship.select("ship_id", F.col("n_points").cast("bigint"),
                           F.when(F.col("n_points") > 1, path).alias("path"))


def track_bounds(rows: DataFrame, pad: float = 0.01) -> DataFrame:
    """Per ship: the track's bounding box widened by ``pad`` degrees."""
    return rows.groupBy("ship_id").agg(
        (F.min("longitude") - pad).alias("min_lon"), (F.min("latitude") - pad).alias("min_lat"),
        (F.max("longitude") + pad).alias("max_lon"), (F.max("latitude") + pad).alias("max_lat"))


def visitor_tracks(rows: DataFrame, box: Sequence[float]) -> DataFrame:
    """Every row of every ship that reported at least once from inside ``box``."""
    flagged = rows.withColumn("in_box", in_box("latitude", "longitude", box))
    visitors = flagged.where("in_box").select("ship_id").distinct()
    return (flagged.join(visitors, "ship_id", "left_semi")
                   .select("ship_id", "event_time", "time", "latitude", "longitude", "ship_speed", "in_box"))


def type_count_per_ship(rows: DataFrame) -> DataFrame:
    """Distinct non-null ship types per ship."""
    return rows.groupBy("ship_id").agg(F.count_distinct("ship_type").alias("type_count"))


def inconsistent_types(rows: DataFrame) -> DataFrame:
    """Ships whose number of distinct non-null types is not exactly 1 (0 included)."""
    return type_count_per_ship(rows).where(F.col("type_count") != 1)


def conflicting_types(rows: DataFrame) -> DataFrame:
    """For each ship with inconsistent types, its distinct non-null types in ascending order."""
    per_ship = rows.groupBy("ship_id").agg(F.sort_array(F.collect_set("ship_type")).alias("ship_types"))
    return per_ship.where(F.size("ship_types") != 1)


def _long_numeric(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns to (column, value) rows."""
    return rows.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"),
                                                   F.col(c).cast("double").alias("value"))
                                          for c in cols])))


def describe_columns(rows: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS,
                     qs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample std, min, interpolated percentiles and max per numeric column."""
    long = _long_numeric(rows, cols)
    moments = long.groupBy("column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    pct = exact_percentiles(long, "column", "value", qs).drop("n")
    names = rows.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    out = names.join(moments, "column", "left").join(pct, "column", "left")
    return out.select("column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean",
                      F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
                      *[f"p{round(q * 100)}" for q in qs], "max")


def approx_quantiles(rows: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS,
                     qs: Sequence[float] = (0.25, 0.5, 0.75, 0.9), accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate (Greenwald-Khanna) percentiles per numeric column."""
    long = _long_numeric(rows, cols)
    agg = long.groupBy("column").agg(F.count("value").alias("count"),
                                     F.percentile_approx("value", list(qs), accuracy).alias("_p"))
    names = rows.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    out = names.join(agg, "column", "left")
    return out.select("column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                      *[F.when(F.col("count") > 0, F.col("_p")[i]).alias(f"p{round(q * 100)}")
                        for i, q in enumerate(qs)])


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: declared type, null count and non-null count (empty strings are not null)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)],
                    F.count(F.lit(1)).alias("_rows"))
    rows = [F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"n{i}").alias("nulls"), (F.col("_rows") - F.col(f"n{i}")).alias("non_nulls"))
            for i, f in enumerate(df.schema.fields)]
    return counts.select(F.inline(F.array(*rows)))


def constant_fields(rows: DataFrame, cols: Sequence[str] = ETA_COLUMNS) -> DataFrame:
    """Per ship and field with values: n, min, max, sample std and whether it never changes."""
    long = rows.select("ship_id", F.inline(F.array(*[F.struct(F.lit(c).alias("field"),
                                                              F.col(c).cast("double").alias("value"))
                                                     for c in cols])))
    stats = (long.where(F.col("value").isNotNull())
                 .groupBy("ship_id", "field")
                 .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"),
                      F.max("value").alias("max_value"), F.stddev_samp("value").alias("std")))
    return stats.select("ship_id", "field", "n", "min_value", "max_value",
                        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
                        (F.col("min_value") == F.col("max_value")).alias("constant"))


def size_histogram(rows: DataFrame, length_bin: int = 10, width_bin: int = 2) -> DataFrame:
    """Joint and marginal counts of (length, width) bins, plus the grand total."""
    lb = (F.floor(F.col("length") / length_bin) * length_bin).cast("int")
    wb = (F.floor(F.col("width") / width_bin) * width_bin).cast("int")
    binned = rows.select(lb.alias("length_bin"), wb.alias("width_bin"))
    cubed = binned.cube("length_bin", "width_bin").agg(F.grouping_id().alias("_g"),
                                                       F.count(F.lit(1)).alias("rows"))
    keep = (((F.col("_g") == 0) & F.col("length_bin").isNotNull() & F.col("width_bin").isNotNull())
            | ((F.col("_g") == 1) & F.col("length_bin").isNotNull())
            | ((F.col("_g") == 2) & F.col("width_bin").isNotNull())
            | (F.col("_g") == 3))
    return cubed.where(keep).select("length_bin", "width_bin", (F.col("_g") == 3).alias("is_total"), "rows")


def top_ships(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ships with most rows, ranked; ties to the smaller id."""
    counts = rows.groupBy("ship_id").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("ship_id")).limit(k)
    w = Window.orderBy(F.col("rows").desc(), F.col("ship_id"))
    return top.select(F.row_number().over(w).alias("rank"), "ship_id", "rows")


def preview(rows: DataFrame, order: Sequence[Column], k: int = 5) -> DataFrame:
    """The first ``k`` rows in ``order``, ranked from 1 (a top-k, not a full sort)."""
    top = rows.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *rows.columns)
