"""Named queries over the position archive and the vessel store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bascule.constants import NEAR_BRIDGE_BOX
from bascule.functions.geo import box_predicate
from bascule.functions.time import seconds_text
from bascule.operators import archive as A
from bascule.operators import backfill as B
from bascule.operators import summaries as S
from bascule.operators.simplify import simplified_tracks as simplified_tracks_of
from bascule.schemas import ARCHIVE_COLUMNS, VESSEL_COLUMNS, VESSEL_SCHEMA
from bascule.session import run_folder, use_utc
from bascule.sources.tables import path_exists, read_table, table_path

ARCHIVE_OUT = (*ARCHIVE_COLUMNS, "event_time")


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "position_archive")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.clean_archive(_archive(spark, data_dir))


def load_position_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct archive rows with integer ETA parts, parsed time and a validity flag."""
    return A.load_archive(_archive(spark, data_dir))


def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ship's most recent archived snapshot."""
    return A.latest_per_ship(_clean(spark, data_dir)).select(*ARCHIVE_OUT)


def elapsed_since_first_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the ship's first report, for every archived snapshot."""
    return A.elapsed_since_first(_clean(spark, data_dir))


def ship_series(spark: SparkSession, data_dir: str, ship_id: int | None = None) -> DataFrame:
    """One ship's positions and speeds in time order (default: the busiest ship)."""
    return A.ship_series(_clean(spark, data_dir), ship_id)


def track_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ship's time-ordered path of (lon, lat) points."""
    return A.track_lines(_clean(spark, data_dir))


def track_bounds(spark: SparkSession, data_dir: str, pad: float = 0.01) -> DataFrame:
    """Padded bounding box of each ship's track."""
    return A.track_bounds(_clean(spark, data_dir), pad)


def visitor_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole histories of the ships that ever reported from the near-bridge box."""
    return A.visitor_tracks(_clean(spark, data_dir), NEAR_BRIDGE_BOX)


def distinct_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows and distinct ships."""
    return _archive(spark, data_dir).agg(F.count(F.lit(1)).alias("rows"),
                                         F.count_distinct("ship_id").alias("ships"))


def near_bridge_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ships with rows in the near-bridge box, and how many."""
    rows = _archive(spark, data_dir).where(box_predicate("latitude", "longitude", NEAR_BRIDGE_BOX))
    return rows.groupBy("ship_id").agg(F.count(F.lit(1)).alias("rows_in_box"))


def inconsistent_ship_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ships whose archived type is not one single value."""
    return A.inconsistent_types(_archive(spark, data_dir))


def near_bridge_inconsistent_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ships with inconsistent types judged on their near-bridge rows only."""
    rows = _archive(spark, data_dir).where(box_predicate("latitude", "longitude", NEAR_BRIDGE_BOX))
    return A.inconsistent_types(rows)


def conflicting_ship_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct types sent by each ship with inconsistent types."""
    return A.conflicting_types(_archive(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of every numeric archive column."""
    return A.describe_columns(_archive(spark, data_dir))


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of every numeric archive column."""
    return A.approx_quantiles(_archive(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, null and non-null counts of every archive column."""
    return A.null_profile(_archive(spark, data_dir).select(*ARCHIVE_COLUMNS))


def constant_eta_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """ETA fields that never change for a ship."""
    return A.constant_fields(_archive(spark, data_dir))


def size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint and marginal distribution of ship length and width bins."""
    return A.size_histogram(_archive(spark, data_dir))


def top_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten ships with the most archive rows."""
    return A.top_ships(_archive(spark, data_dir), 10)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five earliest archive rows."""
    from bascule.functions.time import parse_ais_time
    rows = A.typed_archive(_archive(spark, data_dir)).withColumn("_t", parse_ais_time("time"))
    top = A.preview(rows, [F.col("_t").asc_nulls_last(), F.col("ship_id"), F.col("time")], 5)
    return top.select("rank", *ARCHIVE_COLUMNS)


def time_to_seconds_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archive time text cut to whole seconds."""
    return _archive(spark, data_dir).select("ship_id", "time", seconds_text("time").alias("time_seconds"))


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vessel store; an absent one counts as empty."""
    use_utc(spark)
    if not path_exists(spark, table_path(data_dir, "vessel")):
        return spark.createDataFrame([], VESSEL_SCHEMA)
    return read_table(spark, data_dir, "vessel").select(*VESSEL_COLUMNS)


def backfill_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows, archive keys, keys already stored and keys still missing."""
    return B.overlap_report(_archive(spark, data_dir), _stored(spark, data_dir))


def backfill_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows whose (ship_id, time) key the vessel store lacks."""
    return B.missing_rows(_archive(spark, data_dir), _stored(spark, data_dir))


def backfill_vessel_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vessel store after inserting the missing archive rows."""
    return B.backfilled_store(_archive(spark, data_dir), _stored(spark, data_dir))


def simplified_tracks(spark: SparkSession, data_dir: str, tolerance: float = 0.001) -> DataFrame:
    """Each ship's path per day without points within ``tolerance`` degrees of the line."""
    return simplified_tracks_of(_clean(spark, data_dir), tolerance)


def rolling_archive_profile(spark: SparkSession, data_dir: str, days: int = 7, summaries: str | None = None) -> DataFrame:
    """Profile of the archive over the days up to each day, answered from daily summaries.

    ``summaries`` is the folder that keeps them, a new one by default; its days
    are used as they are if it has any.
    """
    store = S.summary_store(spark, summaries or f"{run_folder(spark, 'profile')}/summaries")
    if store.read().isEmpty():
        S.renew_summaries(store, _archive(spark, data_dir))
    return S.rolling_profile(store.read(), days)
