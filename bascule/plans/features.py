"""Named queries of the feature table, each over a folder of Parquet tables.

Every function takes a session and the folder holding ``vessel`` and
``bridge_events`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bascule.constants import (BRIDGE_ZONE, GRID_MINUTES, HORIZON_MINUTES, LABEL,
                               LEGACY_BRIDGE_ZONE, SPLIT_SEED, TEST_FRACTION)
from bascule.functions.time import minutes
from bascule.operators import buckets, features, tracks
from bascule.operators.events import localize_bridge_events
from bascule.session import use_utc
from bascule.sources.tables import read_table

RESAMPLE_COLUMNS = ("grid_time", "ship_id", "source_time", *tracks.TRACK_VALUES)


def _vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "vessel")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "bridge_events")


def parse_position_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored position with its raw time text parsed to a UTC instant (null if junk)."""
    return tracks.with_event_time(_vessel(spark, data_dir)).select("ship_id", "time", "event_time")


def geofence_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored positions strictly inside the bridge approach polygon."""
    return tracks.geofence_filter(tracks.parsed_positions(_vessel(spark, data_dir)))


def bridge_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bearing, distance and the traffic flags of every stored position."""
    return _geometry(spark, data_dir, legacy=False)


def bridge_geometry_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """As bridge_geometry with the legacy distance and heading formulas."""
    return _geometry(spark, data_dir, legacy=True)


def _geometry(spark: SparkSession, data_dir: str, legacy: bool) -> DataFrame:
    out = tracks.bridge_geometry(_vessel(spark, data_dir), legacy=legacy)
    return out.select("ship_id", "time", "bearing_deg", "distance_m", "heads_to_bridge",
                      "is_moving", "is_closer_than_1km", "larger_ship_type")


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ship's positions on the 15-minute grid, filled from the next report."""
    pos = tracks.parsed_positions(_vessel(spark, data_dir))
    return tracks.resample(pos, fill="next").select(*RESAMPLE_COLUMNS)


def resample_tracks_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ship's positions on the 15-minute grid, filled from the previous report."""
    pos = tracks.parsed_positions(_vessel(spark, data_dir))
    return tracks.resample(pos, fill="previous").select(*RESAMPLE_COLUMNS)


def bucket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 15-minute traffic measures of the ships inside the approach polygon."""
    return features.traffic_buckets(_vessel(spark, data_dir))


def bucket_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense traffic measures with their five lags, before any row is dropped."""
    return features.bucket_lags(_vessel(spark, data_dir))


def localize_bridge_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge feed times converted from Swedish wall-clock time to UTC."""
    return localize_bridge_events(_events(spark, data_dir), BRIDGE_ZONE)


def localize_bridge_events_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge feed times read in the fixed zone UTC-1, as the legacy feature table expects."""
    return localize_bridge_events(_events(spark, data_dir), LEGACY_BRIDGE_ZONE)


def horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 15-minute time labelled 1 when the bridge opens within the next 30 minutes."""
    events = localize_bridge_events(_events(spark, data_dir), BRIDGE_ZONE)
    return buckets.horizon_labels(buckets.opening_times(events)).select("time", LABEL)


def build_bridge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 44-column feature table: measures, label and five lags of each measure."""
    return features.build_features(_vessel(spark, data_dir), _events(spark, data_dir))


def build_bridge_features_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with the legacy formulas and bridge time zone."""
    return features.build_features(_vessel(spark, data_dir), _events(spark, data_dir), legacy=True)


def class_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative and positive buckets and their ratio, the positive-class weight estimate."""
    return class_ratio_of(build_bridge_features(spark, data_dir))


def class_ratio_of(table: DataFrame, label: str = LABEL) -> DataFrame:
    """Negatives, positives and negatives / positives (null without positives)."""
    neg = F.count_if(F.col(label) == 0)
    pos = F.count_if(F.col(label) == 1)
    return table.agg(neg.alias("negatives"), pos.alias("positives"),
                     F.try_divide(neg.cast("double"), pos).alias("ratio"))


def split_column(time_col: str = "time", seed: int = SPLIT_SEED,
                 test_fraction: float = TEST_FRACTION):
    """'test' or 'train' from the MD5 of '<seed>|<time as UTC text>', reproducible anywhere."""
    text = F.concat(F.lit(f"{seed}|"), F.date_format(time_col, "yyyy-MM-dd HH:mm:ss"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return F.when(h.cast("double") / F.lit(float(2 ** 32)) < test_fraction, "test").otherwise("train")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature row assigned to training or test, about 80/20, from seed 42."""
    table = build_bridge_features(spark, data_dir)
    return table.select("time", LABEL, split_column().alias("split"))


def latest_feature_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest feature row, the one the scoring job predicts from."""
    return latest_rows(build_bridge_features(spark, data_dir), "time", 1)


def latest_rows(df: DataFrame, time_col: str = "time", n: int = 1) -> DataFrame:
    """The ``n`` rows with the greatest ``time_col`` (a top-k, planned without a full sort)."""
    return df.orderBy(F.col(time_col).desc()).limit(n)


def lag_depth(columns) -> int:
    """The largest n among column names ending in '_lag<n>', at least 1."""
    found = [int(m.group(1)) for c in columns if (m := re.search(r"_lag(\d+)$", c))]
    return max(found + [1])


def prediction_frames_of(table: DataFrame, step_minutes: int = GRID_MINUTES,
                         horizon_minutes: int = HORIZON_MINUTES) -> DataFrame:
    """History frame covered by a row's lags and its forecast frame."""
    depth = lag_depth(table.columns)
    t = F.col("time")
    return table.select("time",
                        (t - minutes(depth * step_minutes)).alias("history_from"),
                        t.alias("history_to"), t.alias("forecast_from"),
                        (t + minutes(horizon_minutes)).alias("forecast_to"))


def prediction_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feature row, the history frame its lags cover and its forecast frame."""
    return prediction_frames_of(build_bridge_features(spark, data_dir))


def feature_view_of(table: DataFrame, label: str = LABEL, exclude=("time",)) -> DataFrame:
    """Model inputs (role 'feature', positions from 1 in table order) and the label."""
    spark = table.sparkSession
    names = [c for c in table.columns if c not in exclude and c != label]
    rows = [(n, "feature", i + 1) for i, n in enumerate(names)] + [(label, "label", None)]
    return spark.createDataFrame(rows, "name string, role string, position int")


def feature_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the 42 model inputs and the label of the feature table, in order."""
    return feature_view_of(build_bridge_features(spark, data_dir))
