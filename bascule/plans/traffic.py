"""Named queries on bridge traffic and live prediction quality beyond the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bascule.constants import BRIDGE_ZONE, LABEL, MEASURES
from bascule.operators import monitoring as M
from bascule.operators.arrivals import arrivals_due as arrivals_due_of
from bascule.operators.events import localize_bridge_events
from bascule.operators.features import feature_profile, traffic_buckets
from bascule.operators.passages import opening_traffic as opening_traffic_of
from bascule.operators.passages import passage_speeds as passage_speeds_of
from bascule.operators.passages import ship_passages as ship_passages_of
from bascule.operators.roadblocks import road_blocked_hours as road_blocked_hours_of
from bascule.plans.features import build_bridge_features
from bascule.session import use_utc
from bascule.sources.tables import read_table


def ship_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ship passage through the approach polygon: first and last report inside, closest distance."""
    use_utc(spark)
    return ship_passages_of(read_table(spark, data_dir, "vessel"))


def openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bridge feed's openings, each with its time."""
    events = localize_bridge_events(read_table(spark, data_dir, "bridge_events"), BRIDGE_ZONE)
    return events.where((F.col("state") == 1) & F.col("event_time").isNotNull())


def passage_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ship passage, speed and heading on entry and whether the bridge opened for it."""
    use_utc(spark)
    return passage_speeds_of(read_table(spark, data_dir, "vessel"), openings(spark, data_dir))


def opening_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic in the bucket of each bridge opening and in the bucket 30 minutes before it."""
    use_utc(spark)
    return opening_traffic_of(openings(spark, data_dir), traffic_buckets(read_table(spark, data_dir, "vessel")))


def daily_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of the forecast frame: logged predictions, errors, accuracy and positive rate."""
    use_utc(spark)
    log = M.distinct_log(read_table(spark, data_dir, "bridge_predictions"))
    classes = log.select(F.to_date(M.log_time("datetime_from")).alias("day"),
                         M.as_class(F.col("outcome")).alias("actual"),
                         M.as_class(F.col("prediction")).alias("predicted"))
    return (classes.groupBy("day")
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.count_if(F.col("actual") != F.col("predicted")).alias("errors"),
                        F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy"),
                        F.avg(F.col("actual").cast("double")).alias("open_rate")))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of the feature table: rows, the mean of each measure and the share of positive buckets.

    A day whose means or positive rate move away from the training period's
    is where the classifier's inputs have drifted.
    """
    table = build_bridge_features(spark, data_dir)
    return (table.groupBy(F.to_date("time").alias("day"))
                 .agg(F.count(F.lit(1)).alias("rows"),
                      *[F.avg(m).alias(f"mean_{m}") for m in MEASURES],
                      F.avg(F.col(LABEL).cast("double")).alias("positive_rate")))


def feature_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread and median of every model input, for times with and without an opening."""
    use_utc(spark)
    return feature_profile(build_bridge_features(spark, data_dir))


def arrivals_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 15 minutes, the ships due at the bridge within 30 minutes, beside the opening label."""
    use_utc(spark)
    return arrivals_due_of(read_table(spark, data_dir, "vessel"), openings(spark, data_dir))


def road_blocked_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local weekday and hour, how often the bridge opens and how long it blocks the road."""
    use_utc(spark)
    return road_blocked_hours_of(localize_bridge_events(read_table(spark, data_dir, "bridge_events"), BRIDGE_ZONE))
