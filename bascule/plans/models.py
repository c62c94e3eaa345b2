"""Named queries that train, tune, evaluate and apply the bridge-opening classifier.

Models live in a :class:`~bascule.ml.registry.ModelRegistry` under the
session's shared folder (``bascule.registry.dir`` overrides it).  Queries
that need a model use the latest registered version and train one first
when none exists.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bascule.constants import (DEFAULT_LEARNING_RATE, DEFAULT_MAX_DEPTH, DEFAULT_POS_WEIGHT, DEFAULT_ROUNDS,
                               GRID_MINUTES, HORIZON_MINUTES, LABEL, MEASURES, MODEL_NAME)
from bascule.functions.time import floor_to_grid, minutes
from bascule.ml import model as ML
from bascule.ml.backtest import backtest, compare_forecasts, forecast_blocks
from bascule.ml.registry import ModelRegistry
from bascule.operators import evaluation as E
from bascule.operators import monitoring as M
from bascule.operators.buckets import labelled_times
from bascule.operators.features import FEATURE_COLUMNS, build_features, live_features, rows_since
from bascule.plans import features as FP
from bascule.plans import traffic as TP
from bascule.schemas import VESSEL_COLUMNS, VESSEL_KEY
from bascule.session import run_folder, use_utc
from bascule.sources.partitioned import feature_store, prediction_log, vessel_store
from bascule.sources.tables import merge_by_key, read_table, stage
from bascule.streaming.collector import collected_snapshots_batch

VERSION_COLUMNS = ("name", "version", "accuracy", "f1_weighted", "n_train", "n_test", "features", "label")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, written once to the shared folder so its several readers share it."""
    return stage(spark, FP.build_bridge_features(spark, data_dir), "features")


def with_split(table: DataFrame) -> DataFrame:
    return table.withColumn("split", FP.split_column())


def train_classifier(spark: SparkSession, table: DataFrame, registry: ModelRegistry,
                     name: str = MODEL_NAME, learning_rate: float = DEFAULT_LEARNING_RATE,
                     max_depth: int = DEFAULT_MAX_DEPTH, rounds: int = DEFAULT_ROUNDS,
                     pos_weight: float = DEFAULT_POS_WEIGHT) -> tuple[DataFrame, DataFrame]:
    """Fit on the training split, evaluate on the test split, register a new version.

    Returns the version row and the scored test rows.
    """
    split = with_split(table)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model = ML.fit(train, FEATURE_COLUMNS, learning_rate, max_depth, rounds, pos_weight)
    scored = ML.score(model, test).select("time", LABEL, "prediction", "probability")
    pairs = scored.select(F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted"))
    acc = E.accuracy_report(pairs).first()
    weighted = E.classification_report(pairs).where(F.col("label") == "weighted avg").first()
    row = registry.register(name, model, accuracy=acc["accuracy"], f1_weighted=weighted["f1"],
                            n_train=train.count(), n_test=acc["rows"], features=list(FEATURE_COLUMNS),
                            label=LABEL,
                            description=f"gbt lr={learning_rate} depth={max_depth} rounds={rounds} "
                                        f"pos_weight={pos_weight}")
    return row.select(*VERSION_COLUMNS), scored


def train_bridge_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the weighted boosted-tree classifier, evaluate it on the held-out fifth, register it."""
    use_utc(spark)
    row, _ = train_classifier(spark, feature_table(spark, data_dir), ModelRegistry(spark))
    return row


def _model(spark: SparkSession, data_dir: str, version: int | None = None):
    registry = ModelRegistry(spark)
    if version is None and registry.latest_version(MODEL_NAME) is None:
        train_classifier(spark, feature_table(spark, data_dir), registry)
    return registry.load(MODEL_NAME, version)[0]


def tune_classifier(spark: SparkSession, table: DataFrame, registry: ModelRegistry, rounds: int = DEFAULT_ROUNDS,
                    **grid) -> DataFrame:
    """Grid-search rate, depth and positive weight on the training split, then train and register the best.

    One row per setting with mean_f1 and rank.  ``grid`` is passed to
    :func:`bascule.ml.model.grid_search`; the whole default grid takes 240 fits.
    The registered version has the metrics of the held-out split.
    """
    train = with_split(table).where(F.col("split") == "train").drop("split")
    ranked = sorted(ML.grid_search(train, rounds=rounds, **grid), key=lambda r: (-r[3], r[0], r[1], r[2]))
    rate, depth, weight, _ = ranked[0]
    train_classifier(spark, table, registry, learning_rate=rate, max_depth=depth, rounds=rounds, pos_weight=weight)
    return spark.createDataFrame([(*r, i) for i, r in enumerate(ranked, 1)],
                                 "learning_rate double, max_depth int, pos_weight double, mean_f1 double, rank int")


def batch_score_features(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Every feature row scored by a registered model: predicted class and probability of an opening."""
    use_utc(spark)
    table = feature_table(spark, data_dir)
    return ML.score(_model(spark, data_dir, version), table).select("time", LABEL, "prediction", "probability")


def feature_importance(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Relative importance of each of the 42 model inputs."""
    use_utc(spark)
    rows = ML.importances(_model(spark, data_dir, version))
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def holdout_evaluation(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Classification report of a registered model on the held-out test rows."""
    use_utc(spark)
    test = with_split(feature_table(spark, data_dir)).where(F.col("split") == "test")
    scored = ML.score(_model(spark, data_dir, version), test)
    pairs = scored.select(F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted"))
    return E.classification_report(pairs, zero_division=0.0)


def score_latest_bridge_state(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Score the newest feature row, upsert it into the monitoring log, return the four latest log rows."""
    use_utc(spark)
    table = feature_table(spark, data_dir)
    latest = FP.latest_rows(table, "time", 1)
    scored = ML.score(_model(spark, data_dir, version), latest)
    log = M.history_union(read_table(spark, data_dir, "bridge_predictions"), M.new_records(scored))
    return M.recent(log, 4).select("prediction", "outcome", "datetime_from", "datetime_to")


def backtest_bridge_model(spark: SparkSession, data_dir: str, min_accuracy: float | None = None,
                          **settings) -> DataFrame:
    """Quality of the classifier forward in time, for four stretches it had not seen.

    The last stretch's model becomes a new version if ``min_accuracy`` is given
    and its accuracy exceeds it.
    """
    use_utc(spark)
    found, last = backtest(feature_table(spark, data_dir), **settings)
    found = stage(spark, found, "backtest")
    row = found.orderBy(F.desc("block")).first()
    if last is not None and min_accuracy is not None and row["accuracy"] > min_accuracy:
        ModelRegistry(spark).register(MODEL_NAME, last, accuracy=row["accuracy"], f1_weighted=None, n_train=row["n_train"],
                                      n_test=row["n_test"], features=list(FEATURE_COLUMNS), label=LABEL,
                                      description=f"backtest, f1 of openings {row['f1']:.3f}")
    return found.select("block", "test_from", "test_to", "n_train", "n_test", "positives", "predicted_positives",
                        "true_positives", "accuracy", "precision", "recall", "f1")


def forecast_from_landing(spark: SparkSession, data_dir: str, version: int | None = None,
                          out: str | None = None) -> DataFrame:
    """From raw messages to logged forecasts for every 15 minutes of the landing.

    The landing's snapshots join the vessel store, the features they can change
    are rebuilt, a registered model scores them, and the forecasts are logged.
    ``out`` (a new folder by default) holds the tables ``vessel``,
    ``vessel_processed`` and ``bridge_predictions`` that are upserted.
    """
    use_utc(spark)
    vessel, events = (read_table(spark, data_dir, t) for t in ("vessel", "bridge_events"))
    model = _model(spark, data_dir, version)
    snapshots = stage(spark, collected_snapshots_batch(read_table(spark, data_dir, "ais_messages")), "snapshots")
    return forecast_since(spark, snapshots, vessel, events, model, out or run_folder(spark, "forecast"))


def forecast_since(spark: SparkSession, snapshots: DataFrame, vessel: DataFrame, events: DataFrame,
                   model: PipelineModel, out: str) -> DataFrame:
    """Forecast every feature row from the earliest of ``snapshots`` on and upsert all that is new under ``out``."""
    first = snapshots.agg(floor_to_grid(F.min("window_start"), GRID_MINUTES)).first()[0]
    new = snapshots.select(*VESSEL_COLUMNS).dropDuplicates(list(VESSEL_KEY))
    start = first or dt.datetime.max.replace(year=2261)
    store = merge_by_key(vessel.select(*VESSEL_COLUMNS), new, VESSEL_KEY)
    rows = stage(spark, build_features(rows_since(store, start), events).where(F.col("time") >= F.lit(start)), "features")
    scored = stage(spark, ML.score(model, rows).select(
        "time", (F.col("time") + minutes(HORIZON_MINUTES)).alias("forecast_to"), LABEL, "prediction", "probability"), "forecasts")
    vessel_store(spark, f"{out}/vessel").upsert(new)
    feature_store(spark, f"{out}/vessel_processed").upsert(rows)
    prediction_log(spark, f"{out}/bridge_predictions").upsert(M.new_records(scored))
    return scored


def live_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature rows as they stood at their time, written once to the shared folder."""
    vessel, events = (read_table(spark, data_dir, t) for t in ("vessel", "bridge_events"))
    return stage(spark, live_features(vessel, events), "live-features")


def replay_live_forecasts(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Forecasts of every past time from the features known then, beside those from the features known now."""
    use_utc(spark)
    model = _model(spark, data_dir, version)
    live = ML.score(model, live_feature_table(spark, data_dir)).select("time", LABEL, *MEASURES, "prediction", "probability")
    full = ML.score(model, feature_table(spark, data_dir)).select(
        "time", F.col("prediction").alias("full_prediction"), F.col("probability").alias("full_probability"))
    return live.join(full, "time")


def compare_live_forecasts(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """The classifier on live features against three simple forecasts, block by block.

    These are: a ship is due, a large ship is due, and the bridge opened at the
    same time a week before.
    """
    use_utc(spark)
    scored, _ = forecast_blocks(live_feature_table(spark, data_dir), **settings)
    due = TP.arrivals_due(spark, data_dir).select("time", (F.col("ships_due") > 0).cast("int").alias("ships"),
                                                  (F.col("large_ships_due") > 0).cast("int").alias("large_ships"))
    week = F.col("time") + minutes(7 * 1440)
    before = labelled_times(TP.openings(spark, data_dir)).select(week.alias("time"), F.lit(1).alias("last_week"))
    rows = (scored.withColumnRenamed("prediction", "model").join(due, "time", "left").join(before, "time", "left")
            .fillna(0, ["ships", "large_ships", "last_week"]))
    return compare_forecasts(rows, ["model", "ships", "large_ships", "last_week"])
