"""End-to-end jobs with side effects: they read tables, write partitioned tables and report.

Each job is one function taking explicit paths, so a scheduler (cron,
Airflow, a cluster job service) can run it; ``python -m bascule`` exposes
them on the command line.  Suggested periods: features
every 3 hours, training every 12 hours, scoring every 6 hours; backfill on
demand; the collector continuously.
"""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from bascule.constants import LABEL, MODEL_NAME
from bascule.ml import model as ML
from bascule.ml.registry import ModelRegistry
from bascule.operators import backfill as B
from bascule.operators import evaluation as E
from bascule.operators import monitoring as M
from bascule.operators.archive import load_archive
from bascule.operators.features import build_features, unparsed_time_count
from bascule.plans import features as FP
from bascule.plans import models as MP
from bascule.session import use_utc
from bascule.sources.partitioned import feature_store, prediction_log, vessel_store
from bascule.sources.tables import read_bridge_events, read_position_archive, stage

log = logging.getLogger(__name__)


def feature_job(spark: SparkSession, vessel_path: str, events_path: str, out_path: str,
                legacy: bool = False) -> dict:
    """Recompute the feature table from the store and the bridge feed; upsert it on ``time``."""
    use_utc(spark)
    vessel = vessel_store(spark, vessel_path).read()
    events = read_bridge_events(spark, events_path)
    unparsed = unparsed_time_count(vessel).first()["unparsed_rows"]
    table = stage(spark, build_features(vessel, events, legacy=legacy), "features")
    feature_store(spark, out_path).upsert(table)
    report = {"unparsed_vessel_rows": unparsed, "feature_rows": table.count()}
    log.info("feature job: %s", report)
    return report


def backfill_job(spark: SparkSession, archive_path: str, store_path: str) -> dict:
    """Insert archive rows whose (ship_id, time) the store lacks; skip the write when none is missing."""
    use_utc(spark)
    archive = read_position_archive(spark, archive_path)
    store = vessel_store(spark, store_path)
    stored = store.read()
    report = B.overlap_report(archive, stored).first().asDict()
    report["written"] = report["missing_keys"] > 0
    if report["written"]:
        store.upsert(stage(spark, B.missing_rows(archive, stored), "backfill"))
    log.info("backfill job: %s", report)
    return report


def archive_load_job(spark: SparkSession, archive_path: str, out_path: str, quarantine_path: str) -> dict:
    """Load the CSV archive: valid rows to ``out_path``, invalid ones apart with their count."""
    use_utc(spark)
    loaded = stage(spark, load_archive(read_position_archive(spark, archive_path)), "archive-load")
    loaded.where("valid").drop("valid").write.mode("errorifexists").parquet(out_path)
    bad = loaded.where(~F.col("valid"))
    bad.write.mode("errorifexists").parquet(quarantine_path)
    return {"rows": loaded.count(), "quarantined": bad.count()}


def train_job(spark: SparkSession, features_path: str, registry_root: str | None = None, **params) -> dict:
    """Train on the stored feature table, register a version, report the hold-out metrics."""
    use_utc(spark)
    table = feature_store(spark, features_path).read()
    registry = ModelRegistry(spark, registry_root)
    row, scored = MP.train_classifier(spark, table, registry, **params)
    pairs = scored.select(F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted"))
    report = row.first().asDict()
    report["confusion_matrix"] = [r.asDict() for r in E.confusion_matrix(pairs).collect()]
    report["classification_report"] = [r.asDict() for r in E.classification_report(pairs).collect()]
    log.info("train job: %s", report)
    return report


def inference_job(spark: SparkSession, features_path: str, log_path: str, registry_root: str | None = None,
                  name: str = MODEL_NAME, version: int | None = None) -> dict:
    """Score the newest feature row, upsert it into the monitoring log, report the latest rows."""
    use_utc(spark)
    table = feature_store(spark, features_path).read()
    model, version = ModelRegistry(spark, registry_root).load(name, version)
    latest = FP.latest_rows(table, "time", 1)
    scored = ML.score(model, latest)
    new = M.new_records(scored)
    frames = FP.prediction_frames_of(latest).first()
    log_table = prediction_log(spark, log_path)
    log_table.upsert(new)
    report = {"model_version": version, "history_frame": (frames["history_from"], frames["history_to"]),
              "forecast_frame": (frames["forecast_from"], frames["forecast_to"]),
              "new_row": new.first().asDict(),
              "recent": [r.asDict() for r in M.recent(log_table.read(), 4).collect()]}
    log.info("inference job: %s", report)
    return report


def monitoring_report(spark: SparkSession, log_path: str) -> dict:
    """Confusion matrix, classification report and accuracy of the monitoring log."""
    classes = M.logged_classes(prediction_log(spark, log_path).read())
    return {"confusion_matrix": [r.asDict() for r in E.confusion_matrix(classes).collect()],
            "classification_report": [r.asDict() for r in E.classification_report(classes).collect()],
            "accuracy": E.accuracy_report(classes).first().asDict()}
