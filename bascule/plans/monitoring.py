"""Named queries over the prediction monitoring log (``bridge_predictions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bascule.operators import evaluation as E
from bascule.operators import monitoring as M
from bascule.operators.events import localize_bridge_events
from bascule.session import run_folder, use_utc
from bascule.sources.partitioned import prediction_log
from bascule.sources.tables import read_table, stage


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "bridge_predictions")


def monitoring_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged live predictions counted by actual outcome and predicted class."""
    return E.confusion_matrix(M.logged_classes(_log(spark, data_dir)))


def monitoring_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of the logged live predictions."""
    return E.classification_report(M.logged_classes(_log(spark, data_dir)), zero_division=0.0)


def monitoring_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, error count and error rate of the logged live predictions."""
    return E.accuracy_report(M.logged_classes(_log(spark, data_dir)))


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four most recent log rows, newest first."""
    return M.recent(_log(spark, data_dir), 4)


def reconcile_prediction_outcomes(spark: SparkSession, data_dir: str, log: str | None = None) -> DataFrame:
    """The prediction log with outcomes as the bridge feed shows them now, beside those logged at first.

    The corrected rows are upserted into the log at ``log``, a new folder by default.
    """
    events = localize_bridge_events(read_table(spark, data_dir, "bridge_events"))
    found = stage(spark, M.reconciled_outcomes(_log(spark, data_dir), events), "outcomes")
    prediction_log(spark, log or f"{run_folder(spark, 'outcomes')}/bridge_predictions").upsert(found)
    return found
