"""Monitoring-log queries and metric operators."""

from __future__ import annotations

import pytest

from bascule.operators import evaluation as E
from bascule.plans import monitoring as P
from bascule.plans import monitoring_sql as S
from compare import assert_same_rows

CASES = [
    (P.monitoring_confusion_matrix, S.MONITORING_CONFUSION_MATRIX_SQL),
    (P.monitoring_classification_report, S.MONITORING_CLASSIFICATION_REPORT_SQL),
    (P.monitoring_accuracy, S.MONITORING_ACCURACY_SQL),
    (P.recent_predictions, S.RECENT_PREDICTIONS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf_dir, duck, query, sql):
    assert_same_rows(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_same_rows(query(spark, odd_dir), duck_odd, sql)


def test_no_positive_predictions_take_zero_division(spark):
    df = spark.createDataFrame([(1, 0), (0, 0), (1, 0)], "actual int, predicted int")
    for zd in (0.0, 1.0):
        rep = {r["label"]: r for r in E.classification_report(df, zero_division=zd).collect()}
        assert rep["1"]["precision"] == zd
        assert rep["1"]["recall"] == 0.0
        assert rep["1"]["support"] == 2
        assert rep["0"]["precision"] == pytest.approx(1 / 3)


def test_confusion_matrix_has_four_rows_even_when_empty(spark):
    df = spark.createDataFrame([], "actual int, predicted int")
    rows = E.confusion_matrix(df).collect()
    assert sorted((r["actual"], r["predicted"], r["rows"]) for r in rows) == [
        (0, 0, 0), (0, 1, 0), (1, 0, 0), (1, 1, 0)]
    acc = E.accuracy_report(df).first()
    assert acc["rows"] == 0 and acc["accuracy"] is None
