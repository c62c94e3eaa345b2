"""Traffic and prediction-quality queries against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from bascule.plans import traffic as P
from bascule.plans import traffic_sql as S
from compare import assert_same_rows

CASES = [
    (P.ship_passages, S.SHIP_PASSAGES_SQL),
    (P.passage_speeds, S.PASSAGE_SPEEDS_SQL),
    (P.feature_profile_by_label, S.FEATURE_PROFILE_SQL),
    (P.opening_traffic, S.OPENING_TRAFFIC_SQL),
    (P.daily_prediction_accuracy, S.DAILY_PREDICTION_ACCURACY_SQL),
    (P.feature_drift, S.FEATURE_DRIFT_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf_dir, duck, query, sql):
    assert_same_rows(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_same_rows(query(spark, odd_dir), duck_odd, sql)
