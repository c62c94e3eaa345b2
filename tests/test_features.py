"""The feature-table queries against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from bascule.plans import features as P
from bascule.plans import features_sql as S
from compare import assert_same_rows

CASES = [
    (P.parse_position_times, S.PARSE_POSITION_TIMES_SQL),
    (P.geofence_positions, S.GEOFENCE_POSITIONS_SQL),
    (P.bridge_geometry, S.BRIDGE_GEOMETRY_SQL),
    (P.bridge_geometry_legacy, S.BRIDGE_GEOMETRY_LEGACY_SQL),
    (P.resample_tracks, S.RESAMPLE_TRACKS_SQL),
    (P.resample_tracks_previous, S.RESAMPLE_TRACKS_PREVIOUS_SQL),
    (P.bucket_features, S.BUCKET_FEATURES_SQL),
    (P.bucket_lags, S.BUCKET_LAGS_SQL),
    (P.localize_bridge_events_query, S.LOCALIZE_BRIDGE_EVENTS_SQL),
    (P.localize_bridge_events_legacy, S.LOCALIZE_BRIDGE_EVENTS_LEGACY_SQL),
    (P.horizon_labels, S.HORIZON_LABELS_SQL),
    (P.build_bridge_features, S.BUILD_BRIDGE_FEATURES_SQL),
    (P.build_bridge_features_legacy, S.BUILD_BRIDGE_FEATURES_LEGACY_SQL),
    (P.class_ratio, S.CLASS_RATIO_SQL),
    (P.train_test_split, S.TRAIN_TEST_SPLIT_SQL),
    (P.latest_feature_row, S.LATEST_FEATURE_ROW_SQL),
    (P.prediction_frames, S.PREDICTION_FRAMES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, query, sql):
    assert_same_rows(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query,sql", CASES[:13], ids=[c[0].__name__ for c in CASES[:13]])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_same_rows(query(spark, odd_dir), duck_odd, sql)
