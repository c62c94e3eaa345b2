"""Physical plans: no Python evaluation, no nested-loop or cartesian joins, pruned scans."""

from __future__ import annotations

import pytest

from bascule.plans import archive, features, ingest, monitoring, traffic

QUERIES = [
    features.build_bridge_features, features.build_bridge_features_legacy, features.resample_tracks,
    features.resample_tracks_previous, features.bucket_features, features.bucket_lags, features.horizon_labels,
    features.geofence_positions, ingest.decode_messages, ingest.quarantine_bad_messages,
    ingest.merge_ship_windows, ingest.attribute_changes, ingest.top_updaters_per_window,
    archive.latest_positions, archive.ship_series, archive.track_lines, archive.describe_columns,
    archive.elapsed_since_first_report, archive.visitor_tracks, archive.backfill_vessel_store,
    monitoring.monitoring_classification_report, traffic.ship_passages, traffic.opening_traffic,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_stays_in_the_jvm_without_nested_loops(spark, sf_dir, query):
    plan = _plan(query(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan, node


def test_position_scan_reads_only_the_columns_it_needs(spark, sf_dir):
    plan = _plan(features.parse_position_times(spark, sf_dir))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<ship_id:bigint,time:string>" in scan


def test_box_filter_reaches_the_scan(spark, sf_dir):
    plan = _plan(archive.near_bridge_ships(spark, sf_dir))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude)" in scan
    assert "GreaterThanOrEqual(latitude" in scan


def test_geofence_bounding_box_reaches_the_scan(spark, sf_dir):
    df = features.geofence_positions(spark, sf_dir)
    formatted = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    pushed = [line for line in formatted.split("\n") if line.startswith("PushedFilters")][0]
    assert "GreaterThanOrEqual(latitude" in pushed and "LessThanOrEqual(longitude" in pushed
