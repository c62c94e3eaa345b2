"""Position-archive, profiling and backfill queries against reference SQL and brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bascule.operators import backfill as B
from bascule.plans import archive as P
from bascule.plans import archive_sql as S
from bascule.sources.tables import read_table
from compare import assert_same_rows

CASES = [
    (P.load_position_archive, S.LOAD_POSITION_ARCHIVE_SQL),
    (P.latest_positions, S.LATEST_POSITIONS_SQL),
    (P.elapsed_since_first_report, S.ELAPSED_SINCE_FIRST_REPORT_SQL),
    (P.track_lines, S.TRACK_LINES_SQL),
    (P.track_bounds, S.TRACK_BOUNDS_SQL),
    (P.visitor_tracks, S.VISITOR_TRACKS_SQL),
    (P.distinct_ships, S.DISTINCT_SHIPS_SQL),
    (P.near_bridge_ships, S.NEAR_BRIDGE_SHIPS_SQL),
    (P.inconsistent_ship_types, S.INCONSISTENT_SHIP_TYPES_SQL),
    (P.near_bridge_inconsistent_types, S.NEAR_BRIDGE_INCONSISTENT_TYPES_SQL),
    (P.conflicting_ship_types, S.CONFLICTING_SHIP_TYPES_SQL),
    (P.describe_columns, S.DESCRIBE_COLUMNS_SQL),
    (P.null_profile, S.NULL_PROFILE_SQL),
    (P.constant_eta_fields, S.CONSTANT_ETA_FIELDS_SQL),
    (P.size_histogram, S.SIZE_HISTOGRAM_SQL),
    (P.top_ships, S.TOP_SHIPS_SQL),
    (P.preview_rows, S.PREVIEW_ROWS_SQL),
    (P.time_to_seconds_text, S.TIME_TO_SECONDS_TEXT_SQL),
    (P.backfill_overlap_report, S.BACKFILL_OVERLAP_REPORT_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf_dir, duck, query, sql):
    assert_same_rows(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_same_rows(query(spark, odd_dir), duck_odd, sql)


def test_ship_series_numbers_the_busiest_ship_in_time_order(spark, odd_dir):
    out = P.ship_series(spark, odd_dir).orderBy("seq").collect()
    seqs = [r["seq"] for r in out]
    assert seqs == list(range(1, len(out) + 1))
    keys = [(r["event_time"], r["time"]) for r in out]
    assert keys == sorted(keys)
    clean = P._clean(spark, odd_dir)
    counts = clean.groupBy("ship_id").count().orderBy(F.desc("count"), "ship_id").first()
    assert len(out) == counts["count"]


def test_ship_series_is_independent_of_partition_count(spark, odd_dir):
    from bascule.operators.archive import ship_series
    clean = P._clean(spark, odd_dir)
    a = ship_series(clean).orderBy("seq").select("seq", "event_time", "time").collect()
    b = ship_series(clean.repartition(3)).orderBy("seq").select("seq", "event_time", "time").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_approx_quantiles_rank_error_within_one_percent(spark, odd_dir):
    approx = {r["column"]: r for r in P.approx_column_quantiles(spark, odd_dir).collect()}
    archive = read_table(spark, odd_dir, "position_archive")
    for col in ("latitude", "ship_speed", "length", "eta_hour"):
        values = sorted(r[0] for r in archive.select(F.col(col).cast("double")).collect() if r[0] is not None)
        n = len(values)
        assert approx[col]["count"] == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = approx[col][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (col, name, v)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_backfill_inserts_exactly_the_missing_keys_and_is_idempotent(spark, odd_dir):
    archive = read_table(spark, odd_dir, "position_archive")
    stored = read_table(spark, odd_dir, "vessel")
    after = B.backfilled_store(archive, stored)
    keys = ["ship_id", "time"]
    arch_keys = {tuple(r) for r in archive.select(*keys).distinct().collect()}
    stored_keys = {tuple(r) for r in stored.select(*keys).distinct().collect()}
    missing = B.missing_rows(archive, stored)
    got_missing = [tuple(r) for r in missing.select(*keys).collect()]
    assert len(got_missing) == len(set(got_missing))
    assert set(got_missing) == arch_keys - stored_keys
    assert after.count() == stored.count() + len(got_missing)
    assert B.missing_rows(archive, after).count() == 0
    assert after.select(*keys).distinct().count() == after.count()
