"""Message-landing queries against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from bascule.plans import ingest as P
from bascule.plans import ingest_sql as S
from compare import assert_same_rows

CASES = [
    (P.decode_messages, S.DECODE_MESSAGES_SQL),
    (P.quarantine_bad_messages, S.QUARANTINE_BAD_MESSAGES_SQL),
    (P.filter_message_types, S.FILTER_MESSAGE_TYPES_SQL),
    (P.box_messages, S.BOX_MESSAGES_SQL),
    (P.merge_ship_windows, S.MERGE_SHIP_WINDOWS_SQL),
    (P.merge_ship_windows_unguarded, S.MERGE_SHIP_WINDOWS_UNGUARDED_SQL),
    (P.attribute_changes, S.ATTRIBUTE_CHANGES_SQL),
    (P.message_type_counts, S.MESSAGE_TYPE_COUNTS_SQL),
    (P.ingest_window_stats, S.INGEST_WINDOW_STATS_SQL),
    (P.top_updaters_per_window, S.TOP_UPDATERS_PER_WINDOW_SQL),
    (P.message_type_totals, S.MESSAGE_TYPE_TOTALS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf_dir, duck, query, sql):
    assert_same_rows(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_same_rows(query(spark, odd_dir), duck_odd, sql)


def test_approx_daily_distinct_ships_within_five_percent(spark, odd_dir):
    from pyspark.sql import functions as F
    from bascule.operators.messages import valid_messages
    from bascule.sources.tables import read_table
    approx = P.approx_daily_distinct_ships(spark, odd_dir)
    exact = (valid_messages(read_table(spark, odd_dir, "ais_messages"))
             .groupBy(F.to_date("event_time").alias("day"))
             .agg(F.count_distinct("ship_id").alias("ships"), F.count(F.lit(1)).alias("n")))
    rows = approx.join(exact, "day").collect()
    assert rows and len(rows) == exact.count()
    for r in rows:
        assert r["messages"] == r["n"]
        assert abs(r["ships_approx"] - r["ships"]) <= 0.05 * r["ships"]
