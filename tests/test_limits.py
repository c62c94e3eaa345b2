"""Hand-made rows for the edges of the message, time, numbering and store rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bascule.functions.time import local_to_utc
from bascule.operators.messages import classify_messages
from bascule.operators.ranking import consecutive_rank, exact_percentiles
from bascule.plans import archive as P

# Made-up messages: a good one, one with text behind it, and one whose only text type is nested.
META = '"MetaData":{"MMSI":1,"ShipName":"A","latitude":1.0,"longitude":1.0,"time_utc":"2025-03-01 10:00:00 +0000 UTC"}'
GOOD = '{"MessageType":"PositionReport",' + META + "}"
NESTED = '{"MessageType":7,"Message":{"MessageType":"PositionReport"},' + META + "}"


def test_lines_with_text_behind_the_object_or_a_type_that_is_no_text_are_set_aside(spark):
    now = dt.datetime(2025, 3, 1, 10)
    repeated = GOOD.replace('"MMSI":1,', '"MMSI":2,"MMSI":1,')
    rows = [(1, now, GOOD), (2, now, GOOD + " trailing"), (3, now, NESTED), (4, now, repeated), (5, now, "[" + GOOD + "]"),
            (6, now, GOOD + "," + GOOD), (7, now, "{}"), (8, now, ""), (9, now, '"text"')]
    landing = spark.createDataFrame(rows, "msg_seq long, received_at timestamp, line string")
    assert {r["msg_seq"]: r["reason"] for r in classify_messages(landing).collect()} == {
        1: None, 2: "not_json", 3: "no_type", 4: None, 5: "not_json", 6: "not_json", 7: "no_type", 8: "not_json", 9: "not_json"}


def test_second_60_is_no_local_time(spark):
    df = spark.createDataFrame([("2025-03-01 10:00:60",), ("2025-03-01 10:00:59",)], "t string")
    assert [r[0] is None for r in df.select(local_to_utc("t", "Europe/Stockholm")).collect()] == [True, False]


def test_numbers_and_percentiles_do_not_depend_on_shared_exchanges(spark):
    n = 200_000
    rows = spark.range(n, numPartitions=7).select(
        F.timestamp_seconds(1_740_000_000 + F.pmod(F.xxhash64("id"), F.lit(4_000_000))).alias("at"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1_000_003)).cast("double").alias("v"), F.lit("g").alias("g"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        seq = consecutive_rank(rows, ["at", "v"])
        assert tuple(seq.agg(F.min("seq"), F.max("seq"), F.count_distinct("seq")).first()) == (1, n, n)
        exact = rows.agg(F.percentile("v", F.array(F.lit(0.25), F.lit(0.5)))).first()[0]
        found = exact_percentiles(rows, "g", "v", (0.25, 0.5)).first()
        assert [found["p25"], found["p50"]] == exact
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_backfill_takes_an_absent_store_for_empty(spark, sf_dir, tmp_path):
    P.read_table(spark, sf_dir, "position_archive").write.parquet(str(tmp_path / "position_archive.parquet"))
    stored = P.backfill_vessel_store(spark, str(tmp_path))
    assert stored.count() == stored.dropDuplicates(["ship_id", "time"]).count() > 0
