"""The streaming collector and progress counter against their batch definitions."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bascule.operators import merge
from bascule.schemas import VESSEL_COLUMNS
from bascule.session import run_folder
from bascule.sources.tables import read_table
from bascule.streaming import collector
from compare import rows_of


# A made-up valid message dated years ahead of all others.
FUTURE_LINE = ('{"MessageType":"PositionReport","MetaData":{"MMSI":265000001,"ShipName":"AHEAD","latitude":59.2,'
               '"longitude":17.6,"time_utc":"2031-05-01 10:00:00 +0000 UTC"},'
               '"Message":{"PositionReport":{"TrueHeading":90,"Sog":5.0}}}')


@pytest.fixture(scope="module")
def newest_first(spark, odd_dir):
    """The odd landing with a message dated years ahead, and four files of it, the newest to be read first."""
    landing = read_table(spark, odd_dir, "ais_messages")
    first = landing.agg(F.min("received_at")).first()[0]
    ahead = spark.createDataFrame([(987_654_321_987, first, FUTURE_LINE)], "msg_seq long, received_at timestamp, line string")
    landing = landing.unionByName(ahead)
    parts = landing.withColumn("_part", F.ntile(4).over(Window.orderBy(F.desc("received_at"), "msg_seq"))).cache()
    return landing, [parts.where(F.col("_part") == i).drop("_part") for i in range(1, 5)]


def _deliver(parts, folder):
    """One file after the other, each newer on disk than the one before, as the file source reads them."""
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)


def _same(streamed, batch):
    assert sorted(rows_of(streamed), key=str) == sorted(rows_of(batch.select(*streamed.columns)), key=str)


def _same_outputs(spark, done, landing):
    """Every output of the collector holds what one batch over the whole landing gives."""
    streamed = done.snapshots.read()
    _same(streamed, collector.collected_snapshots_batch(landing))
    archive = spark.read.option("header", True).csv(done.archive)
    assert sorted((int(r["ship_id"]), r["time"]) for r in archive.collect()) == sorted(
        (r["ship_id"], r["time"]) for r in streamed.collect())
    _same(done.store.read(), streamed.select(*VESSEL_COLUMNS))
    accepted, _ = collector.accepted_and_rejected(landing)
    merged = merge.merge_windows(accepted.dropDuplicates(["msg_seq"]), with_type_counts=False)
    _same(done.window_stats.read(), merge.window_stats(merged))


def test_collector_loses_nothing_whatever_the_file_order_and_restarts(spark, newest_first):
    landing, parts = newest_first
    out = run_folder(spark, "collector-restart")
    _deliver(parts[:2], f"{out}/landing")
    half = collector.Collector(spark, out)
    collector.start_collector(half, f"{out}/landing", available_now=True, live=False,
                              max_files_per_trigger=1).awaitTermination()
    _deliver(parts[2:], f"{out}/landing")
    done = collector.run_collector(spark, f"{out}/landing", out, drain=True, max_files_per_trigger=1)
    _same_outputs(spark, done, landing)
    _, rejected = collector.accepted_and_rejected(landing)
    expected = rejected.distinct().groupBy("reason").count()
    assert {tuple(r) for r in done.rejected_counts().collect()} == {tuple(r) for r in expected.collect()}


def test_windows_are_merged_again_when_later_files_change_them(spark, newest_first):
    landing, _ = newest_first
    out = run_folder(spark, "collector-changed")
    mixed = landing.withColumn("_part", F.abs(F.xxhash64("msg_seq")) % 2).cache()
    halves = [mixed.where(F.col("_part") == i).drop("_part") for i in range(2)]
    _deliver(halves[:1], f"{out}/landing")
    done = collector.run_collector(spark, f"{out}/landing", out, drain=True)
    _same_outputs(spark, done, halves[0])
    _deliver(halves[1:] + halves[:1], f"{out}/landing")  # the first file comes again
    live = collector.Collector(spark, out)
    collector.start_collector(live, f"{out}/landing", available_now=True, max_files_per_trigger=1).awaitTermination()
    last = live.last_batch()
    assert last == 2 and live.waiting(last).where("window_start is not null").count() < live.window_stats.read().count()
    done = collector.run_collector(spark, f"{out}/landing", out, drain=True)
    _same_outputs(spark, done, landing)


def test_late_messages_are_merged_when_restated(spark, newest_first):
    landing, _ = newest_first
    out = run_folder(spark, "collector-late")
    _deliver([landing], f"{out}/landing")
    done = collector.run_collector(spark, f"{out}/landing", out, drain=True)
    key = lambda r: (r["window_start"], r["ship_id"])
    before = {key(r): r for r in done.snapshots.read().collect()}
    changes = done.restate_late().collect()
    judged = collector.judged_messages(landing).where("reason is null or reason = 'late'").dropDuplicates(["msg_seq"]).cache()
    full = merge.merge_windows(judged, with_type_counts=False).where("is_complete").select(*collector.SNAPSHOT_COLUMNS)
    _same(done.snapshots.read(), full)
    _same(done.store.read(), full.select(*VESSEL_COLUMNS))
    late = {key(r): r["count"] for r in judged.where("reason = 'late'").groupBy("window_start", "ship_id").count().collect()}
    want = {(k, "changed" if k in before else "new", late[k], before[k]["time"] if k in before else None)
            for k, r in {key(r): r for r in full.collect()}.items() if k in late and before.get(k) != r}
    assert {(key(r), r["change"], r["late_messages"], r["old_time"]) for r in changes} == want and want
    assert done.restate_late().collect() == []


def test_a_step_done_twice_changes_nothing(spark, newest_first):
    _, parts = newest_first
    out = run_folder(spark, "collector-twice")
    done = collector.Collector(spark, out)
    judged = collector.judged_messages(parts[0])
    done.land(judged, 0)  # as if the first attempt had stopped here
    done.step(judged, 0)
    before = rows_of(done.snapshots.read())
    done.step(judged, 0)
    assert before and sorted(rows_of(done.snapshots.read()), key=str) == sorted(before, key=str)
    assert done.landed().count() == parts[0].count()
