"""The collector: landed AIS messages to 10-minute ship snapshots.

    landing files -> decode and judge each line once -> landed/ (accepted and set-aside rows, by date)
    landed/ -> windows whose time is up or that changed since -> guarded merge
            -> snapshots, CSV archive, vessel store, per-window ingest counts

A window is due when the arrival clock, the latest ``received_at`` so far, is
more than an hour past its end.  A message is late, and set aside, when it
arrived later than that itself.  Files may land in any order: a timely message
for a window that was merged before makes it due again, and the new snapshots
take the place of the old ones in every output.  So the result is the same as
that of one batch over the whole landing.

The stream keeps no state of its own.  Each micro-batch leaves a short list of
the windows that still wait, and a step reads that list, its own messages and
the dates of the windows that are due, never the whole history.  A step that was
cut short is done again and replaces what it had written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bascule.constants import LATE_AFTER_WINDOW, WINDOW_MINUTES
from bascule.functions.time import floor_to_grid, minutes
from bascule.operators import merge
from bascule.operators.messages import classify_messages
from bascule.schemas import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA, ETA_COLUMNS, VESSEL_COLUMNS, VESSEL_KEY
from bascule.session import file_system
from bascule.sources.partitioned import PART, PartitionedTable, vessel_store
from bascule.sources.stream import message_stream
from bascule.sources.tables import make_folder, path_exists, stage

log = logging.getLogger(__name__)

SNAPSHOT_COLUMNS = ("window_start", *ARCHIVE_COLUMNS)
#: Snapshots have whole-number ETA parts.
SNAPSHOT_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()), *[
    T.StructField(f.name, T.IntegerType() if f.name in ETA_COLUMNS else f.dataType) for f in ARCHIVE_SCHEMA.fields]])
STATS_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()), *[
    T.StructField(c, T.LongType()) for c in ("updates", "ships", "complete_ships")]])
REJECTED_COLUMNS = ("msg_seq", "received_at", "reason", "line")


def _deadline(window_minutes: int):
    return F.col("window_start") + minutes(window_minutes) + F.expr(f"INTERVAL {LATE_AFTER_WINDOW}")


def judged_messages(landing: DataFrame, window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Every landed row decoded, with its window and the reason why it is set aside, if it is.

    Reasons are the decoding ones and 'late'.
    """
    classified = merge.with_window(classify_messages(landing), window_minutes)
    late = F.when(F.col("received_at") > _deadline(window_minutes), "late")
    return classified.withColumn("reason", F.coalesce("reason", late))


def accepted_and_rejected(landing: DataFrame, window_minutes: int = WINDOW_MINUTES) -> tuple[DataFrame, DataFrame]:
    """Split landed rows into valid, timely messages and set-aside rows with a reason."""
    judged = judged_messages(landing, window_minutes)
    return judged.where("reason is null"), judged.where("reason is not null").select(*REJECTED_COLUMNS)


def collected_snapshots_batch(landing: DataFrame) -> DataFrame:
    """What the collector emits for a landing, as one batch: complete guarded snapshots of timely valid messages."""
    accepted, _ = accepted_and_rejected(landing)
    merged = merge.merge_windows(accepted.dropDuplicates(["msg_seq"]), with_type_counts=False)
    return merged.where("is_complete").select(*SNAPSHOT_COLUMNS)


def rejected_by_period(judged: DataFrame, period_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Per period of arrival and reason, the set-aside messages and all messages of the period, each counted once."""
    period = floor_to_grid("received_at", period_minutes).alias("period_start")
    counts = judged.select("msg_seq", period, "reason").distinct().groupBy("period_start", "reason").agg(
        F.count("*").alias("messages"))
    received = F.sum("messages").over(Window.partitionBy("period_start"))
    return counts.withColumn("received", received).where("reason is not null")


def window_date():
    """The partition of a window: its UTC date."""
    return F.coalesce(F.date_format("window_start", "yyyy-MM-dd"), F.lit("other"))


class Collector:
    """The folders of one collector and the steps that fill them.

    ``out`` receives ``landed/``, ``waiting/``, ``snapshots/`` and
    ``window_stats/``; ``archive`` (default ``out/archive``) the CSV archive, by
    date; ``store`` (default ``out/vessel``) the vessel store.
    """

    def __init__(self, spark: SparkSession, out: str, archive: str | None = None, store: str | None = None,
                 window_minutes: int = WINDOW_MINUTES):
        self.spark, self.out, self.window_minutes = spark, out.rstrip("/"), window_minutes
        self.archive = (archive or f"{self.out}/archive").rstrip("/")
        self.store = vessel_store(spark, store or f"{self.out}/vessel")
        self.snapshots = PartitionedTable(spark, f"{self.out}/snapshots", SNAPSHOT_SCHEMA, ["window_start", "ship_id"], window_date())
        self.window_stats = PartitionedTable(spark, f"{self.out}/window_stats", STATS_SCHEMA, ["window_start"], window_date())
        self.failed_batches: list[int] = []
        for name in ("landed", "waiting"):
            make_folder(spark, f"{self.out}/{name}")

    # --- landed messages

    def land(self, batch: DataFrame, batch_id: int) -> None:
        """Write the judged rows of a micro-batch, by date and accepted and set-aside ones apart, in one pass."""
        rejected = F.col("reason").isNotNull()
        (batch.withColumns({"set_aside": rejected, "line": F.when(rejected, F.col("line")), PART: window_date(), "batch": F.lit(batch_id)})
              .write.partitionBy("set_aside", PART, "batch").mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").parquet(f"{self.out}/landed"))

    def landed(self, *folders: str) -> DataFrame:
        """All judged rows so far, or those in some folders; a message that was delivered again appears again."""
        empty = judged_messages(self.spark.createDataFrame([], "msg_seq long, received_at timestamp, line string"))
        schema = empty.withColumns({"set_aside": F.lit(False), PART: F.lit(""), "batch": F.lit(0)}).schema
        root = f"{self.out}/landed"
        return self.spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/{f}" for f in folders] or [root])

    def rejected(self) -> DataFrame:
        """The set-aside messages, each once, with the reason.

        A copy of a message that was merged in time is not one of them.
        """
        landed = self.landed()
        merged = landed.where("not set_aside").select("msg_seq")
        return landed.where("set_aside").select(*REJECTED_COLUMNS).distinct().join(merged, "msg_seq", "left_anti")

    def rejected_counts(self) -> DataFrame:
        """How many messages were set aside for each reason."""
        return self.rejected().groupBy("reason").agg(F.count("*").alias("messages"))

    # --- windows that wait for their merge

    def _list(self, batch_id: int, drained: bool = False) -> str:
        return f"{self.out}/waiting/batch={batch_id}{'-drained' if drained else ''}"

    def waiting(self, batch_id: int) -> DataFrame:
        """(window_start, clock): the windows not merged since they changed, as of a micro-batch.

        A row without a window carries the arrival clock.
        """
        table = self.spark.read.schema("window_start timestamp, clock timestamp")
        for drained in (True, False):
            if path_exists(self.spark, f"{self._list(batch_id, drained)}/_SUCCESS"):
                return table.parquet(self._list(batch_id, drained))
        return self.spark.createDataFrame([], "window_start timestamp, clock timestamp")

    def _touched(self, batch_id: int) -> DataFrame:
        """The windows that the accepted messages of a micro-batch belong to, and the latest arrival in it."""
        fs, pattern = file_system(self.spark, f"{self.out}/landed/*/*/batch={batch_id}")
        folders = [f"{p.getParent().getParent().getName()}/{p.getParent().getName()}/{p.getName()}"
                   for p in (s.getPath() for s in fs.globStatus(pattern) or [])]
        if not folders:
            return self.spark.createDataFrame([], "window_start timestamp, clock timestamp")
        window = F.when(~F.col("set_aside"), F.col("window_start")).alias("window_start")
        return self.landed(*folders).groupBy(window).agg(F.max("received_at").alias("clock"))

    def step(self, batch: DataFrame, batch_id: int, live: bool = True) -> None:
        """Land a micro-batch, merge the windows that are due (if ``live``) and note the ones that wait."""
        if path_exists(self.spark, f"{self._list(batch_id)}/_SUCCESS"):
            return
        self.land(batch, batch_id)
        windows = stage(self.spark, self.waiting(batch_id - 1).union(self._touched(batch_id))
                        .groupBy("window_start").agg(F.max("clock").alias("clock")), "waiting")
        clock = windows.agg(F.max("clock")).first()[0]
        due = F.coalesce(_deadline(self.window_minutes) < F.lit(clock), F.lit(False)) if live and clock else F.lit(False)
        self.merge(windows.where(due), batch_id)
        left = windows.where(~due).select("window_start", F.lit(clock).cast("timestamp").alias("clock"))
        clock_row = self.spark.createDataFrame([(None, clock)], "window_start timestamp, clock timestamp")
        left.union(clock_row).distinct().coalesce(1).write.mode("overwrite").parquet(self._list(batch_id))

    def last_batch(self) -> int:
        """The newest micro-batch whose step is complete, -1 for none."""
        fs, pattern = file_system(self.spark, f"{self.out}/waiting/batch=*/_SUCCESS")
        names = [s.getPath().getParent().getName() for s in fs.globStatus(pattern) or []]
        return max((int(n.removeprefix("batch=").removesuffix("-drained")) for n in names), default=-1)

    def drain(self) -> None:
        """Merge every window that waits, whatever the arrival clock says."""
        last = self.last_batch()
        windows = self.waiting(last)
        self.merge(windows.where("window_start is not null"), last)
        if last >= 0 and not path_exists(self.spark, f"{self._list(last, True)}/_SUCCESS"):
            windows.where("window_start is null").coalesce(1).write.mode("overwrite").parquet(self._list(last, True))

    def restate_late(self) -> DataFrame:
        """Merge the windows that late messages belong to once more, now with these messages.

        The late messages count as accepted from then on.  Returns the snapshots
        that are new or have changed, with ``change``, the number of late_messages
        and the time text of the old snapshot; a second run finds none.
        """
        set_aside, merged = (self.landed().where(f"{'not ' * (not x)}set_aside") for x in (True, False))
        late = stage(self.spark, set_aside.where("reason = 'late'").dropDuplicates(["msg_seq"])
                     .join(merged.select("msg_seq"), "msg_seq", "left_anti").withColumn("reason", F.lit(None).cast("string")), "late")
        groups = late.groupBy("window_start", "ship_id").agg(F.count("*").alias("late_messages"))
        parts = [r[0] for r in late.select(window_date()).distinct().collect()]
        if not parts:
            groups = self.spark.createDataFrame([], groups.schema)
        before = stage(self.spark, self.snapshots.read(parts).join(groups, ["window_start", "ship_id"], "left_semi"), "before")
        if parts:
            fs, pattern = file_system(self.spark, f"{self.out}/landed/*/*/batch=-*")
            numbers = [int(s.getPath().getName().removeprefix("batch=")) for s in fs.globStatus(pattern) or []]
            restated = min(numbers, default=0) - 1  # batches of the stream count up from 0
            self.land(late, restated)
            self.merge(late.select("window_start").distinct(), restated)
        old = before.select("window_start", "ship_id", F.struct(*ARCHIVE_COLUMNS).alias("_old"))
        now = self.snapshots.read(parts).join(groups, ["window_start", "ship_id"]).join(old, ["window_start", "ship_id"], "left")
        return (now.where(~F.col("_old").eqNullSafe(F.struct(*ARCHIVE_COLUMNS)))
                .select("window_start", "ship_id", F.when(F.col("_old").isNull(), "new").otherwise("changed").alias("change"),
                        "late_messages", F.col("_old.time").alias("old_time"), *ARCHIVE_COLUMNS[1:]))

    # --- outputs

    def merge(self, windows: DataFrame, batch_id: int) -> None:
        """Merge all accepted messages of some windows and put the result in place of what the outputs had."""
        dates = [f"set_aside=false/{PART}={r[0]}" for r in windows.select(window_date()).distinct().collect()]
        if not dates:
            return
        valid = (self.landed(*dates).join(windows.select("window_start"), "window_start")
                 .drop("window_start", "set_aside", PART, "batch").dropDuplicates(["msg_seq"]))
        merged = stage(self.spark, merge.merge_windows(valid, minutes=self.window_minutes, with_type_counts=False), "merged")
        complete = merged.where("is_complete")
        parts = [d.rpartition("=")[2] for d in dates]
        before = self.snapshots.read(parts).join(windows.select("window_start"), "window_start", "left_semi")
        try:
            self.store.upsert(complete.select(*VESSEL_COLUMNS), before.select(*VESSEL_KEY))
        except Exception:
            # The archive gets these rows all the same; the backfill job inserts them later.
            log.exception("vessel store write failed in batch %s; left for backfill", batch_id)
            self.failed_batches.append(batch_id)
        self.snapshots.upsert(complete)
        (self.snapshots.read(parts).select(*ARCHIVE_COLUMNS, window_date().alias(PART)).hint("rebalance", PART)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART)
             .option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
             .csv(self.archive))
        self.window_stats.upsert(merge.window_stats(merged))


def start_collector(collector: Collector, landing: str, available_now: bool = False, live: bool = True,
                    processing_time: str = "60 seconds", max_files_per_trigger: int | None = None):
    """Start landing messages; ``live`` also merges windows that are due after each micro-batch."""
    stream = message_stream(collector.spark, landing, max_files_per_trigger)
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return (judged_messages(stream, collector.window_minutes).writeStream
            .foreachBatch(lambda batch, batch_id: collector.step(batch, batch_id, live))
            .option("checkpointLocation", f"{collector.out}/_checkpoints/landed").trigger(**trigger).start())


def run_collector(spark: SparkSession, landing: str, out: str, timeout_s: float | None = None, drain: bool = False,
                  archive: str | None = None, store: str | None = None, **options) -> Collector:
    """Run the collector until ``timeout_s`` (or forever), then stop cleanly.

    ``drain=True`` reads everything landed so far and then merges every window
    that waits, for replays of a finished landing.  Otherwise these windows wait
    in ``out`` for the next run.
    """
    collector = Collector(spark, out, archive, store)
    query = start_collector(collector, landing, available_now=drain, live=not drain, **options)
    try:
        query.awaitTermination(timeout_s) if timeout_s and not drain else query.awaitTermination()
    finally:
        query.stop()
    if drain:
        collector.drain()
    return collector
