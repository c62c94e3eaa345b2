"""Named queries over the AIS message landing (``ais_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bascule.operators import merge, messages
from bascule.operators.recovery import recover_snapshots
from bascule.operators.register import ship_register as ship_register_of
from bascule.session import run_folder, use_utc
from bascule.sources.partitioned import ship_register_store, vessel_store
from bascule.sources.tables import read_table, stage


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "ais_messages")


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.valid_messages(_landing(spark, data_dir))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct landed message decoded into one flat row."""
    return messages.decode_messages(_landing(spark, data_dir)).select(*messages.DECODED_COLUMNS)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that cannot feed consolidation, with the first failing reason."""
    return messages.quarantine_messages(_landing(spark, data_dir))


def filter_message_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages kept by the collector's default skip and allow lists."""
    decoded = messages.decode_messages(_landing(spark, data_dir))
    return messages.message_type_filter(decoded).select("msg_seq", "message_type")


def box_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages positioned inside the stream's subscription box."""
    return messages.box_filter(_valid(spark, data_dir)).select(
        "msg_seq", "ship_id", "latitude", "longitude", "event_time")


def merge_ship_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One guarded snapshot per ship and 10-minute event-time window."""
    merged = merge.merge_windows(_valid(spark, data_dir), guarded=True)
    return merged.select(*merge.MERGED_COLUMNS, "type_counts", "is_complete")


def merge_ship_windows_unguarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """One snapshot per ship and window where every column takes its last non-null value."""
    merged = merge.merge_windows(_valid(spark, data_dir), guarded=False)
    return merged.select(*merge.MERGED_COLUMNS, "type_counts", "is_complete")


def attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of name, type or dimensions within a window, and whether the guard rejected them."""
    return merge.attribute_changes(_valid(spark, data_dir)).select(
        "window_start", "ship_id", "msg_seq", "attribute", "old_value", "new_value", "rejected")


def message_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages per ship, window and message type."""
    return merge.type_counts(merge.with_window(_valid(spark, data_dir)))


def ingest_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window: valid messages, distinct ships and complete snapshots."""
    merged = merge.merge_windows(_valid(spark, data_dir), with_type_counts=False)
    return merge.window_stats(merged)


def top_updaters_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest ships of each window, with the name each was first heard with."""
    return merge.top_updaters(_valid(spark, data_dir), k=3)


def message_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message type: messages, valid ones and distinct ships among the valid."""
    decoded = messages.decode_messages(_landing(spark, data_dir))
    valid = F.col("reason").isNull()
    return (decoded.groupBy("message_type")
                   .agg(F.count(F.lit(1)).alias("messages"),
                        F.count_if(valid).alias("valid"),
                        F.count_distinct(F.when(valid, F.col("ship_id"))).alias("ships")))


def approx_daily_distinct_ships(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact valid messages and a HyperLogLog++ estimate of distinct ships."""
    valid = _valid(spark, data_dir)
    return (valid.groupBy(F.to_date("event_time").alias("day"))
                 .agg(F.count(F.lit(1)).alias("messages"),
                      F.approx_count_distinct("ship_id", rsd).alias("ships_approx")))


def recover_incomplete_snapshots(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Snapshots without type or size, completed from what their ship sent earlier.

    They are upserted into the vessel store at ``store``, a new folder by default.
    """
    merged = stage(spark, merge.merge_windows(_valid(spark, data_dir), with_type_counts=False), "merged")
    found = stage(spark, recover_snapshots(merged, read_table(spark, data_dir, "position_archive")), "recovered")
    vessel_store(spark, store or f"{run_folder(spark, 'recovered')}/vessel").upsert(found)
    return found


def ship_register(spark: SparkSession, data_dir: str, register: str | None = None) -> DataFrame:
    """The period in which each ship's name, type and size held.

    It is written to ``register``, a new folder by default, in place of what was there.
    """
    merged = merge.merge_windows(_valid(spark, data_dir), with_type_counts=False)
    store = ship_register_store(spark, register or f"{run_folder(spark, 'register')}/ships")
    store.replace(ship_register_of(read_table(spark, data_dir, "position_archive"), merged))
    return store.read()
