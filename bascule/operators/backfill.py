"""Backfill of the keyed vessel store from the position archive.

Keys are (ship_id, time) with time compared as raw text.  The missing rows
are a null-safe anti-join, so a second run finds nothing to insert.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bascule.schemas import VESSEL_COLUMNS, VESSEL_KEY
from bascule.sources.tables import same_key


def archive_as_store_rows(archive: DataFrame, keys: Sequence[str] = VESSEL_KEY) -> DataFrame:
    """Archive rows projected to the 13 store columns, one per key (any one of repeats)."""
    return archive.select(*VESSEL_COLUMNS).dropDuplicates(list(keys))


def missing_rows(archive: DataFrame, stored: DataFrame, keys: Sequence[str] = VESSEL_KEY) -> DataFrame:
    """Archive rows (store columns, one per key) whose key the store lacks."""
    candidates = archive_as_store_rows(archive, keys)
    stored_keys = stored.select(*keys).distinct()
    return candidates.join(stored_keys, same_key(candidates, stored_keys, keys), "left_anti")


def overlap_report(archive: DataFrame, stored: DataFrame, keys: Sequence[str] = VESSEL_KEY) -> DataFrame:
    """One row: archive rows, distinct archive keys, keys already stored and keys still missing."""
    archive_keys = archive.select(*keys).distinct()
    stored_keys = stored.select(*keys).distinct().withColumn("_stored", F.lit(True))
    flagged = archive_keys.join(stored_keys, same_key(archive_keys, stored_keys, keys), "left")
    counts = flagged.agg(F.count(F.lit(1)).alias("archive_keys"),
                         F.count_if(F.col("_stored").isNotNull()).alias("stored_keys"))
    rows = archive.agg(F.count(F.lit(1)).alias("archive_rows"))
    return (rows.crossJoin(counts)
                .select("archive_rows", "archive_keys", "stored_keys",
                        (F.col("archive_keys") - F.col("stored_keys")).alias("missing_keys")))


def backfilled_store(archive: DataFrame, stored: DataFrame, keys: Sequence[str] = VESSEL_KEY) -> DataFrame:
    """The store after a backfill: every stored row plus the missing archive rows."""
    return stored.select(*VESSEL_COLUMNS).unionByName(missing_rows(archive, stored, keys))
