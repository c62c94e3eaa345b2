"""Readers and writers of the tables the jobs share.

Tables are Parquet datasets, and the position archive may be CSV.  Tables that
are upserted by key are in :mod:`bascule.sources.partitioned`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bascule.schemas import ARCHIVE_SCHEMA
from bascule.session import file_system, run_folder


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder, with those above it, unless it is there."""
    fs, folder = file_system(spark, path)
    fs.mkdirs(folder)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(root, name))


def read_archive_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the headered CSV position archive with its declared 19-column schema.

    Padding is part of the data (names are padded to 20 characters), so no
    whitespace is trimmed.
    """
    return (spark.read.schema(ARCHIVE_SCHEMA)
            .option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE")
            .csv(path)
            .select(*ARCHIVE_SCHEMA.fieldNames()))


def read_position_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the position archive, as CSV (``*.csv`` or a CSV folder) or Parquet."""
    if path.endswith(".parquet"):
        return spark.read.parquet(path).select(*ARCHIVE_SCHEMA.fieldNames())
    return read_archive_csv(spark, path)


def same_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Whether two rows have equal keys; null equals null."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def merge_by_key(current: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``current`` whose key is not in ``new``, plus all of ``new``, which must hold one row per key."""
    fresh = new.select(*keys)
    kept = current.join(fresh, same_key(current, fresh, keys), "left_anti")
    return kept.unionByName(new.select(*current.columns))


def stage(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and read it back.

    This cuts the lineage of a frame with several consumers and survives
    the loss of executors, unlike caching alone.
    """
    path = run_folder(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def read_bridge_events(spark: SparkSession, path: str, start: str | None = None,
                       end: str | None = None) -> DataFrame:
    """Read the bridge state feed, optionally only events whose local date lies in [start, end].

    JSON files (one object per line, or one array per file) and Parquet are
    accepted; the date range compares the time text itself, which Parquet
    scans push down to row groups.
    """
    from bascule.schemas import BRIDGE_EVENT_SCHEMA
    if path.endswith(".parquet"):
        df = spark.read.parquet(path)
    else:
        df = spark.read.schema(BRIDGE_EVENT_SCHEMA).option("multiLine", path.endswith(".json")).json(path)
    if start is not None:
        df = df.where(F.col("formatted_time") >= start)
    if end is not None:
        df = df.where(F.col("formatted_time") < f"{end}~")  # after every time of that day
    return df.select(*BRIDGE_EVENT_SCHEMA.fieldNames())


def project_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
                    rename: dict[str, str] | None = None) -> DataFrame:
    """Select ``keep`` (all when None), drop ``drop`` (absent names are ignored), then rename."""
    out = df.select(*keep) if keep is not None else df
    out = out.drop(*[c for c in drop if c in out.columns])
    return out.withColumnsRenamed(rename) if rename else out
