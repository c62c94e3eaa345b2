"""Keyed tables as plain Parquet, partitioned by the date in their key.

Any reader can open such a table.  An upsert rewrites only the partitions that
its rows belong to, by Spark's dynamic partition overwrite: new files are
written beside the old ones and take their place when the job commits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bascule.operators.features import FEATURE_TABLE_SCHEMA
from bascule.schemas import PREDICTION_LOG_KEY, PREDICTION_LOG_SCHEMA, VESSEL_KEY, VESSEL_SCHEMA
from bascule.session import file_system
from bascule.sources.tables import path_exists, same_key

PART = "part"


def date_of(text: str, length: int = 10) -> Column:
    """The date (or, with length 7, the month) that a time text starts with, 'other' where it has none."""
    date = F.regexp_extract(text, r"^\d{4}-\d{2}-\d{2}", 0)
    return F.when(date != "", F.substring(date, 1, length)).otherwise("other")


class PartitionedTable:
    """One row for each key, in partitions that follow from the key.

    ``part`` gives the partition of a row as text and may use key columns only.
    One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], part: Column):
        self.spark, self.path, self.schema, self.keys, self.part = spark, path.rstrip("/"), schema, list(keys), part

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """All rows, or those of some partitions; only their files are listed and read.  An absent table is empty."""
        fs, folder = file_system(self.spark, self.path)
        paths = [self.path] if fs.exists(folder) else []
        if paths and any(s.isFile() and not s.getPath().getName().startswith(("_", "."))
                         for s in fs.listStatus(folder)):
            raise ValueError(f"{self.path} has files outside partitions: load its rows into a new folder with upsert()")
        if parts is not None:
            folders = [f"{self.path}/{PART}={p}" for p in parts]
            paths = [p for p in folders if path_exists(self.spark, p)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        schema = T.StructType([*self.schema.fields, T.StructField(PART, T.StringType())])
        return (self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
                .select(*self.schema.fieldNames()))

    def upsert(self, new: DataFrame, gone: DataFrame | None = None) -> list[str]:
        """Add the rows of ``new``, in place of rows with the same key; returns the partitions written.

        Of several new rows with one key, one stays.  ``gone`` may name keys
        whose rows are removed, as long as their partition keeps or gets another
        row.  The files of other partitions stay as they are.
        ``new`` is read twice and should be a stored table if it is dear.
        """
        new = new.select(*self.schema.fieldNames())
        keys = new.select(*self.keys)
        keys = (keys if gone is None else keys.union(gone.select(*self.keys))).distinct()
        parts = sorted(r[0] for r in keys.select(self.part).distinct().collect())
        if not parts:
            return []
        old = self.read(parts)
        kept = old.join(keys, same_key(old, keys, self.keys), "left_anti")
        rows = kept.unionByName(new.dropDuplicates(self.keys))
        if gone is not None and (empty := {*parts} - {r[0] for r in rows.select(self.part).distinct().collect()}
                                 - {r[0] for r in new.select(self.part).distinct().collect()}):
            if not old.where(self.part.isin(*empty)).isEmpty():
                raise ValueError(f"{self.path} would lose all rows of {sorted(empty)}")
        self.replace(rows)
        return parts

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows`` as the whole content of their partitions."""
        (rows.select(*self.schema.fieldNames(), self.part.alias(PART)).hint("rebalance", PART)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(PART).parquet(self.path))


def vessel_store(spark: SparkSession, path: str) -> PartitionedTable:
    """The store of ship positions, keyed on ship and time text, partitioned by date."""
    return PartitionedTable(spark, path, VESSEL_SCHEMA, VESSEL_KEY, date_of("time"))


def prediction_log(spark: SparkSession, path: str) -> PartitionedTable:
    """The log of forecasts, keyed on their frame, partitioned by month."""
    return PartitionedTable(spark, path, PREDICTION_LOG_SCHEMA, PREDICTION_LOG_KEY, date_of("datetime_from", 7))


def feature_store(spark: SparkSession, path: str) -> PartitionedTable:
    """The feature table, keyed on time, partitioned by month."""
    month = F.coalesce(F.date_format("time", "yyyy-MM"), F.lit("other"))
    return PartitionedTable(spark, path, FEATURE_TABLE_SCHEMA, ["time"], month)


def ship_register_store(spark: SparkSession, path: str) -> PartitionedTable:
    """The register of ships, keyed on ship, attribute and start, partitioned by attribute."""
    schema = T.StructType.fromDDL("ship_id long, attribute string, value string, valid_from timestamp, "
                                      "last_seen timestamp, valid_to timestamp, reports long")
    return PartitionedTable(spark, path, schema, ["ship_id", "attribute", "valid_from"], F.col("attribute"))
