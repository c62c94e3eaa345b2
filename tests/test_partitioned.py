"""Upserts into partitioned tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from bascule.sources.partitioned import PartitionedTable, date_of

SCHEMA = T.StructType([T.StructField("ship", T.LongType()), T.StructField("time", T.StringType()), T.StructField("v", T.StringType())])
FIRST = [(1, "2025-03-01 10:00", "a"), (2, "2025-03-01 11:00", "b"), (1, "2025-03-02 10:00", "c"), (None, "2025-03-03 1", "d"), (5, None, "e")]


@pytest.fixture
def table(spark, tmp_path):
    made = PartitionedTable(spark, str(tmp_path / "t"), SCHEMA, ["ship", "time"], date_of("time"))
    made.upsert(spark.createDataFrame(FIRST, SCHEMA))
    return made


def files(table):
    return {f"{folder}/{name}": os.stat(f"{folder}/{name}").st_mtime_ns
            for folder, _, names in os.walk(table.path) for name in names if name.endswith(".parquet")}


def rows(table, **options):
    return sorted((tuple(r) for r in table.read(**options).collect()), key=str)


def test_upsert_replaces_keys_and_leaves_the_files_of_other_dates(spark, table):
    before = files(table)
    new = [(2, "2025-03-01 11:00", "B"), (3, "2025-03-01 12:00", "f"), (3, "2025-03-01 12:00", "f"), (None, "2025-03-03 1", "D")]
    assert table.upsert(spark.createDataFrame(new, SCHEMA)) == ["2025-03-01", "2025-03-03"]
    assert rows(table) == sorted([FIRST[0], FIRST[2], FIRST[4], new[0], new[1], new[3]], key=str)
    after = files(table)
    kept = {f: t for f, t in before.items() if "part=2025-03-02" in f or "part=other" in f}
    assert len(kept) == 2 and kept.items() <= after.items()
    assert not {f for f in before if "part=2025-03-01" in f} & set(after)


def test_removed_keys_and_single_partitions(spark, table):
    none = spark.createDataFrame([], SCHEMA)
    table.upsert(none, gone=spark.createDataFrame(FIRST[:1], SCHEMA))
    assert rows(table, parts=["2025-03-01", "1999-01-01"]) == [FIRST[1]]
    assert table.upsert(none) == []
    with pytest.raises(ValueError):
        table.upsert(none, gone=spark.createDataFrame(FIRST[1:2], SCHEMA))
    assert len(rows(table)) == 4


def test_absent_and_unpartitioned_tables(spark, tmp_path):
    made = PartitionedTable(spark, str(tmp_path / "none"), SCHEMA, ["ship"], date_of("time"))
    assert rows(made) == []
    spark.createDataFrame(FIRST, SCHEMA).write.parquet(made.path)
    with pytest.raises(ValueError):
        made.read()
