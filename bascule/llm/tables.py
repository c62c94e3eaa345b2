"""Reading the corpus tables and keeping working tables in shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bascule.session import file_system, run_folder

#: A word is a run of anything but ASCII white space.
WHITE_SPACE = " \t\n\x0b\f\r"


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: The folders that this process made for stored tables, by the frame that reads them.
_made: dict[int, tuple[DataFrame, str]] = {}


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Steps that read an expensive result twice start from these files, so a
    lost executor costs a re-read and not the whole computation before it.
    """
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _made[id(table)] = table, path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that :func:`stored` returned and nothing reads any more."""
    for table in tables:
        _, path = _made.pop(id(table))
        fs, folder = file_system(table.sparkSession, path)
        fs.delete(folder, True)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside this block give back the disk of their shuffles as soon as they end.

    Otherwise shuffle files stay until the driver happens to collect garbage,
    and those of several steps add up.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def broadcast_if_few(keys: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """A stored table of ids, marked for broadcast if it has at most ``max_rows`` rows.

    Joining a few ids with whole texts then needs no shuffle of the texts; a
    larger table takes an ordinary join.
    """
    return F.broadcast(keys) if keys.count() <= max_rows else keys
