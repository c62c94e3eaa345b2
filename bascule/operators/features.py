"""The 15-minute feature table: traffic near the bridge and a 30-minute opening label.

    vessel -> parse time -> resample per ship -> keep reports inside the
    approach polygon -> flags -> measures per bucket -> dense grid -> lags
    -> label from bridge openings -> drop rows with nulls
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bascule.constants import BRIDGE_ZONE, GRID_MINUTES, LABEL, LEGACY_BRIDGE_ZONE, MEASURES, N_LAGS
from bascule.operators.buckets import (add_label, bucket_measures, dense_buckets, lag_features,
                                       opening_times)
from bascule.functions.time import local_to_utc
from bascule.operators.tracks import flag_columns, inside_approach, parsed_positions, resample

LAG_COLUMNS = tuple(f"{m}_lag{i}" for m in MEASURES for i in range(1, N_LAGS + 1))
FEATURE_COLUMNS = (*MEASURES, *LAG_COLUMNS)
FEATURE_TABLE_COLUMNS = ("time", *MEASURES, LABEL, *LAG_COLUMNS)


def _type_of(column: str) -> T.DataType:
    if column == "time":
        return T.TimestampType()
    if column == LABEL:
        return T.IntegerType()
    return T.DoubleType() if column.startswith("average_") else T.LongType()


FEATURE_TABLE_SCHEMA = T.StructType([T.StructField(c, _type_of(c)) for c in FEATURE_TABLE_COLUMNS])


def occupied_buckets(vessel: DataFrame, legacy: bool = False, fill: str = "next") -> DataFrame:
    """15-minute traffic measures of the ships inside the approach polygon, occupied buckets only.

    The polygon test applies to the report a grid time is filled from, after
    its neighbours are known and before grid times are emitted, so an
    outside report never lends its position and no other report stands in.
    """
    tracks = resample(parsed_positions(vessel), fill=fill, keep=inside_approach())
    return bucket_measures(tracks.withColumns(flag_columns(legacy=legacy)))


def traffic_buckets(vessel: DataFrame, legacy: bool = False, fill: str = "next") -> DataFrame:
    """Dense 15-minute traffic measures: every bucket from the first to the last occupied one."""
    return dense_buckets(occupied_buckets(vessel, legacy, fill))


def bucket_lags(vessel: DataFrame, legacy: bool = False) -> DataFrame:
    """Dense traffic measures with five lags of each, no row dropped, no label."""
    return lag_features(traffic_buckets(vessel, legacy=legacy)).select("time", *FEATURE_COLUMNS)


def build_features(vessel: DataFrame, events: DataFrame, legacy: bool = False,
                   zone: str | None = None) -> DataFrame:
    """The 44-column feature table keyed on ``time``: measures, label, five lags; no nulls.

    ``legacy=True`` reproduces the legacy feature values: the swapped-delta
    distance formula, the unwrapped heading test and bridge times in the
    fixed zone UTC-1 (unless ``zone`` is given).
    """
    zone = zone or (LEGACY_BRIDGE_ZONE if legacy else BRIDGE_ZONE)
    # Only rows whose bucket and five predecessors are all occupied survive the
    # final null drop (an empty bucket has null means), so the lags can be
    # taken over the occupied buckets alone: a missing predecessor gives a
    # null lag exactly where the dense grid would give a null mean.  This
    # skips the dense grid and its second pass over the resampled tracks.
    lagged = lag_features(occupied_buckets(vessel, legacy=legacy))
    openings = opening_times(events.select("state", local_to_utc("formatted_time", zone).alias("event_time")))
    labelled = add_label(lagged, openings)
    return labelled.select(*FEATURE_TABLE_COLUMNS).dropna(how="any")


def live_features(vessel: DataFrame, events: DataFrame) -> DataFrame:
    """The feature table as it stood at each of its times, before ships that report later were known.

    The row of a time t follows from the reports before t + 15 minutes.  A grid
    time is filled from the ship's next report, so the report it is filled from
    tells how many steps later the ship became visible there.  Each filled grid
    time is counted for the up to six rows that see it, in one pass over the tracks.
    """
    step = GRID_MINUTES * 60
    tracks = resample(parsed_positions(vessel), keep=inside_approach()).withColumns(flag_columns())
    unseen = F.floor((F.unix_micros("source_time") - F.unix_micros("grid_time")) / (step * 1_000_000)).cast("int")
    seen = (tracks.withColumn("_unseen", unseen).where(F.col("_unseen") <= N_LAGS)
            .withColumn("lag", F.explode(F.sequence("_unseen", F.lit(N_LAGS)))).withColumn("cell", F.struct("grid_time", "lag")))
    cells = bucket_measures(seen, "cell").withColumn("lag", F.col("time.lag"))
    target = F.timestamp_seconds(F.unix_seconds("time.grid_time") + F.col("lag") * step)
    rows = cells.groupBy(target.alias("time")).agg(*[
        F.max(F.when(F.col("lag") == k, F.col(m))).alias(f"{m}_lag{k}" if k else m) for m in MEASURES for k in range(N_LAGS + 1)])
    openings = opening_times(events.select("state", local_to_utc("formatted_time", BRIDGE_ZONE).alias("event_time")))
    return add_label(rows, openings).select(*FEATURE_TABLE_COLUMNS).dropna(how="any")


def rows_since(vessel: DataFrame, start: dt.datetime) -> DataFrame:
    """The stored positions that feature rows from ``start`` on depend on.

    These are the reports since the earliest lag, and each ship's last one before
    it, which tells from when on its next report fills the grid.
    """
    first = F.lit(start - dt.timedelta(minutes=N_LAGS * GRID_MINUTES))
    dated = parsed_positions(vessel)
    recent = dated.where(F.col("event_time") >= first)
    before = dated.where(F.col("event_time") < first).groupBy("ship_id").agg(
        F.max_by(F.struct(*vessel.columns), F.struct("event_time", "time")).alias("row"))
    return recent.select(*vessel.columns).union(before.select("row.*"))


def unparsed_time_count(vessel: DataFrame) -> DataFrame:
    """One row: vessel rows whose time text does not parse."""
    from bascule.functions.time import parse_ais_time
    return vessel.agg(F.count_if(parse_ais_time("time").isNull()).alias("unparsed_rows"))


def feature_profile(table: DataFrame, label: str = LABEL) -> DataFrame:
    """One row for each model input and label: rows, mean, std, min, median and max."""
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                       for c in FEATURE_COLUMNS])
    # the feature table has at most 96 rows a day, so its exact medians fit in an aggregate
    return (table.select(label, F.inline(values)).groupBy("feature", label)
            .agg(F.count("*").alias("rows"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
                 F.min("value").alias("min"), F.percentile("value", 0.5).alias("p50"), F.max("value").alias("max")))
