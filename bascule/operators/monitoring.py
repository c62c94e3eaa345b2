"""Monitoring log of live predictions: normalisation, new records, history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bascule.functions.time import format_utc, minutes
from bascule.schemas import PREDICTION_LOG_KEY
from bascule.sources.tables import merge_by_key

LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS Z"


def as_class(text: Column) -> Column:
    """'open' is 1; anything else, null included, is 0."""
    return F.when(text == F.lit("open"), 1).otherwise(0)


def as_text(value: Column) -> Column:
    """1 is 'open'; anything else is 'closed'."""
    return F.when(value == 1, "open").otherwise("closed")


def distinct_log(log: DataFrame) -> DataFrame:
    """The log with one row per (datetime_from, datetime_to)."""
    return log.dropDuplicates(list(PREDICTION_LOG_KEY))


def logged_classes(log: DataFrame) -> DataFrame:
    """Actual (outcome) and predicted (prediction) classes of the distinct log rows."""
    return distinct_log(log).select(as_class(F.col("outcome")).alias("actual"),
                                    as_class(F.col("prediction")).alias("predicted"))


def log_time(text: str | Column) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(c, F.lit(LOG_TIME_FORMAT))


def recent(log: DataFrame, n: int = 4) -> DataFrame:
    """The ``n`` newest distinct log rows by datetime_from (then datetime_to), ranked from 1."""
    order = [log_time("datetime_from").desc_nulls_last(), log_time("datetime_to").desc_nulls_last(),
             F.col("datetime_from").desc(), F.col("datetime_to").desc()]
    top = distinct_log(log).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "prediction", "outcome", "datetime_from", "datetime_to")


def new_records(scored: DataFrame, horizon_minutes: int = 30) -> DataFrame:
    """Log rows for scored feature rows: texts for prediction and outcome, forecast frame as UTC text."""
    return scored.select(as_text(F.col("prediction")).alias("prediction"),
                         as_text(F.col("bridge_status")).alias("outcome"),
                         format_utc(F.col("time")).alias("datetime_from"),
                         format_utc(F.col("time") + minutes(horizon_minutes)).alias("datetime_to"))


def history_union(history: DataFrame, new: DataFrame) -> DataFrame:
    """The log after an upsert: new rows replace history rows with the same key."""
    return merge_by_key(distinct_log(history), distinct_log(new), PREDICTION_LOG_KEY)


def reconciled_outcomes(log: DataFrame, events: DataFrame) -> DataFrame:
    """The log with the outcomes that the bridge feed shows by now.

    ``events`` have an ``event_time`` and a ``state``.  A row is settled once the
    feed has an event at or after the end of its frame; its outcome is then
    'open' if the bridge opened within the frame, ends included.  Other rows,
    also those whose frame does not parse, keep the logged outcome.

    Frames and openings meet by day, so each frame is compared with the few
    openings of its days only.
    """
    timed = events.where("event_time is not null")
    latest = timed.agg(F.max("event_time").alias("_latest"))
    frames = (distinct_log(log).withColumns({"_from": log_time("datetime_from"), "_to": log_time("datetime_to")})
              .join(F.broadcast(latest)).withColumn("settled", F.coalesce(
                  F.col("_from").isNotNull() & (F.col("_to") <= F.col("_latest")), F.lit(False))))
    days = F.sequence(F.to_date("_from"), F.to_date("_to"))
    openings = timed.where("state = 1").select(F.to_date("event_time").alias("_day"), "event_time")
    opened = (frames.where("settled and _from <= _to").select(*PREDICTION_LOG_KEY, "_from", "_to", F.explode(days).alias("_day"))
              .join(openings, "_day").where("event_time between _from and _to")
              .select(*PREDICTION_LOG_KEY).distinct().withColumn("_opened", F.lit(True)))
    outcome = F.when(~F.col("settled"), F.col("outcome")).when(F.col("_opened"), "open").otherwise("closed")
    return frames.join(opened, list(PREDICTION_LOG_KEY), "left").select(
        *PREDICTION_LOG_KEY, "prediction", F.col("outcome").alias("logged_outcome"), outcome.alias("outcome"), "settled")
