"""Backtests of the classifier: learn from the past, forecast the next stretch."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bascule.constants import HORIZON_MINUTES, LABEL
from bascule.functions.time import minutes
from bascule.ml import model as ML
from bascule.operators.ranking import consecutive_rank


def with_blocks(table: DataFrame, blocks: int = 5) -> DataFrame:
    """Add ``block``, from 1: stretches of time with equally many rows, as far as possible."""
    n = table.count()
    place = F.col("_seq").cast("long") - 1
    return (consecutive_rank(table, ["time"], "_seq")
            .withColumn("block", (F.floor(blocks * place / F.lit(max(n, 1))) + 1).cast("int")).drop("_seq"))


def class_one_metrics(positives: str, predicted: str, hits: str) -> dict[str, Column]:
    """Precision, recall and f1 of class 1 from counts; a ratio without a denominator is 0."""
    def ratio(a: Column, b: Column) -> Column:
        return F.when(b == 0, F.lit(0.0)).otherwise(a / b)

    hit, found, there = F.col(hits), F.col(predicted), F.col(positives)
    return {"precision": ratio(hit, found), "recall": ratio(hit, there), "f1": ratio(2.0 * hit, found + there)}


def forecast_blocks(table: DataFrame, blocks: int = 5, **settings) -> tuple[DataFrame, PipelineModel | None]:
    """Forecasts for the rows of each block from the second on, and the model of the last.

    ``table`` is a stored feature table.  A block's model learns from the rows of
    earlier blocks whose label looks no further than the block's start.  Where
    these have one class only, that class is the forecast; without any, the block
    is left out.  ``settings`` go to :func:`bascule.ml.model.fit`; the blocks'
    models are fitted side by side.
    """
    rows = with_blocks(table, blocks)
    starts = {r["block"]: r["start"] for r in rows.groupBy("block").agg(F.min("time").alias("start")).collect()}

    def forecast(block: int) -> tuple[DataFrame, PipelineModel | None] | None:
        known = F.col("time") + minutes(HORIZON_MINUTES) < F.lit(starts[block])
        train = rows.where((F.col("block") < block) & known)
        classes = {r[LABEL]: r["count"] for r in train.groupBy(LABEL).count().collect()}
        if not classes:
            return None
        test = rows.where(F.col("block") == block).withColumn("n_train", F.lit(sum(classes.values())).cast("long"))
        if len(classes) == 1:
            return test.select("block", "time", LABEL, "n_train", F.lit(next(iter(classes))).alias("prediction")), None
        model = ML.fit(train.coalesce(1 + sum(classes.values()) // 100_000), **settings)
        return ML.score(model, test).select("block", "time", LABEL, "n_train", "prediction"), model

    with ThreadPoolExecutor(blocks) as pool:
        found = [f for f in pool.map(forecast, sorted(b for b in starts if b > 1)) if f]
    columns = "block int, time timestamp, bridge_status int, n_train long, prediction int"
    scored = reduce(DataFrame.union, [f[0] for f in found], table.sparkSession.createDataFrame([], columns))
    return scored, found[-1][1] if found else None


def backtest(table: DataFrame, blocks: int = 5, **settings) -> tuple[DataFrame, PipelineModel | None]:
    """The metrics of each block that :func:`forecast_blocks` forecasts, and the model of the last."""
    scored, last = forecast_blocks(table, blocks, **settings)
    counted = scored.groupBy("block").agg(
        F.min("time").alias("test_from"), F.max("time").alias("test_to"), F.max("n_train").alias("n_train"),
        F.count("*").alias("n_test"), F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col("prediction") == 1).alias("predicted_positives"),
        F.count_if((F.col(LABEL) == 1) & (F.col("prediction") == 1)).alias("true_positives"),
        (F.count_if(F.col(LABEL) == F.col("prediction")) / F.count("*")).alias("accuracy"))
    return counted.withColumns(class_one_metrics("positives", "predicted_positives", "true_positives")), last


def compare_forecasts(scored: DataFrame, names: list[str], label: str = LABEL) -> DataFrame:
    """For each block its times, rows and positives, and precision, recall and f1 of each 0/1 column in ``names``."""
    counts = [c for n in names for c in (F.sum(n).alias(f"{n}_found"), F.sum(F.col(n) * F.col(label)).alias(f"{n}_hits"))]
    counted = scored.groupBy("block").agg(F.min("time").alias("test_from"), F.max("time").alias("test_to"), F.count("*").alias("n_test"),
                                          F.sum(label).cast("long").alias("positives"), *counts)
    metrics = [m.alias(f"{n}_{k}") for n in names for k, m in class_one_metrics("positives", f"{n}_found", f"{n}_hits").items()]
    return counted.select("block", "test_from", "test_to", "n_test", "positives", *metrics)
