"""The bridge-opening classifier: class-weighted gradient-boosted trees in MLlib.

Training, scoring and tuning run as Spark ML pipelines on the executors;
the feature table is small (one row per 15 minutes) but nothing here
assumes it fits on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bascule.constants import (DEFAULT_LEARNING_RATE, DEFAULT_MAX_DEPTH, DEFAULT_POS_WEIGHT, DEFAULT_ROUNDS,
                               LABEL, SPLIT_SEED, TUNE_DEPTHS, TUNE_LEARNING_RATES, TUNE_POS_WEIGHTS)
from bascule.operators.features import FEATURE_COLUMNS


def weight_column(pos_weight: float, label: str = LABEL):
    """Row weight: ``pos_weight`` for positive rows, 1 for the others."""
    return F.when(F.col(label) == 1, F.lit(float(pos_weight))).otherwise(F.lit(1.0))


def training_frame(table: DataFrame, pos_weights: Sequence[float] = (DEFAULT_POS_WEIGHT,),
                   label: str = LABEL) -> DataFrame:
    """The table with a double ``label`` and one weight column per positive-class weight."""
    cols = {"label": F.col(label).cast("double")}
    cols.update({weight_name(w): weight_column(w, label) for w in pos_weights})
    return table.withColumns(cols)


def weight_name(w: float) -> str:
    return f"weight_{str(float(w)).replace('.', '_')}"


def classifier_pipeline(features: Sequence[str] = FEATURE_COLUMNS,
                        learning_rate: float = DEFAULT_LEARNING_RATE, max_depth: int = DEFAULT_MAX_DEPTH,
                        rounds: int = DEFAULT_ROUNDS, pos_weight: float = DEFAULT_POS_WEIGHT,
                        seed: int = SPLIT_SEED) -> tuple[Pipeline, GBTClassifier]:
    """Assembler of the feature columns followed by weighted boosted trees."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", weightCol=weight_name(pos_weight),
                        maxIter=rounds, maxDepth=max_depth, stepSize=learning_rate, seed=seed,
                        cacheNodeIds=True)
    return Pipeline(stages=[assembler, gbt]), gbt


def fit(train: DataFrame, features: Sequence[str] = FEATURE_COLUMNS,
        learning_rate: float = DEFAULT_LEARNING_RATE, max_depth: int = DEFAULT_MAX_DEPTH,
        rounds: int = DEFAULT_ROUNDS, pos_weight: float = DEFAULT_POS_WEIGHT) -> PipelineModel:
    """Fit the classifier on ``train`` (a feature table with its label)."""
    pipeline, _ = classifier_pipeline(features, learning_rate, max_depth, rounds, pos_weight)
    return pipeline.fit(training_frame(train, (pos_weight,)))


def score(model: PipelineModel, table: DataFrame) -> DataFrame:
    """Add ``prediction`` (0 or 1) and ``probability`` of class 1 to every row.

    The model reads only its assembled input columns, never time or label.
    """
    out = model.transform(table)
    return (out.withColumn("prediction", F.col("prediction").cast("int"))
               .withColumn("probability", vector_to_array(F.col("probability"))[1])
               .drop("features", "rawPrediction"))


def importances(model: PipelineModel) -> list[tuple[int, str, float]]:
    """(position, feature, importance) of the model's inputs, importances summing to 1."""
    names = model.stages[0].getInputCols()
    values = model.stages[-1].featureImportances.toArray()
    return [(i + 1, n, float(v)) for i, (n, v) in enumerate(zip(names, values))]


def stratified_folds(table: DataFrame, folds: int = 5, label: str = LABEL, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``fold`` in 0..folds-1, dealing each class's rows round-robin in hashed order."""
    order = F.md5(F.concat(F.lit(f"{seed}|"), F.col("time").cast("string")))
    w = Window.partitionBy(label).orderBy(order)
    return table.withColumn("fold", ((F.row_number().over(w) - 1) % folds).cast("int"))


def grid_search(train: DataFrame, features: Sequence[str] = FEATURE_COLUMNS,
                learning_rates: Sequence[float] = TUNE_LEARNING_RATES,
                depths: Sequence[int] = TUNE_DEPTHS, pos_weights: Sequence[float] = TUNE_POS_WEIGHTS,
                rounds: int = DEFAULT_ROUNDS, folds: int = 5, parallelism: int = 8) -> list[tuple]:
    """Mean positive-class F1 over stratified folds for every setting.

    Returns (learning_rate, max_depth, pos_weight, mean_f1) tuples in grid
    order.  Fits run ``parallelism`` at a time on the cluster.
    """
    pipeline, gbt = classifier_pipeline(features, rounds=rounds)
    grid = (ParamGridBuilder()
            .addGrid(gbt.stepSize, list(learning_rates))
            .addGrid(gbt.maxDepth, list(depths))
            .addGrid(gbt.weightCol, [weight_name(w) for w in pos_weights])
            .build())
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                                  metricName="fMeasureByLabel", metricLabel=1.0)
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator,
                        foldCol="fold", parallelism=parallelism, numFolds=folds)
    data = training_frame(stratified_folds(train, folds), pos_weights).cache()
    cv_model = cv.fit(data)
    by_name = {weight_name(w): float(w) for w in pos_weights}
    out = []
    for params, metric in zip(grid, cv_model.avgMetrics):
        values = {p.name: v for p, v in params.items()}
        out.append((float(values["stepSize"]), int(values["maxDepth"]), by_name[values["weightCol"]],
                    float(metric)))
    data.unpersist()
    return out
