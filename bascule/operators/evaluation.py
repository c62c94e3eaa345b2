"""Classification metrics as single-pass aggregations.

Confusion counts, per-class precision, recall and F1 with macro and
weighted means, and accuracy are all derived from one aggregate row, so
they cost one scan however large the scored table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cells(actual: str, predicted: str) -> list[Column]:
    a, p = F.col(actual), F.col(predicted)
    return [F.count_if((a == i) & (p == j)).alias(f"c{i}{j}") for i in (0, 1) for j in (0, 1)]


def confusion_matrix(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Always four rows: counts per (actual, predicted) pair of 0 and 1."""
    cells = df.agg(*_cells(actual, predicted))
    rows = [F.struct(F.lit(i).alias("actual"), F.lit(j).alias("predicted"), F.col(f"c{i}{j}").alias("rows"))
            for i in (0, 1) for j in (0, 1)]
    return cells.select(F.inline(F.array(*rows)))


def classification_report(df: DataFrame, actual: str = "actual", predicted: str = "predicted",
                          zero_division: float = 0.0) -> DataFrame:
    """Rows '0', '1', 'macro avg' and 'weighted avg' with precision, recall, f1 and support.

    A ratio whose denominator is 0 takes ``zero_division``.
    """
    cells = df.agg(*_cells(actual, predicted))
    zd = F.lit(float(zero_division))

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den == 0, zd).otherwise(num.cast("double") / den)

    per_class = {}
    for c in (0, 1):
        o = 1 - c
        tp, fp, fn = F.col(f"c{c}{c}"), F.col(f"c{o}{c}"), F.col(f"c{c}{o}")
        precision = ratio(tp, tp + fp)
        recall = ratio(tp, tp + fn)
        f1 = F.when(precision + recall == 0, zd).otherwise(2 * precision * recall / (precision + recall))
        per_class[c] = (precision, recall, f1, tp + fn)
    metrics = cells.select(*[e.alias(f"{name}{c}") for c in (0, 1)
                             for name, e in zip(("p", "r", "f", "s"), per_class[c])])
    total = F.col("s0") + F.col("s1")

    def weighted(name: str) -> Column:
        return F.when(total == 0, zd).otherwise((F.col(f"{name}0") * F.col("s0") + F.col(f"{name}1") * F.col("s1"))
                                                 / total)

    rows = [F.struct(F.lit(str(c)).alias("label"), F.col(f"p{c}").alias("precision"),
                     F.col(f"r{c}").alias("recall"), F.col(f"f{c}").alias("f1"),
                     F.col(f"s{c}").cast("bigint").alias("support")) for c in (0, 1)]
    rows.append(F.struct(F.lit("macro avg").alias("label"), ((F.col("p0") + F.col("p1")) / 2).alias("precision"),
                         ((F.col("r0") + F.col("r1")) / 2).alias("recall"), ((F.col("f0") + F.col("f1")) / 2).alias("f1"),
                         total.cast("bigint").alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("label"), weighted("p").alias("precision"),
                         weighted("r").alias("recall"), weighted("f").alias("f1"),
                         total.cast("bigint").alias("support")))
    return metrics.select(F.inline(F.array(*rows)))


def accuracy_report(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row: rows, errors, accuracy and error rate (null for no rows)."""
    rows = F.count(F.lit(1))
    errors = F.count_if(F.col(actual) != F.col(predicted))
    out = df.agg(rows.alias("rows"), errors.alias("errors"))
    return out.select("rows", "errors",
                      F.when(F.col("rows") > 0, (F.col("rows") - F.col("errors")) / F.col("rows")).alias("accuracy"),
                      F.when(F.col("rows") > 0, F.col("errors") / F.col("rows")).alias("error_rate"))
