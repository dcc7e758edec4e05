"""Evaluation metrics computed as single aggregates over scored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """Rows, tp, fp, tn and fn of hard 0/1 predictions, in one pass; one row, or one for each value of ``by``."""
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1.0) & (p == 1.0)).alias("tp"),
        F.count_if((y == 0.0) & (p == 1.0)).alias("fp"),
        F.count_if((y == 0.0) & (p == 0.0)).alias("tn"),
        F.count_if((y == 1.0) & (p == 0.0)).alias("fn"),
    )


def metric_columns() -> list[Column]:
    """accuracy, roc_area and pr_area from the columns of :func:`confusion_counts`; null where a divisor is 0.

    With R = TP/(TP+FN), P = TP/(TP+FP) and base = (TP+FN)/rows, the areas under
    the two-point ROC and precision-recall curves are
    roc_area = (1 + R - FP/(FP+TN)) / 2 and pr_area = R*P + (1 - R)(P + base)/2.
    """
    tp, fp, fn, tn, rows = (F.col(c) for c in ("tp", "fp", "fn", "tn", "rows"))
    r = _div(tp, tp + fn)
    prec = _div(tp, tp + fp)
    base = _div(tp + fn, rows)
    return [
        _div(tp + tn, rows).alias("accuracy"),
        ((F.lit(1.0) + r - _div(fp, fp + tn)) / 2).alias("roc_area"),
        (r * prec + (F.lit(1.0) - r) * (prec + base) / 2).alias("pr_area"),
    ]


def binary_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: rows and the :func:`metric_columns` of hard 0/1 predictions."""
    return confusion_counts(df, label, prediction).select("rows", *metric_columns())


def rmse(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: rows and root mean squared error."""
    err = F.col(label) - F.col(prediction)
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse"))


def ranking_areas(df: DataFrame, label: str = "label", score: str = "polarity") -> tuple[float, float]:
    """(area under ROC, area under PR) of a real-valued score, e.g. the model's polarity.

    The hard-prediction areas of :func:`binary_metrics` reduce ROC area to
    balanced accuracy; these rank rows by the score instead.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = df.select(F.col(label).cast("double").alias("label"), F.col(score).cast("double").alias("score"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label")
    return (
        evaluator.evaluate(rows, {evaluator.metricName: "areaUnderROC"}),
        evaluator.evaluate(rows, {evaluator.metricName: "areaUnderPR"}),
    )
