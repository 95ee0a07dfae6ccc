"""Evaluation aggregates: accuracy, error rate, MAE, RMSE, confusion counts.

Each report is one aggregate over all targets at once, so scoring seven
options costs one pass over the scored rows instead of seven jobs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy_report(df: DataFrame, pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """One row per target: n, accuracy and error_rate.

    ``pairs`` maps a target name to its (label column, prediction column).
    A null prediction counts as a miss.
    """
    aggs = []
    for name, (label, pred) in pairs.items():
        hit = F.coalesce((F.col(label) == F.col(pred)).cast("double"), F.lit(0.0))
        aggs.append(F.avg(hit).alias(f"acc_{name}"))
    agg = df.agg(F.count(F.lit(1)).alias("n"), *aggs)
    stacked = F.stack(
        F.lit(len(pairs)),
        *[x for name in pairs for x in (F.lit(name), F.col(f"acc_{name}"))],
    ).alias("option", "accuracy")
    return agg.select("n", stacked).select(
        "option",
        F.col("n").cast("long").alias("n"),
        F.col("accuracy").cast("double").alias("accuracy"),
        (F.lit(1.0) - F.col("accuracy")).alias("error_rate"),
    )


def regression_errors(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: n, mae and rmse of ``label - prediction``."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def confusion_counts(df: DataFrame, pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Rows (option, actual, predicted, customers) for every pair that occurs."""
    stacked = F.stack(
        F.lit(len(pairs)),
        *[x for name, (label, pred) in pairs.items() for x in (F.lit(name), F.col(label), F.col(pred))],
    ).alias("option", "actual", "predicted")
    return (
        df.select(stacked)
        .groupBy("option", "actual", "predicted")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def majority_share(df: DataFrame, reference: DataFrame, column: str) -> float | None:
    """Share of ``df`` rows whose ``column`` equals the most frequent value in ``reference``."""
    from quotecraft.operators.cleaning import mode_value

    top = mode_value(reference, column)
    if top is None:
        return None
    row = df.agg(F.avg((F.col(column) == F.lit(top)).cast("double"))).first()
    return None if row is None else row[0]
