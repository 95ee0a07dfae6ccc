"""Merging and attaching predictions.

Per-target prediction tables are merged with one union and one grouped
aggregate on the key rather than a chain of full outer joins: one shuffle
whatever the number of tables, and a key repeated in one table cannot
multiply rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_predictions(frames: Mapping[str, DataFrame], key: str, value: str = "prediction") -> DataFrame:
    """Put per-target prediction tables side by side, one row per key found in any table.

    ``frames`` maps a target name to a (key, ``value``) table. A key missing
    from a table gets a null for that target.
    """
    names = list(frames)
    tagged = [
        f.select(F.col(key), F.lit(name).alias("target"), F.col(value).alias("value")) for name, f in frames.items()
    ]
    stacked = tagged[0]
    for t in tagged[1:]:
        stacked = stacked.unionByName(t)
    return merge_stacked_predictions(stacked, key, names)


def merge_stacked_predictions(stacked: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """Predictions held as (key, target, value) rows, one column per target name.

    This is the long form of several prediction tables; grouping it by key is
    one shuffle with map-side combining.
    """
    return stacked.groupBy(key).agg(
        *[F.max(F.when(F.col("target") == F.lit(n), F.col("value"))).alias(n) for n in names]
    )


def attach_predictions(df: DataFrame, predictions: DataFrame, key: str, targets: Sequence[str]) -> DataFrame:
    """Replace ``targets`` of ``df`` by the predicted ones, matched on ``key``.

    A full outer join keeps customers found on either side.
    """
    return predictions.select(key, *targets).join(df.drop(*targets), key, "full")
