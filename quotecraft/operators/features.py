"""Feature engineering for the option and cost models.

Dictionaries (state numbering, option class numbering, category levels) are
learned with one aggregate each and are tiny: only they reach the driver.
Vectors are built with Spark ML's assembler, or as ``array<double>`` columns
when a report wants plain numbers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecraft.spec import DEFAULT_SPEC, QuoteSpec


@dataclass(frozen=True)
class Levels:
    """Ordered levels of categorical columns, most frequent first.

    Ties are broken by the value's text in ascending order, the order Spark's
    ``StringIndexer`` uses with ``frequencyDesc``.
    """

    order: dict[str, list]

    def index_of(self, column: str, value) -> int | None:
        values = self.order.get(column, [])
        return values.index(value) if value in values else None


def learn_levels(df: DataFrame, columns: Sequence[str]) -> Levels:
    """Count each column's values in one pass and order them by falling count.

    The columns are stacked into (column, value) pairs, so a single partial
    aggregate serves every column; nulls are not levels.
    """
    stacked = df.select(
        F.stack(
            F.lit(len(columns)),
            *[x for c in columns for x in (F.lit(c), F.col(c).cast("string"))],
        ).alias("column", "value")
    )
    rows = (
        stacked.where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .count()
        .collect()
    )
    order: dict[str, list] = {c: [] for c in columns}
    types = {c: df.schema[c].dataType for c in columns}
    for c in columns:
        mine = sorted((r for r in rows if r["column"] == c), key=lambda r: (-r["count"], r["value"]))
        if types[c].typeName() in ("integer", "long", "short", "byte"):
            order[c] = [int(r["value"]) for r in mine]
        else:
            order[c] = [r["value"] for r in mine]
    return Levels(order)


def category_indicators(levels: Levels, columns: Sequence[str], drop_last: bool = True) -> list[Column]:
    """0/1 double columns ``<col>_<level>`` per learned level, least frequent dropped.

    A value not among the learned levels, or null, sets none of its column's
    indicators, which makes it the same as the dropped level.
    """
    out = []
    for c in columns:
        kept = levels.order[c][:-1] if drop_last else levels.order[c]
        for v in kept:
            out.append(F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)).alias(f"{c}_{v}"))
    return out


def as_doubles(columns: Sequence[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).cast("double") for c in columns]


def double_array(columns: Sequence[str | Column]) -> Column:
    return F.array(*as_doubles(columns))


def state_indexer(state: str = DEFAULT_SPEC.state, output: str = "stateIndex") -> StringIndexer:
    """Numbers states from 0 by falling frequency; unseen or null states get index k."""
    return StringIndexer(
        inputCol=state, outputCol=output, stringOrderType="frequencyDesc", handleInvalid="keep"
    )


def state_encoder(index: str = "stateIndex", output: str = "stateVec") -> OneHotEncoder:
    """k slots for k training states; the indexer's extra 'unseen' index is the dropped last slot.

    The indexer (``handleInvalid='keep'``) declares k + 1 categories, the last
    one for unseen or null states, so dropping the last slot encodes those as
    all zeros.
    """
    return OneHotEncoder(inputCol=index, outputCol=output, dropLast=True, handleInvalid="error")


def option_feature_stages(spec: QuoteSpec = DEFAULT_SPEC, output: str = "features") -> list:
    """Indexer, encoder and assembler building the option models' feature vector.

    Order: position, ten attributes, 22 counts, then one slot per training state.
    """
    return [
        state_indexer(spec.state),
        state_encoder(),
        VectorAssembler(inputCols=[*spec.option_features, "stateVec"], outputCol=output),
    ]


def state_dictionary(df: DataFrame, state: str = DEFAULT_SPEC.state, key: str = DEFAULT_SPEC.key) -> DataFrame:
    """(state, customers, state_index): states numbered by falling distinct customers.

    Ties go to the state's text in ascending order. The dictionary has one row
    per state, so ranking it in one partition is safe.
    """
    counted = df.groupBy(state).agg(F.count_distinct(key).alias("customers"))
    from pyspark.sql.window import Window

    w = Window.orderBy(F.desc("customers"), F.asc(state))
    return counted.where(F.col(state).isNotNull()).select(
        state, "customers", (F.row_number().over(w) - 1).cast("int").alias("state_index")
    )
