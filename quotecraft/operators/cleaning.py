"""Cleaning of raw quote histories: copies, zero fills, ordinal coding, mode fill.

Steps that are often done by hand in a spreadsheet, expressed as DataFrame
transformations so they run distributed on any size of history.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecraft.functions.columns import ordinal_code
from quotecraft.spec import (
    CAR_VALUE_LETTERS,
    KEY,
    ORDER,
    PREVIOUS_POLICY_COLUMNS,
    UNUSED_HISTORY_COLUMNS,
)

CLEAN_HISTORY_COLUMNS = [
    "customer_ID",
    "shopping_pt",
    "state",
    "group_size",
    "homeowner",
    "car_age",
    "car_value",
    "risk_factor",
    "age_oldest",
    "age_youngest",
    "married_couple",
    "C_previous",
    "duration_previous",
    "A",
    "B",
    "C",
    "D",
    "E",
    "F",
    "G",
    "cost",
]


def distinct_quotes(
    df: DataFrame, columns: Iterable[str] | None = None, key: Iterable[str] = (KEY, ORDER)
) -> DataFrame:
    """Keep one row of each set of re-delivered copies, with the key and ``columns``.

    The quote tables guarantee that rows equal in (customer_ID, shopping_pt)
    are exact copies, so the distinct rows of any projection that keeps the
    key are the distinct records. Projecting first lets the scan read only
    the columns a job needs; the distinct is a hash aggregate that combines
    copies map-side, so a record delivered very many times never lands on one
    task. On a stream the state only needs the key, so copies are dropped by
    key there.
    """
    key = list(key)
    cols = list(dict.fromkeys([*key, *columns])) if columns is not None else list(df.columns)
    if df.isStreaming:
        return df.dropDuplicates(key).select(*cols)
    return df.select(*cols).distinct()


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls of the named columns by constants."""
    return df.fillna(dict(values))


def fill_previous_policy(df: DataFrame, columns: Iterable[str] = PREVIOUS_POLICY_COLUMNS) -> DataFrame:
    """No previous policy: its option level and duration become 0."""
    return fill_constant(df, {c: 0 for c in columns})


def encode_ordinal(df: DataFrame, column: str, levels: str = CAR_VALUE_LETTERS) -> DataFrame:
    """Code each exact level as its 1-based position; other values become null."""
    return df.withColumn(column, ordinal_code(column, levels))


def mode_value(df: DataFrame, column: str) -> object | None:
    """The most frequent non-null value of ``column``, ties to the lowest.

    A partial aggregate per value, so only the distinct values reach the
    final step and only one value reaches the driver.
    """
    row = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .orderBy(F.desc("count"), F.asc(column))
        .select(column)
        .first()
    )
    return None if row is None else row[0]


def fill_value(df: DataFrame, column: str, value: object | None) -> DataFrame:
    if value is None:
        return df
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value).cast(df.schema[column].dataType)))


def fill_mode(df: DataFrame, column: str, fit_on: DataFrame | None = None) -> DataFrame:
    """Replace nulls with the most frequent value of ``fit_on`` (default ``df``)."""
    return fill_value(df, column, mode_value(fit_on if fit_on is not None else df, column))


def car_value_mode(history: DataFrame, column: str = "car_value") -> int | None:
    """Mode of the coded car value over a raw history's distinct rows."""
    coded = distinct_quotes(history, [column]).select(ordinal_code(column).alias(column))
    return mode_value(coded, column)


def clean_history(
    history: DataFrame,
    car_value_fill: int | None,
    drop: Iterable[str] = UNUSED_HISTORY_COLUMNS,
) -> DataFrame:
    """Standard cleaning of one raw history.

    Distinct rows; previous-policy gaps become 0; car_value is coded 1..9 and
    anything missing or invalid takes ``car_value_fill``; unused columns are
    dropped. risk_factor is left as it is, nulls included.
    """
    kept = [c for c in history.columns if c not in set(drop)]
    df = distinct_quotes(history, kept)
    df = fill_previous_policy(df)
    df = encode_ordinal(df, "car_value")
    return fill_value(df, "car_value", car_value_fill)


def clean_histories(train: DataFrame, test: DataFrame, car_value_fill: int | None = None) -> DataFrame:
    """Both histories cleaned with the training mode, tagged by ``dataset``.

    ``car_value_fill`` defaults to the mode of the training history (5 on
    typical data).
    """
    fill = car_value_mode(train) if car_value_fill is None else car_value_fill
    parts = [
        clean_history(df, fill).select(F.lit(name).alias("dataset"), *CLEAN_HISTORY_COLUMNS)
        for name, df in (("train", train), ("test", test))
    ]
    return parts[0].unionByName(parts[1])


def split_missing(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Rows where ``column`` is present, and rows where it is null."""
    return df.where(F.col(column).isNotNull()), df.where(F.col(column).isNull())


def recombine(observed: DataFrame, imputed: DataFrame) -> DataFrame:
    """Append imputed rows to observed ones, keeping every row."""
    return observed.unionByName(imputed)
