"""Building blocks shared by the jobs: reading, cleaning and customer rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecraft.operators.cleaning import (
    car_value_mode,
    clean_histories,
    clean_history,
    distinct_quotes,
)
from quotecraft.operators.history import customer_table
from quotecraft.sources.tables import read_profiles, read_quotes
from quotecraft.spec import DEFAULT_SPEC, KEY, OPTIONS, ORDER

DATASETS = ("train", "test")


def distinct_history(
    spark: SparkSession, data_dir: str, dataset: str = "train", columns: list[str] | None = None
) -> DataFrame:
    """Raw history of ``dataset`` with re-delivered copies removed.

    With ``columns`` only the key and those columns are read.
    """
    return distinct_quotes(read_quotes(spark, data_dir, dataset), columns)


def distinct_profiles(spark: SparkSession, data_dir: str, dataset: str = "train") -> DataFrame:
    """Customer table of ``dataset`` with exact copies removed.

    Equal keys are exact copies, so one row per key is kept. Columns that a job
    does not use are then pruned from the scan and the shuffle.
    """
    return read_profiles(spark, data_dir, dataset).dropDuplicates([KEY])


def cleaned_histories(spark: SparkSession, data_dir: str, car_value_fill: int | None = None) -> DataFrame:
    """Both raw histories cleaned, tagged by ``dataset``, filled with the training mode."""
    return clean_histories(
        read_quotes(spark, data_dir, "train"), read_quotes(spark, data_dir, "test"), car_value_fill
    )


def cleaned_train_history(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_quotes(spark, data_dir, "train")
    return clean_history(train, car_value_mode(train))


def customer_tables(spark: SparkSession, data_dir: str, include_last: bool = True) -> DataFrame:
    """Customer rows of both histories, tagged by ``dataset``."""
    return customer_table(cleaned_histories(spark, data_dir), DEFAULT_SPEC, include_last, extra_keys=("dataset",))


def last_and_first(history: DataFrame, columns=(*OPTIONS, "cost")) -> DataFrame:
    """Per customer: the first and last quote's ``columns`` as structs ``first``/``last``."""
    cols = [F.col(c) for c in columns]
    return history.groupBy(KEY).agg(
        F.min_by(F.struct(*cols), F.col(ORDER)).alias("first"),
        F.max_by(F.struct(*cols), F.col(ORDER)).alias("last"),
        F.count(F.lit(1)).alias("n_quotes"),
    )
