"""Declared schemas and readers of the quote tables.

Tables are read with their declared schema, so no job pays for schema
inference and a file with a drifted column fails at the scan instead of deep
inside a job. Paths may be local, HDFS or object storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quotecraft.spec import count_columns

_I = T.IntegerType()
_L = T.LongType()
_S = T.StringType()

QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("customer_ID", _L),
        T.StructField("shopping_pt", _I),
        T.StructField("day", _I),
        T.StructField("time", _S),
        T.StructField("state", _S),
        T.StructField("location", _I),
        T.StructField("group_size", _I),
        T.StructField("homeowner", _I),
        T.StructField("car_age", _I),
        T.StructField("car_value", _S),
        T.StructField("risk_factor", _I),
        T.StructField("age_oldest", _I),
        T.StructField("age_youngest", _I),
        T.StructField("married_couple", _I),
        T.StructField("C_previous", _I),
        T.StructField("duration_previous", _I),
        *[T.StructField(o, _I) for o in "ABCDEFG"],
        T.StructField("cost", _I),
        T.StructField("quoted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("customer_ID", _L),
        T.StructField("state", _S),
        T.StructField("shopping_pt", _I),
        *[
            T.StructField(c, _I)
            for c in (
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
            )
        ],
        *[T.StructField(c, _L) for c in count_columns()],
        *[T.StructField(o, _I) for o in "ABCDEFG"],
        T.StructField("cost", _I),
    ]
)

PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("customer_ID", _L),
        T.StructField("shopping_pt", _I),
        *[T.StructField(o, _I) for o in "ABCDEFG"],
        T.StructField("cost", _I),
        T.StructField("purchased_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

OPTION_LEVELS_SCHEMA = T.StructType(
    [
        T.StructField("option", _S),
        T.StructField("level", _I),
        T.StructField("description", _S),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "quotes_train": QUOTE_SCHEMA,
    "quotes_test": QUOTE_SCHEMA,
    "purchases_test": PURCHASE_SCHEMA,
    "profiles_train": PROFILE_SCHEMA,
    "profiles_test": PROFILE_SCHEMA,
    "option_levels": OPTION_LEVELS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_quotes(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Raw quote history of ``dataset`` ('train' or 'test')."""
    return read_table(spark, data_dir, f"quotes_{dataset}")


def read_profiles(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Cleaned customer table of ``dataset`` ('train' or 'test')."""
    return read_table(spark, data_dir, f"profiles_{dataset}")


def literal_table(spark: SparkSession, rows: list[tuple], columns: list[str] | str) -> DataFrame:
    """A small table from in-memory tuples, such as a typed-in lookup of a few rows.

    ``columns`` is a list of names or a DDL schema string.
    """
    return spark.createDataFrame(rows, columns)
