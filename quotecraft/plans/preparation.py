"""Preparation jobs: from raw quote histories to customer rows.

Each function takes a Spark session and the folder holding the tables and
returns the job's result as a DataFrame. The ``*_SQL`` constants state the
same results in SQL over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecraft.functions.columns import ordinal_code
from quotecraft.operators.history import expand_indicators, history_snapshots, option_counts, sum_by_key
from quotecraft.plans import sql
from quotecraft.plans.common import cleaned_histories, cleaned_train_history, customer_tables, distinct_history
from quotecraft.sources.tables import read_quotes
from quotecraft.spec import KEY, ORDER, OPTION_LEVELS


def clean_quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard cleaning of both histories: distinct rows, zero fills, coded car value, mode fill."""
    return cleaned_histories(spark, data_dir)


CLEAN_QUOTE_HISTORY_SQL = f"WITH {sql.CLEAN} SELECT * FROM clean"


def build_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (dataset, customer): last quote's values and counts over the whole history."""
    return customer_tables(spark, data_dir, include_last=True)


BUILD_CUSTOMER_TABLE_SQL = f"WITH {sql.CUSTOMERS} SELECT * FROM customers"


def customer_table_excluding_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows whose counts leave out the last (bought) quote."""
    return customer_tables(spark, data_dir, include_last=False)


CUSTOMER_TABLE_EXCLUDING_LAST_SQL = f"""WITH {sql.CUSTOMERS}
SELECT dataset, customer_ID, state, shopping_pt, {sql.ATTRS},
  {", ".join(f"{o}_{v} - CAST({o} = {v} AS BIGINT) AS {o}_{v}" for o, ls in OPTION_LEVELS.items() for v in ls)},
  {sql.OPTS}, cost
FROM customers"""


def build_history_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows that look like customers still shopping.

    One row per training quote before the purchase: the customer as they stood
    then, labelled with the options and cost they bought.
    """
    return history_snapshots(cleaned_train_history(spark, data_dir))


_SO_FAR = "OVER (PARTITION BY customer_ID ORDER BY shopping_pt ROWS UNBOUNDED PRECEDING)"
BUILD_HISTORY_SNAPSHOTS_SQL = f"""WITH {sql.CLEAN},
train AS (SELECT * FROM clean WHERE dataset = 'train'),
last AS (
  SELECT customer_ID, max(shopping_pt) AS last_pt, {", ".join(f"arg_max({c}, shopping_pt) AS {c}" for c in (*OPTION_LEVELS, "cost"))}
  FROM train GROUP BY customer_ID
),
seen AS (
  SELECT *, {", ".join(f"count(*) FILTER (WHERE {o} = {v}) {_SO_FAR} AS {o}_{v}" for o, ls in OPTION_LEVELS.items() for v in ls)}
  FROM train
)
SELECT customer_ID, shopping_pt, state, {sql.ATTRS}, {sql.COUNT_NAMES}, {", ".join(f"last.{c}" for c in (*OPTION_LEVELS, "cost"))}
FROM seen JOIN last USING (customer_ID) WHERE shopping_pt < last_pt"""


def aggregate_option_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (dataset, customer): how many distinct quotes carried each declared option level."""
    parts = [
        option_counts(distinct_history(spark, data_dir, ds, list(OPTION_LEVELS))).select(
            F.lit(ds).alias("dataset"), "*"
        )
        for ds in ("train", "test")
    ]
    return parts[0].unionByName(parts[1])


AGGREGATE_OPTION_COUNTS_SQL = f"""
SELECT 'train' AS dataset, customer_ID, {sql.COUNTS}
FROM (SELECT DISTINCT * FROM quotes_train) GROUP BY customer_ID
UNION ALL
SELECT 'test' AS dataset, customer_ID, {sql.COUNTS}
FROM (SELECT DISTINCT * FROM quotes_test) GROUP BY customer_ID"""


def expand_option_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct training quote with one 0/1 column per declared option level."""
    return expand_indicators(distinct_history(spark, data_dir, "train", list(OPTION_LEVELS)))


EXPAND_OPTION_INDICATORS_SQL = f"""
SELECT customer_ID, shopping_pt,
  {", ".join(f"CAST(coalesce({o} = {v}, false) AS INTEGER) AS {o}_{v}" for o, ls in OPTION_LEVELS.items() for v in ls)}
FROM (SELECT DISTINCT * FROM quotes_train)"""

SUMMED_COLUMNS = (
    "shopping_pt",
    "group_size",
    "homeowner",
    "car_age",
    "risk_factor",
    "age_oldest",
    "age_youngest",
    "married_couple",
    "C_previous",
    "duration_previous",
    "cost",
)


def sum_history_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: number of distinct quotes and the sum of every numeric quote column."""
    return sum_by_key(distinct_history(spark, data_dir, "train", list(SUMMED_COLUMNS)), KEY, SUMMED_COLUMNS)


SUM_HISTORY_BY_CUSTOMER_SQL = f"""
SELECT customer_ID, count(*) AS n_quotes,
  {", ".join(f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS sum_{c}" for c in SUMMED_COLUMNS)}
FROM (SELECT DISTINCT * FROM quotes_train) GROUP BY customer_ID"""


def encode_car_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw car value text with its code (1..9 for exactly 'a'..'i') and distinct-row count."""
    rows = [
        distinct_history(spark, data_dir, ds, ["car_value"]).select("car_value")
        for ds in ("train", "test")
    ]
    both = rows[0].unionByName(rows[1])
    return both.groupBy(F.col("car_value").alias("raw_value")).agg(F.count(F.lit(1)).alias("n_rows")).select(
        "raw_value", ordinal_code("raw_value").alias("code"), "n_rows"
    )


ENCODE_CAR_VALUE_SQL = f"""
SELECT car_value AS raw_value, {sql.CODE.replace('car_value', 'car_value')} AS code, count(*) AS n_rows
FROM (SELECT car_value FROM (SELECT DISTINCT * FROM quotes_train)
      UNION ALL SELECT car_value FROM (SELECT DISTINCT * FROM quotes_test))
GROUP BY car_value"""


def car_value_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per history: the most frequent valid car value code and how many rows it fills."""
    parts = []
    for ds in ("train", "test"):
        coded = distinct_history(spark, data_dir, ds, ["car_value"]).select(
            ordinal_code("car_value").alias("code")
        )
        per_code = coded.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_code.agg(
                F.min_by(
                    F.col("code"),
                    F.when(F.col("code").isNotNull(), F.struct(-F.col("n"), F.col("code"))),
                ).alias("mode"),
                F.coalesce(F.sum(F.when(F.col("code").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_valid"),
                F.coalesce(F.sum(F.when(F.col("code").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_missing"),
            ).select(F.lit(ds).alias("dataset"), F.col("mode").cast("int").alias("mode"), "n_valid", "n_missing")
        )
    return parts[0].unionByName(parts[1])


CAR_VALUE_MODE_SQL = f"""
WITH c AS (
  SELECT 'train' AS dataset, {sql.CODE} AS code FROM (SELECT DISTINCT * FROM quotes_train)
  UNION ALL
  SELECT 'test' AS dataset, {sql.CODE} AS code FROM (SELECT DISTINCT * FROM quotes_test)
), per AS (SELECT dataset, code, count(*) AS n FROM c GROUP BY dataset, code)
SELECT dataset,
  CAST(arg_min(code, (-n, code)) FILTER (WHERE code IS NOT NULL) AS INTEGER) AS mode,
  CAST(coalesce(sum(n) FILTER (WHERE code IS NOT NULL), 0) AS BIGINT) AS n_valid,
  CAST(coalesce(sum(n) FILTER (WHERE code IS NULL), 0) AS BIGINT) AS n_missing
FROM per GROUP BY dataset"""


def dedupe_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write each history without copies under ``out_dir`` and report rows and keys kept.

    Copies are rows equal in every column; the stored tables keep one of each.
    """
    parts = []
    for ds in ("train", "test"):
        raw = read_quotes(spark, data_dir, ds)
        kept = raw.dropDuplicates()
        kept.write.mode("overwrite").parquet(f"{out_dir}/quotes_{ds}")
        stored = spark.read.parquet(f"{out_dir}/quotes_{ds}")
        n_rows = raw.count()
        summary = stored.agg(
            F.count(F.lit(1)).alias("n_distinct"),
            F.count_distinct(KEY, ORDER).alias("n_keys"),
            F.count_distinct(KEY).alias("n_customers"),
        )
        parts.append(
            summary.select(
                F.lit(f"quotes_{ds}").alias("table_name"),
                F.lit(n_rows).cast("long").alias("n_rows"),
                "n_distinct",
                "n_keys",
                "n_customers",
            )
        )
    return parts[0].unionByName(parts[1])


DEDUPE_QUOTE_ROWS_SQL = """
SELECT 'quotes_train' AS table_name,
  (SELECT count(*) FROM quotes_train) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM quotes_train)) AS n_distinct,
  (SELECT count(*) FROM (SELECT DISTINCT customer_ID, shopping_pt FROM quotes_train)) AS n_keys,
  (SELECT count(DISTINCT customer_ID) FROM quotes_train) AS n_customers
UNION ALL
SELECT 'quotes_test',
  (SELECT count(*) FROM quotes_test),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM quotes_test)),
  (SELECT count(*) FROM (SELECT DISTINCT customer_ID, shopping_pt FROM quotes_test)),
  (SELECT count(DISTINCT customer_ID) FROM quotes_test)"""


def dedupe_quote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both histories without copies in a new folder below the shared root and report them."""
    from quotecraft.session import work_dir

    return dedupe_report(spark, data_dir, work_dir(spark, "dedupe_quote_rows"))
