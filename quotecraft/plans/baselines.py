"""Rule-based predictions of the bought policy, the yardsticks for the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecraft.operators.metrics import accuracy_report, regression_errors
from quotecraft.operators.sequences import previous_values
from quotecraft.plans.common import distinct_history, last_and_first
from quotecraft.spec import KEY, OPTIONS, ORDER


def first_quote_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per option: share of customers whose first-quote level equals their last-quote level."""
    per = last_and_first(distinct_history(spark, data_dir, "train", [*OPTIONS, "cost"]))
    flat = per.select(
        *[F.col(f"first.{o}").alias(f"first_{o}") for o in OPTIONS],
        *[F.col(f"last.{o}").alias(o) for o in OPTIONS],
    )
    return accuracy_report(flat, {o: (o, f"first_{o}") for o in OPTIONS})


def _accuracy_sql(pred_prefix: str, source: str) -> str:
    parts = [
        f"SELECT '{o}' AS option, count(*) AS n, avg(CASE WHEN {o} = {pred_prefix}{o} THEN 1.0 ELSE 0.0 END) AS accuracy, "
        f"1 - avg(CASE WHEN {o} = {pred_prefix}{o} THEN 1.0 ELSE 0.0 END) AS error_rate FROM {source}"
        for o in OPTIONS
    ]
    return "\nUNION ALL\n".join(parts)


FIRST_QUOTE_ACCURACY_SQL = f"""
WITH dq AS (SELECT DISTINCT * FROM quotes_train),
pc AS (
  SELECT customer_ID,
    {", ".join(f"arg_min({o}, shopping_pt) AS f_{o}, arg_max({o}, shopping_pt) AS {o}" for o in OPTIONS)}
  FROM dq GROUP BY customer_ID
)
{_accuracy_sql("f_", "pc")}"""


def previous_quote_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per option: how often the quote just before the last already had the bought level.

    Each quote carries its predecessor's levels; a partial aggregate per
    customer then keeps the last quote.
    """
    hist = distinct_history(spark, data_dir, "train", list(OPTIONS))
    seq = previous_values(hist, KEY, ORDER, OPTIONS)
    last = seq.groupBy(KEY).agg(
        F.max_by(F.struct("has_prev", *OPTIONS, *[f"prev_{o}" for o in OPTIONS]), F.col(ORDER)).alias("last")
    )
    pairs = last.where("last.has_prev").select(
        *[F.col(f"last.{o}").alias(o) for o in OPTIONS], *[F.col(f"last.prev_{o}").alias(f"prev_{o}") for o in OPTIONS]
    )
    return accuracy_report(pairs, {o: (o, f"prev_{o}") for o in OPTIONS})


PREVIOUS_QUOTE_ACCURACY_SQL = f"""
WITH dq AS (SELECT DISTINCT * FROM quotes_train),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_ID ORDER BY shopping_pt DESC) AS rn FROM dq),
pc AS (
  SELECT a.customer_ID, {", ".join(f"a.{o} AS {o}, b.{o} AS p_{o}" for o in OPTIONS)}
  FROM r a JOIN r b ON a.customer_ID = b.customer_ID AND a.rn = 1 AND b.rn = 2
)
{_accuracy_sql("p_", "pc")}"""


def first_quote_cost_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and RMSE of the first quoted cost against the bought cost, over customers."""
    per = last_and_first(distinct_history(spark, data_dir, "train", ["cost"]), ("cost",))
    errors = regression_errors(per.select(F.col("last.cost").alias("y"), F.col("first.cost").alias("p")), "y", "p")
    return errors.select(F.col("n").cast("long").alias("n"), "mae", "rmse")


FIRST_QUOTE_COST_ERROR_SQL = """
WITH dq AS (SELECT DISTINCT * FROM quotes_train),
pc AS (SELECT customer_ID, arg_min(cost, shopping_pt) AS f, arg_max(cost, shopping_pt) AS l FROM dq GROUP BY customer_ID)
SELECT count(*) AS n, avg(abs(l - f)) AS mae, sqrt(avg((l - f) * (l - f))) AS rmse FROM pc"""

