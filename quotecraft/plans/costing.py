"""Cost jobs: the linear cost model, its features, fits and holdout errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecraft.functions.columns import in_training
from quotecraft.operators.cleaning import fill_mode
from quotecraft.operators.cost import fit_cost_model as fit_linear_cost
from quotecraft.operators.cost import formula_features, predict_cost
from quotecraft.operators.features import learn_levels
from quotecraft.operators.history import customer_table
from quotecraft.operators.metrics import regression_errors
from quotecraft.operators.sampling import train_valid_split
from quotecraft.plans import sql
from quotecraft.plans.common import cleaned_train_history, distinct_profiles
from quotecraft.session import work_dir
from quotecraft.spec import DEFAULT_SPEC, KEY, OPTIONS

SPEC = DEFAULT_SPEC


def cost_formula_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and the 18 numeric predictors of the cost formula per training customer."""
    return formula_features(distinct_profiles(spark, data_dir, "train"), None, SPEC)


COST_FORMULA_FEATURES_SQL = f"""
SELECT customer_ID, CAST(cost AS DOUBLE) AS label,
  [{", ".join(f"CAST({c} AS DOUBLE)" for c in SPEC.cost_predictors)}] AS features
FROM (SELECT DISTINCT * FROM profiles_train)"""


def cost_formula_features_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost predictors with the options coded as indicators of their levels, least frequent left out."""
    profiles = distinct_profiles(spark, data_dir, "train")
    levels = learn_levels(profiles, OPTIONS)
    return formula_features(profiles, levels, SPEC, categorical=OPTIONS)


def fit_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the cost model fitted on all training customers, options as numbers."""
    model = fit_linear_cost(distinct_profiles(spark, data_dir, "train"), SPEC)
    return model.coefficients(spark)


def fit_cost_model_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the cost model with the options as categories."""
    model = fit_linear_cost(distinct_profiles(spark, data_dir, "train"), SPEC, categorical=OPTIONS)
    return model.coefficients(spark)


def _holdout_errors(spark: SparkSession, data_dir: str, categorical: tuple[str, ...]) -> DataFrame:
    profiles = distinct_profiles(spark, data_dir, "train")
    train, holdout = train_valid_split(profiles)
    model = fit_linear_cost(train, SPEC, categorical=categorical)
    errors = regression_errors(predict_cost(holdout, model), "cost", "predicted")
    n_train = train.count()
    return errors.select(
        F.lit(n_train).cast("long").alias("n_train"),
        F.col("n").cast("long").alias("n_holdout"),
        "mae",
        "rmse",
    )


def validate_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the 70% training part, report MAE and RMSE on the 30% holdout."""
    return _holdout_errors(spark, data_dir, ())


def validate_cost_model_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """As validate_cost_model with the options coded as categories."""
    return _holdout_errors(spark, data_dir, OPTIONS)


def cost_residuals_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout residuals of the numeric cost model per state: n, mean residual and MAE."""
    profiles = distinct_profiles(spark, data_dir, "train")
    train, holdout = train_valid_split(profiles)
    model = fit_linear_cost(train, SPEC)
    resid = F.col("cost").cast("double") - F.col("predicted")
    return (
        predict_cost(holdout, model)
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(resid).alias("mean_residual"),
            F.avg(F.abs(resid)).alias("mae"),
        )
    )


def cost_model_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, a cost model of its own against the national one, on the same holdout customers.

    Both are least squares of cost on the 18 numeric predictors, fitted on the
    training part of the key split. Each state's normal equations are summed
    in one partial aggregate per state, so a state holding a large share of
    customers is combined map-side. The per-state systems (19 unknowns each)
    are then solved where their single aggregated row lives. Output, per state
    with holdout customers: n_train, n_holdout, mae_state (null without
    training customers) and mae_national.
    """
    import numpy as np
    import pandas as pd

    predictors = list(SPEC.cost_predictors)
    profiles = distinct_profiles(spark, data_dir, "train").withColumn("in_training", in_training(KEY))
    train = profiles.where("in_training")
    x = [F.lit(1.0), *[F.col(c).cast("double") for c in predictors]]
    y = F.col("cost").cast("double")
    k = len(x)
    gram = train.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_train"),
        F.array(*[F.sum(x[i] * x[j]) for i in range(k) for j in range(k)]).alias("xtx"),
        F.array(*[F.sum(x[i] * y) for i in range(k)]).alias("xty"),
    )

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            a = np.asarray(row["xtx"], dtype=float).reshape(k, k)
            b = np.asarray(row["xty"], dtype=float)
            out.append((row["state"], int(row["n_train"]), np.linalg.pinv(a) @ b))
        return pd.DataFrame(
            {"state": [o[0] for o in out], "n_train": [o[1] for o in out], "coefs": [list(o[2]) for o in out]}
        )

    coefs = gram.groupBy("state").applyInPandas(solve, "state string, n_train long, coefs array<double>")
    national = fit_linear_cost(train, SPEC)
    holdout = predict_cost(profiles.where(~F.col("in_training")), national, output="national")
    # One row per state code: small, and a large state's customers stay where they are.
    scored = holdout.join(F.broadcast(coefs), "state", "left").withColumn(
        "by_state",
        F.aggregate(F.zip_with("coefs", F.array(*x), lambda c, v: c * v), F.lit(0.0), lambda acc, v: acc + v),
    )
    return scored.groupBy("state").agg(
        F.coalesce(F.max("n_train"), F.lit(0)).cast("long").alias("n_train"),
        F.count(F.lit(1)).alias("n_holdout"),
        F.avg(F.abs(y - F.col("by_state"))).alias("mae_state"),
        F.avg(F.abs(y - F.col("national"))).alias("mae_national"),
    )


def latest_quote_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows of the raw training history with the risk class gaps filled by its mode.

    The rows are written once below the shared folder and read back: the
    mode, the fit and the scoring then read the stored rows instead of
    aggregating the history three times.
    """
    path = f"{work_dir(spark, 'latest_quote_customers')}/customers"
    customer_table(cleaned_train_history(spark, data_dir), SPEC).write.parquet(path)
    return fill_mode(spark.read.parquet(path), "risk_factor")


def predict_latest_quote_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the raw training history, the fitted cost of each customer's latest quote.

    Customers are built from the cleaned history, the model is fitted on the
    70% training part of the seeded key split, and every customer is scored.
    """
    customers = latest_quote_customers(spark, data_dir).withColumn("in_training", in_training(KEY))
    model = fit_linear_cost(customers.where("in_training"), SPEC)
    return predict_cost(customers, model).select(KEY, "in_training", "cost", "predicted")


_NUM = SPEC.cost_predictors
_X = "[1.0, " + ", ".join(f"CAST({c} AS DOUBLE)" for c in _NUM) + "]"

FIT_COST_MODEL_SQL = f"""
WITH RECURSIVE
d AS (SELECT {_X} AS x, CAST(cost AS DOUBLE) AS y FROM (SELECT DISTINCT * FROM profiles_train)),
{sql.least_squares()},
names AS (SELECT * FROM (VALUES {", ".join(f"({i}, '{n}')" for i, n in enumerate(["intercept", *_NUM], 1))}) t(pos, term))
SELECT names.term, beta.coefs[names.pos] AS coefficient FROM names, beta"""

_SPLIT_PROFILES = f"""
p AS (SELECT *, {sql.split_flag()} AS tr FROM (SELECT DISTINCT * FROM profiles_train)),
d AS (SELECT {_X} AS x, CAST(cost AS DOUBLE) AS y FROM p WHERE tr)"""

VALIDATE_COST_MODEL_SQL = f"""
WITH RECURSIVE {_SPLIT_PROFILES},
{sql.least_squares()},
h AS (SELECT CAST(cost AS DOUBLE) - list_dot_product(beta.coefs, {_X}) AS r FROM p, beta WHERE NOT p.tr)
SELECT (SELECT count(*) FROM p WHERE tr) AS n_train, count(*) AS n_holdout,
  avg(abs(r)) AS mae, sqrt(avg(r * r)) AS rmse FROM h"""

COST_RESIDUALS_BY_STATE_SQL = f"""
WITH RECURSIVE {_SPLIT_PROFILES},
{sql.least_squares()},
h AS (SELECT state, CAST(cost AS DOUBLE) - list_dot_product(beta.coefs, {_X}) AS r FROM p, beta WHERE NOT p.tr)
SELECT state, count(*) AS n, avg(r) AS mean_residual, avg(abs(r)) AS mae FROM h GROUP BY state"""

PREDICT_LATEST_QUOTE_COST_SQL = f"""
WITH RECURSIVE {sql.CUSTOMERS},
t AS (SELECT * FROM customers WHERE dataset = 'train'),
risk_mode AS (SELECT risk_factor AS v FROM t WHERE risk_factor IS NOT NULL
              GROUP BY risk_factor ORDER BY count(*) DESC, risk_factor LIMIT 1),
c AS (SELECT * REPLACE (CAST(coalesce(risk_factor, (SELECT v FROM risk_mode)) AS INTEGER) AS risk_factor),
             {sql.split_flag()} AS in_training FROM t),
d AS (SELECT {_X} AS x, CAST(cost AS DOUBLE) AS y FROM c WHERE in_training),
{sql.least_squares()}
SELECT customer_ID, in_training, cost, list_dot_product(beta.coefs, {_X}) AS predicted FROM c, beta"""


_OPTS = ", ".join(OPTIONS)
_NUMERIC11 = [c for c in _NUM if c not in OPTIONS]
_X11 = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in _NUMERIC11) + "]"


def _categorical_design(fit_rows: str) -> str:
    """CTEs coding the options of ``p`` as indicators of the levels of ``fit_rows``, least frequent left out."""
    return f"""
lv AS (SELECT option, level, count(*) AS n
       FROM (UNPIVOT (SELECT {_OPTS} FROM {fit_rows}) ON {_OPTS} INTO NAME option VALUE level) GROUP BY ALL),
rk AS (SELECT option, level,
         row_number() OVER (PARTITION BY option ORDER BY n DESC, CAST(level AS VARCHAR)) AS r,
         count(*) OVER (PARTITION BY option) AS k FROM lv),
kept AS (SELECT option, level, row_number() OVER (ORDER BY option, r) AS pos FROM rk WHERE r < k),
ind AS (SELECT u.customer_ID, list(CAST(u.level = kept.level AS DOUBLE) ORDER BY kept.pos) AS xs
        FROM (UNPIVOT (SELECT customer_ID, {_OPTS} FROM p) ON {_OPTS} INTO NAME option VALUE level) u
        JOIN kept ON u.option = kept.option GROUP BY u.customer_ID),
px AS (SELECT p.*, list_concat([1.0], ind.xs, {_X11}) AS x FROM p JOIN ind ON p.customer_ID = ind.customer_ID)"""


FIT_COST_MODEL_CATEGORICAL_SQL = f"""
WITH RECURSIVE
p AS (SELECT DISTINCT * FROM profiles_train),
{_categorical_design("p")},
d AS (SELECT x, CAST(cost AS DOUBLE) AS y FROM px),
{sql.least_squares()},
names AS (
  SELECT 1 AS pos, 'intercept' AS term
  UNION ALL SELECT 1 + pos, option || '_' || CAST(level AS VARCHAR) FROM kept
  UNION ALL SELECT 1 + (SELECT count(*) FROM kept) + i, name
  FROM (VALUES {", ".join(f"({i}, '{n}')" for i, n in enumerate(_NUMERIC11, 1))}) v(i, name)
)
SELECT names.term, beta.coefs[names.pos] AS coefficient FROM names, beta"""

VALIDATE_COST_MODEL_CATEGORICAL_SQL = f"""
WITH RECURSIVE
p AS (SELECT *, {sql.split_flag()} AS tr FROM (SELECT DISTINCT * FROM profiles_train)),
fit AS (SELECT * FROM p WHERE tr),
{_categorical_design("fit")},
d AS (SELECT x, CAST(cost AS DOUBLE) AS y FROM px WHERE tr),
{sql.least_squares()},
h AS (SELECT CAST(cost AS DOUBLE) - list_dot_product(beta.coefs, x) AS r FROM px, beta WHERE NOT px.tr)
SELECT (SELECT count(*) FROM p WHERE tr) AS n_train, count(*) AS n_holdout,
  avg(abs(r)) AS mae, sqrt(avg(r * r)) AS rmse FROM h"""

COST_FORMULA_FEATURES_CATEGORICAL_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM profiles_train),
{_categorical_design("p")}
SELECT customer_ID, CAST(cost AS DOUBLE) AS label, list_concat(ind.xs, {_X11}) AS features
FROM p JOIN ind USING (customer_ID)"""
