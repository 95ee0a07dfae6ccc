"""Customer-table jobs: splits, dictionaries, encodings, feature vectors,
merging and attaching predictions, previews and consistency checks."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotecraft.operators.features import option_feature_stages, state_dictionary, state_encoder, state_indexer
from quotecraft.operators.relational import attach_predictions, merge_stacked_predictions
from quotecraft.operators.sampling import split_assignment
from quotecraft.plans import sql
from quotecraft.plans.common import distinct_history, distinct_profiles
from quotecraft.sources.tables import read_profiles
from quotecraft.spec import DEFAULT_SPEC, KEY, OPTION_LEVELS, OPTIONS, ORDER

SPEC = DEFAULT_SPEC


def split_customers_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training customer's hash bucket and part of the seeded 70/30 split."""
    return split_assignment(read_profiles(spark, data_dir, "train"))


SPLIT_CUSTOMERS_HOLDOUT_SQL = f"""
SELECT customer_ID,
  CAST(('0x' || substr(md5('12456:' || CAST(customer_ID AS VARCHAR)), 1, 8))::BIGINT % 10000 AS INTEGER) AS bucket,
  {sql.split_flag()} AS in_training
FROM (SELECT DISTINCT customer_ID FROM profiles_train)"""


def index_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """States of the training customers numbered from 0 by falling customers, ties by text."""
    return state_dictionary(distinct_profiles(spark, data_dir, "train"))


INDEX_STATES_SQL = """
WITH c AS (SELECT state, count(DISTINCT customer_ID) AS customers FROM profiles_train WHERE state IS NOT NULL GROUP BY state)
SELECT state, customers, CAST(row_number() OVER (ORDER BY customers DESC, state) - 1 AS INTEGER) AS state_index FROM c"""


def index_option_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per option, its bought levels numbered from 0 by falling customers, ties by decimal text."""
    profiles = distinct_profiles(spark, data_dir, "train")
    stacked = profiles.select(
        F.stack(F.lit(len(OPTIONS)), *[x for o in OPTIONS for x in (F.lit(o), F.col(o))]).alias("option", "level")
    ).where(F.col("level").isNotNull())
    counted = stacked.groupBy("option", "level").agg(F.count(F.lit(1)).alias("customers"))
    w = Window.partitionBy("option").orderBy(F.desc("customers"), F.col("level").cast("string"))
    return counted.select("option", "level", "customers", (F.row_number().over(w) - 1).cast("int").alias("label_index"))


INDEX_OPTION_LABELS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM profiles_train),
s AS (UNPIVOT (SELECT {sql.OPTS} FROM p) ON {sql.OPTS} INTO NAME option VALUE level),
c AS (SELECT option, level, count(*) AS customers FROM s WHERE level IS NOT NULL GROUP BY ALL)
SELECT option, CAST(level AS INTEGER) AS level, customers,
  CAST(row_number() OVER (PARTITION BY option ORDER BY customers DESC, CAST(level AS VARCHAR)) - 1 AS INTEGER) AS label_index
FROM c"""


def one_hot_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test customers' states as indicator slots over the training states; unseen states are all zeros."""
    train = distinct_profiles(spark, data_dir, "train")
    model = Pipeline(stages=[state_indexer(), state_encoder()]).fit(train)
    test = distinct_profiles(spark, data_dir, "test")
    return model.transform(test).select(KEY, "state", vector_to_array("stateVec").alias("state_vec"))


_STATE_SLOTS = """
states AS (
  SELECT list(state ORDER BY customers DESC, state) AS names
  FROM (SELECT state, count(DISTINCT customer_ID) AS customers FROM profiles_train WHERE state IS NOT NULL GROUP BY state)
)"""

ONE_HOT_STATES_SQL = f"""
WITH {_STATE_SLOTS}
SELECT customer_ID, state,
  list_transform(states.names, lambda s: CASE WHEN t.state = s THEN 1.0 ELSE 0.0 END) AS state_vec
FROM (SELECT DISTINCT * FROM profiles_test) t, states"""


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The option models' features per training customer: 11 numbers, 22 counts, state slots."""
    train = distinct_profiles(spark, data_dir, "train")
    model = Pipeline(stages=option_feature_stages(SPEC)).fit(train)
    return model.transform(train).select(KEY, vector_to_array("features").alias("features"))


def preview_customers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` test customers with the smallest keys, with their current options and cost."""
    return distinct_profiles(spark, data_dir, "test").orderBy(KEY).limit(n).select(KEY, *OPTIONS, "cost")


PREVIEW_CUSTOMERS_SQL = f"""
SELECT customer_ID, {sql.OPTS}, cost FROM (SELECT DISTINCT * FROM profiles_test) ORDER BY customer_ID LIMIT 5"""


def merge_option_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven per-option prediction tables merged side by side, keeping customers missing from some.

    The stand-in table of the i-th option holds each test customer's level of
    that option at quote position i.
    """
    hist = distinct_history(spark, data_dir, "test", list(OPTIONS))
    # The seven stand-in tables in long form from one scan: the option named by
    # the quote's position, and its level there.
    names = F.array(*[F.lit(o) for o in OPTIONS])
    levels = F.array(*[F.col(o) for o in OPTIONS])
    stacked = hist.where(F.col(ORDER).between(1, len(OPTIONS))).select(
        KEY,
        F.element_at(names, F.col(ORDER)).alias("target"),
        F.element_at(levels, F.col(ORDER)).alias("value"),
    )
    return merge_stacked_predictions(stacked, KEY, OPTIONS)


MERGE_OPTION_PREDICTIONS_SQL = f"""
WITH dq AS (SELECT DISTINCT * FROM quotes_test)
SELECT customer_ID, {", ".join(f"max({o}) FILTER (WHERE shopping_pt = {i}) AS {o}" for i, o in enumerate(OPTIONS, 1))}
FROM dq WHERE shopping_pt BETWEEN 1 AND 7 GROUP BY customer_ID"""


def most_quoted_levels(df: DataFrame) -> DataFrame:
    """Per customer, each option's level with the highest count, ties to the lowest level."""
    picks = []
    for o, levels in OPTION_LEVELS.items():
        best = F.greatest(*[F.struct(F.col(f"{o}_{v}").alias("n"), F.lit(-v).alias("neg")) for v in levels])
        picks.append((-best["neg"]).cast("int").alias(o))
    return df.select(KEY, *picks)


def attach_most_quoted_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test customers with their options replaced by the level each was quoted most often."""
    profiles = distinct_profiles(spark, data_dir, "test")
    predicted = most_quoted_levels(profiles)
    attached = attach_predictions(profiles, predicted, KEY, OPTIONS)
    return attached.select(*SPEC.customer_columns)


def _most_quoted_sql() -> str:
    picks = []
    for o, levels in OPTION_LEVELS.items():
        cases = " ".join(
            f"WHEN {' AND '.join(f'{o}_{v} >= {o}_{u}' for u in levels if u != v)} THEN {v}" for v in levels
        )
        picks.append(f"CAST(CASE {cases} END AS INTEGER) AS {o}")
    rest = [c for c in SPEC.customer_columns]
    return f"""
WITH p AS (SELECT DISTINCT * FROM profiles_test),
q AS (SELECT customer_ID AS k, {", ".join(picks)} FROM p)
SELECT {", ".join(c if c not in OPTIONS else f"q.{c} AS {c}" for c in rest).replace("customer_ID", "p.customer_ID", 1)}
FROM p JOIN q ON p.customer_ID = q.k"""


ATTACH_MOST_QUOTED_OPTIONS_SQL = _most_quoted_sql()

RULES = ("repeated_key", "counts_mismatch", "level_out_of_range", "code_out_of_range", "level_not_counted")


def _row_rules() -> dict[str, F.Column]:
    counts_bad = F.lit(False)
    for o, levels in OPTION_LEVELS.items():
        total = sum((F.col(f"{o}_{v}") for v in levels), F.lit(0))
        counts_bad = counts_bad | F.coalesce(total != F.col(ORDER), F.lit(True))
    level_bad = F.lit(False)
    for o, levels in OPTION_LEVELS.items():
        level_bad = level_bad | F.coalesce(~F.col(o).isin(*levels), F.lit(True))
    code_bad = F.coalesce(~F.col("car_value").between(1, 9), F.lit(True)) | F.coalesce(
        ~F.col("risk_factor").between(1, 4), F.lit(True)
    )
    not_counted = F.lit(False)
    for o, levels in OPTION_LEVELS.items():
        for v in levels:
            not_counted = not_counted | F.coalesce((F.col(o) == v) & (F.col(f"{o}_{v}") == 0), F.lit(False))
    return {
        "counts_mismatch": counts_bad,
        "level_out_of_range": level_bad,
        "code_out_of_range": code_bad,
        "level_not_counted": not_counted,
    }


def profile_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer of the customer tables that breaks a rule, per rule, with its number of rows.

    One partial aggregate per customer ORs the row rules together, so a
    customer repeated many times is combined map-side.
    """
    parts = []
    rules = _row_rules()
    for table in ("profiles_train", "profiles_test"):
        df = read_profiles(spark, data_dir, table.split("_")[1])
        per = df.groupBy(KEY).agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.max(expr.cast("int")).alias(name) for name, expr in rules.items()],
        )
        flags = per.select(
            KEY,
            "rows",
            F.stack(
                F.lit(len(RULES)),
                *[
                    x
                    for name in RULES
                    for x in (F.lit(name), (F.col("rows") > 1) if name == "repeated_key" else (F.col(name) == 1))
                ],
            ).alias("rule", "failed"),
        )
        parts.append(flags.where("failed").select(F.lit(table).alias("table_name"), KEY, "rule", "rows"))
    return parts[0].unionByName(parts[1])


def _consistency_sql() -> str:
    count_sum = " OR ".join(
        f"coalesce({' + '.join(f'{o}_{v}' for v in ls)} <> shopping_pt, true)" for o, ls in OPTION_LEVELS.items()
    )
    level = " OR ".join(
        f"coalesce({o} NOT IN ({', '.join(str(v) for v in ls)}), true)" for o, ls in OPTION_LEVELS.items()
    )
    code = "coalesce(car_value NOT BETWEEN 1 AND 9, true) OR coalesce(risk_factor NOT BETWEEN 1 AND 4, true)"
    nc = " OR ".join(f"coalesce({o} = {v} AND {o}_{v} = 0, false)" for o, ls in OPTION_LEVELS.items() for v in ls)
    selects = []
    for t in ("profiles_train", "profiles_test"):
        selects.append(
            f"""SELECT '{t}' AS table_name, customer_ID, count(*) AS rows,
  bool_or({count_sum}) AS counts_mismatch, bool_or({level}) AS level_out_of_range,
  bool_or({code}) AS code_out_of_range, bool_or({nc}) AS level_not_counted
FROM {t} GROUP BY customer_ID"""
        )
    per = "\nUNION ALL\n".join(selects)
    return f"""
WITH per AS ({per})
SELECT table_name, customer_ID, 'repeated_key' AS rule, rows FROM per WHERE rows > 1
UNION ALL SELECT table_name, customer_ID, 'counts_mismatch', rows FROM per WHERE counts_mismatch
UNION ALL SELECT table_name, customer_ID, 'level_out_of_range', rows FROM per WHERE level_out_of_range
UNION ALL SELECT table_name, customer_ID, 'code_out_of_range', rows FROM per WHERE code_out_of_range
UNION ALL SELECT table_name, customer_ID, 'level_not_counted', rows FROM per WHERE level_not_counted"""


PROFILE_CONSISTENCY_CHECK_SQL = _consistency_sql()


ASSEMBLE_FEATURE_VECTORS_SQL = f"""
WITH {_STATE_SLOTS}
SELECT customer_ID,
  list_concat([{", ".join(f"CAST({c} AS DOUBLE)" for c in SPEC.option_features)}],
    list_transform(states.names, lambda s: CASE WHEN t.state = s THEN 1.0 ELSE 0.0 END)) AS features
FROM (SELECT DISTINCT * FROM profiles_train) t, states"""
