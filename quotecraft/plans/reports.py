"""Reports over the raw quote histories.

Most reports look at a customer's last quote, the bought policy in a
finished history. The last quote comes from one ``groupBy`` per customer with
``max_by``; per-state and per-level summaries then aggregate the (much
smaller) customer rows. Sequences along a history (changes between quotes,
closeness to the final choice) use windows over blocks of positions and
partial aggregates, never a window that holds one customer's rows in a task.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotecraft.functions.columns import hour_of_time, is_declared_level, seconds_between
from quotecraft.operators.history import last_quotes
from quotecraft.operators.sequences import previous_values, with_last_values
from quotecraft.plans import sql
from quotecraft.plans.common import distinct_history, last_and_first
from quotecraft.sources.tables import QUOTE_SCHEMA, read_quotes
from quotecraft.spec import DEFAULT_SPEC, KEY, OPTION_LEVELS, OPTIONS, ORDER

COMBO = list(OPTIONS)


def _stack_options(df: DataFrame, keep: list[str]) -> DataFrame:
    return df.select(
        *keep,
        F.stack(F.lit(len(OPTIONS)), *[x for o in OPTIONS for x in (F.lit(o), F.col(o))]).alias("option", "level"),
    )


# ---------------------------------------------------------------- profiling


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and source column: distinct rows, nulls and values outside the column's domain."""
    parts = []
    for table in ("quotes_train", "quotes_test"):
        df = distinct_history(spark, data_dir, table.split("_")[1])
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for f in QUOTE_SCHEMA.fields:
            c = F.col(f.name)
            aggs.append(F.count_if(c.isNull()).alias(f"null_{f.name}"))
            if f.name == "car_value":
                bad = c.isNotNull() & ~c.isin(*"abcdefghi")
            elif f.name in OPTION_LEVELS:
                bad = c.isNotNull() & ~is_declared_level(f.name)
            else:
                bad = F.lit(False)
            aggs.append(F.count_if(bad).alias(f"bad_{f.name}"))
        wide = df.agg(*aggs)
        names = [f.name for f in QUOTE_SCHEMA.fields]
        parts.append(
            wide.select(
                F.lit(table).alias("table_name"),
                F.col("n_rows"),
                F.stack(
                    F.lit(len(names)),
                    *[x for n in names for x in (F.lit(n), F.col(f"null_{n}"), F.col(f"bad_{n}"))],
                ).alias("column_name", "n_null", "n_invalid"),
            ).select("table_name", "column_name", "n_rows", "n_null", "n_invalid")
        )
    return parts[0].unionByName(parts[1])


def _missing_sql() -> str:
    selects = []
    for table in ("quotes_train", "quotes_test"):
        for f in QUOTE_SCHEMA.fields:
            if f.name == "car_value":
                bad = f"count(*) FILTER (WHERE car_value IS NOT NULL AND car_value NOT IN ({sql.LETTERS}))"
            elif f.name in OPTION_LEVELS:
                lv = ", ".join(str(v) for v in OPTION_LEVELS[f.name])
                bad = f"count(*) FILTER (WHERE {f.name} IS NOT NULL AND {f.name} NOT IN ({lv}))"
            else:
                bad = "CAST(0 AS BIGINT)"
            selects.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, "
                f"count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS n_null, {bad} AS n_invalid "
                f"FROM (SELECT DISTINCT * FROM {table})"
            )
    return "\nUNION ALL\n".join(selects)


MISSING_VALUE_PROFILE_SQL = _missing_sql()


def history_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per number of distinct quotes in their history, for both histories."""
    parts = []
    for ds in ("train", "test"):
        per_customer = distinct_history(spark, data_dir, ds, []).groupBy(KEY).agg(F.count(F.lit(1)).alias("n_quotes"))
        parts.append(
            per_customer.groupBy("n_quotes")
            .agg(F.count(F.lit(1)).alias("customers"))
            .select(F.lit(ds).alias("dataset"), "n_quotes", "customers")
        )
    return parts[0].unionByName(parts[1])


HISTORY_LENGTH_DISTRIBUTION_SQL = """
SELECT dataset, n_quotes, count(*) AS customers FROM (
  SELECT 'train' AS dataset, customer_ID, count(*) AS n_quotes FROM (SELECT DISTINCT * FROM quotes_train) GROUP BY customer_ID
  UNION ALL
  SELECT 'test', customer_ID, count(*) FROM (SELECT DISTINCT * FROM quotes_test) GROUP BY customer_ID
) GROUP BY dataset, n_quotes"""


def quote_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct quotes per weekday and hour of the recorded ``HH:MM`` time."""
    df = distinct_history(spark, data_dir, "train", ["day", "time"]).select("day", hour_of_time("time").alias("hour"))
    return df.where(F.col("hour").isNotNull()).groupBy("day", "hour").agg(F.count(F.lit(1)).alias("quotes"))


QUOTE_TIME_PROFILE_SQL = """
SELECT day, CAST(substr(time, 1, 2) AS INTEGER) AS hour, count(*) AS quotes
FROM (SELECT DISTINCT * FROM quotes_train)
WHERE regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]')
GROUP BY 1, 2"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: distinct rows, rows received more than an hour late, longest delay in seconds."""
    lag = seconds_between("quoted_at", "received_at")
    micros = F.unix_micros("received_at") - F.unix_micros("quoted_at")
    return (
        distinct_history(spark, data_dir, "train", ["state", "quoted_at", "received_at"])
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(micros > F.lit(3600 * 1_000_000)).alias("late_rows"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


LATE_ARRIVAL_REPORT_SQL = """
SELECT state, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(quoted_at) > 3600000000) AS late_rows,
  max(CAST(floor((epoch_us(received_at) - epoch_us(quoted_at)) / 1000000.0) AS BIGINT)) AS max_lag_seconds
FROM (SELECT DISTINCT * FROM quotes_train) GROUP BY state"""


def office_quote_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct quotes and customers per (state, office location); null locations left out.

    The distinct count is planned as two partial aggregates, so a dominant
    office is combined map-side and never gathered on one task.
    """
    return (
        distinct_history(spark, data_dir, "train", ["state", "location"])
        .where(F.col("location").isNotNull())
        .groupBy("state", "location")
        .agg(F.count(F.lit(1)).alias("quotes"), F.count_distinct(KEY).alias("customers"))
    )


OFFICE_QUOTE_SUMMARY_SQL = """
SELECT state, location, count(*) AS quotes, count(DISTINCT customer_ID) AS customers
FROM (SELECT DISTINCT * FROM quotes_train) WHERE location IS NOT NULL GROUP BY state, location"""


def approx_distinct_customers_by_state(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per state, in fixed memory per state."""
    return (
        read_quotes(spark, data_dir, "train")
        .groupBy("state")
        .agg(F.approx_count_distinct(KEY, rsd).alias("customers"))
    )


def approx_cost_quantiles_by_state(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile of quoted cost per state from one bounded-memory sketch."""
    q = F.percentile_approx("cost", [0.1, 0.5, 0.9], accuracy)
    return (
        distinct_history(spark, data_dir, "train", ["state", "cost"])
        .where(F.col("cost").isNotNull())
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "state",
            "n",
            F.col("q")[0].cast("int").alias("q10"),
            F.col("q")[1].cast("int").alias("q50"),
            F.col("q")[2].cast("int").alias("q90"),
        )
    )


# ------------------------------------------------------- last-quote reports


def _last(spark: SparkSession, data_dir: str, dataset: str = "train", extra: tuple[str, ...] = ()) -> DataFrame:
    cols = ["state", *COMBO, "cost", *extra]
    return last_quotes(distinct_history(spark, data_dir, dataset, cols), cols)


def _level_shares(last: DataFrame, by: list[str]) -> DataFrame:
    """Customers and share per declared (option, level) within each ``by`` group.

    One aggregate of 22 conditional counts per group, unpivoted; every
    declared level gets a row, with 0 where nobody has it.
    """
    names = [(o, v) for o, levels in OPTION_LEVELS.items() for v in levels]
    agg = last.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(o) == F.lit(v)).alias(f"{o}_{v}") for o, v in names],
    )
    stacked = agg.select(
        *by,
        "_n",
        F.stack(F.lit(len(names)), *[x for o, v in names for x in (F.lit(o), F.lit(v), F.col(f"{o}_{v}"))]).alias(
            "option", "level", "customers"
        ),
    )
    return stacked.select(
        *by, "option", "level", "customers", (F.col("customers") / F.col("_n")).alias("share")
    )


def option_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers whose last quote has each declared level, per history and option."""
    parts = [
        _level_shares(_last(spark, data_dir, ds).withColumn("dataset", F.lit(ds)), ["dataset"])
        for ds in ("train", "test")
    ]
    return parts[0].unionByName(parts[1])


def _levels_values_sql() -> str:
    return ", ".join(f"('{o}', {v})" for o, ls in OPTION_LEVELS.items() for v in ls)


OPTION_LEVEL_DISTRIBUTION_SQL = f"""
WITH lv(option, level) AS (VALUES {_levels_values_sql()}),
l AS (
  SELECT 'train' AS dataset, * FROM (SELECT *, row_number() OVER (PARTITION BY customer_ID ORDER BY shopping_pt DESC) rn FROM (SELECT DISTINCT * FROM quotes_train)) WHERE rn = 1
  UNION ALL
  SELECT 'test' AS dataset, * FROM (SELECT *, row_number() OVER (PARTITION BY customer_ID ORDER BY shopping_pt DESC) rn FROM (SELECT DISTINCT * FROM quotes_test)) WHERE rn = 1
),
s AS (UNPIVOT (SELECT dataset, {sql.OPTS} FROM l) ON {sql.OPTS} INTO NAME option VALUE level),
c AS (SELECT dataset, option, level, count(*) AS customers FROM s GROUP BY ALL),
t AS (SELECT dataset, count(*) AS total FROM l GROUP BY dataset),
d AS (SELECT * FROM (VALUES ('train'), ('test')) v(dataset))
SELECT d.dataset, lv.option, CAST(lv.level AS INTEGER) AS level,
  CAST(coalesce(c.customers, 0) AS BIGINT) AS customers,
  coalesce(c.customers, 0) / t.total AS share
FROM d CROSS JOIN lv JOIN t ON t.dataset = d.dataset
LEFT JOIN c ON c.dataset = d.dataset AND c.option = lv.option AND c.level = lv.level"""


def cost_by_option_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bought seven-option combination: customers and the mean, lowest and highest cost."""
    return (
        _last(spark, data_dir)
        .groupBy(*COMBO)
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg("cost").alias("avg_cost"),
            F.min("cost").alias("min_cost"),
            F.max("cost").alias("max_cost"),
        )
    )


COST_BY_OPTION_COMBINATION_SQL = f"""
WITH {sql.LAST_TRAIN}
SELECT {sql.OPTS}, count(*) AS customers, avg(cost) AS avg_cost, min(cost) AS min_cost, max(cost) AS max_cost
FROM last GROUP BY {sql.OPTS}"""


def top_option_combinations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most bought combinations, ranked by customers then by levels ascending.

    The ranking is a top-k over the per-combination counts (at most 2,304
    combinations), taken with a bounded ``orderBy().limit()``.
    """
    last = _last(spark, data_dir)
    combos = last.groupBy(*COMBO).agg(F.count(F.lit(1)).alias("customers"))
    total = last.count()
    order = [F.desc("customers"), *[F.asc(c) for c in COMBO]]
    top = combos.orderBy(*order).limit(k)
    # The window runs over the k rows left after the bounded top-k.
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        *COMBO,
        "customers",
        (F.col("customers") / F.lit(float(total))).alias("share"),
    )


TOP_OPTION_COMBINATIONS_SQL = f"""
WITH {sql.LAST_TRAIN},
c AS (SELECT {sql.OPTS}, count(*) AS customers FROM last GROUP BY ALL),
r AS (SELECT CAST(row_number() OVER (ORDER BY customers DESC, {sql.OPTS}) AS INTEGER) AS rank, *,
        customers / (SELECT count(*) FROM last) AS share FROM c)
SELECT rank, {sql.OPTS}, customers, share FROM r WHERE rank <= 20"""


def state_quote_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state of the last quote: customers, quotes, quotes per customer, cost and home ownership."""
    hist = distinct_history(spark, data_dir, "train", ["state", "cost", "homeowner"])
    per_customer = hist.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.max_by(F.struct("state", "cost", "homeowner"), F.col(ORDER)).alias("last"),
    )
    return per_customer.groupBy(F.col("last.state").alias("state")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("n_quotes").cast("long").alias("quotes"),
        (F.sum("n_quotes") / F.count(F.lit(1))).alias("avg_quotes"),
        F.avg("last.cost").alias("avg_last_cost"),
        F.avg((F.col("last.homeowner") == 1).cast("double")).alias("homeowner_share"),
    )


STATE_QUOTE_SUMMARY_SQL = """
WITH dq AS (SELECT DISTINCT * FROM quotes_train),
pc AS (SELECT customer_ID, count(*) AS n_quotes FROM dq GROUP BY customer_ID),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_ID ORDER BY shopping_pt DESC) rn FROM dq) WHERE rn = 1)
SELECT l.state, count(*) AS customers, CAST(sum(pc.n_quotes) AS BIGINT) AS quotes,
  sum(pc.n_quotes) / count(*) AS avg_quotes, avg(l.cost) AS avg_last_cost,
  avg(CASE WHEN l.homeowner = 1 THEN 1.0 ELSE 0.0 END) AS homeowner_share
FROM last l JOIN pc USING (customer_ID) GROUP BY l.state"""


def train_test_state_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """State mix of training and test customers (state of the last quote), flagging unseen states."""
    counts = []
    for ds in ("train", "test"):
        counts.append(
            _last(spark, data_dir, ds)
            .groupBy("state")
            .agg(F.count(F.lit(1)).alias(f"{ds}_customers"))
        )
    totals = [c.agg(F.sum(c.columns[1])).first()[0] or 0 for c in counts]
    both = counts[0].join(counts[1], "state", "full")
    tr = F.coalesce("train_customers", F.lit(0)).cast("long")
    te = F.coalesce("test_customers", F.lit(0)).cast("long")
    return both.select(
        "state",
        tr.alias("train_customers"),
        te.alias("test_customers"),
        (tr / F.lit(float(totals[0]) if totals[0] else None)).alias("train_share"),
        (te / F.lit(float(totals[1]) if totals[1] else None)).alias("test_share"),
        (tr > 0).alias("in_train"),
    )


TRAIN_TEST_STATE_DRIFT_SQL = """
WITH lt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_ID ORDER BY shopping_pt DESC) rn FROM (SELECT DISTINCT * FROM quotes_train)) WHERE rn = 1),
le AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_ID ORDER BY shopping_pt DESC) rn FROM (SELECT DISTINCT * FROM quotes_test)) WHERE rn = 1),
a AS (SELECT state, count(*) AS n FROM lt GROUP BY state),
b AS (SELECT state, count(*) AS n FROM le GROUP BY state),
j AS (SELECT coalesce(a.state, b.state) AS state, CAST(coalesce(a.n, 0) AS BIGINT) AS tr, CAST(coalesce(b.n, 0) AS BIGINT) AS te
      FROM a FULL JOIN b ON a.state = b.state)
SELECT state, tr AS train_customers, te AS test_customers,
  tr / (SELECT count(*) FROM lt) AS train_share, te / (SELECT count(*) FROM le) AS test_share, tr > 0 AS in_train
FROM j"""


def option_level_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state of the last quote: share of customers buying each declared level of each option."""
    return _level_shares(_last(spark, data_dir), ["state"])


OPTION_LEVEL_BY_STATE_SQL = f"""
WITH {sql.LAST_TRAIN},
lv(option, level) AS (VALUES {_levels_values_sql()}),
s AS (UNPIVOT (SELECT state, {sql.OPTS} FROM last) ON {sql.OPTS} INTO NAME option VALUE level),
c AS (SELECT state, option, level, count(*) AS customers FROM s GROUP BY ALL),
ps AS (SELECT state, count(*) AS n FROM last GROUP BY state)
SELECT ps.state, lv.option, CAST(lv.level AS INTEGER) AS level, CAST(coalesce(c.customers, 0) AS BIGINT) AS customers,
  coalesce(c.customers, 0) / ps.n AS share
FROM ps CROSS JOIN lv LEFT JOIN c ON c.state IS NOT DISTINCT FROM ps.state AND c.option = lv.option AND c.level = lv.level"""


def risk_factor_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed risk class of last quotes by age band (age_oldest floored to tens) and home ownership."""
    last = _last(spark, data_dir, extra=("risk_factor", "age_oldest", "homeowner"))
    counted = (
        last.where(F.col("risk_factor").isNotNull())
        .select(
            (F.floor(F.col("age_oldest") / 10) * 10).cast("int").alias("age_band"),
            "homeowner",
            "risk_factor",
        )
        .groupBy("age_band", "homeowner", "risk_factor")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    band = Window.partitionBy("age_band", "homeowner")
    return counted.withColumn("share", F.col("customers") / F.sum("customers").over(band))


RISK_FACTOR_BY_AGE_BAND_SQL = f"""
WITH {sql.LAST_TRAIN},
c AS (SELECT CAST(floor(age_oldest / 10) * 10 AS INTEGER) AS age_band, homeowner, risk_factor, count(*) AS customers
      FROM last WHERE risk_factor IS NOT NULL GROUP BY ALL)
SELECT *, customers / sum(customers) OVER (PARTITION BY age_band, homeowner) AS share FROM c"""


# ------------------------------------------------------- sequence reports


def _changed(prefix: str = "prev_") -> Column:
    """True for a row whose combination differs from the previous quote's."""
    now = F.struct(*[F.col(o) for o in COMBO])
    before = F.struct(*[F.col(f"{prefix}{o}").alias(o) for o in COMBO])
    return F.col("has_prev") & ~now.eqNullSafe(before)


def customer_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: quotes, first/last/min/max cost, combinations tried, changes and time span.

    Changes between consecutive quotes come from windows over blocks of
    positions, the rest from partial aggregates per customer, so a
    customer with a very long history is never gathered on one task.
    """
    hist = distinct_history(spark, data_dir, "train", [*COMBO, "cost", "quoted_at"])
    seq = previous_values(hist, KEY, ORDER, COMBO)
    per = seq.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.min_by("cost", ORDER).alias("first_cost"),
        F.max_by("cost", ORDER).alias("last_cost"),
        F.min("cost").alias("min_cost"),
        F.max("cost").alias("max_cost"),
        F.count_if(_changed()).alias("n_changes"),
        seconds_between(F.min("quoted_at"), F.max("quoted_at")).alias("span_seconds"),
    )
    combos = hist.select(KEY, *COMBO).distinct().groupBy(KEY).agg(F.count(F.lit(1)).alias("n_combinations"))
    return per.join(combos, KEY).select(
        KEY, "n_quotes", "first_cost", "last_cost", "min_cost", "max_cost", "n_combinations", "n_changes", "span_seconds"
    )


CUSTOMER_HISTORY_SUMMARY_SQL = f"""
WITH dq AS (SELECT DISTINCT * FROM quotes_train),
p AS (SELECT *, lag(({sql.OPTS})) OVER (PARTITION BY customer_ID ORDER BY shopping_pt) AS prev,
             row_number() OVER (PARTITION BY customer_ID ORDER BY shopping_pt) AS rn FROM dq)
SELECT customer_ID, count(*) AS n_quotes,
  arg_min(cost, shopping_pt) AS first_cost, arg_max(cost, shopping_pt) AS last_cost,
  min(cost) AS min_cost, max(cost) AS max_cost,
  count(DISTINCT ({sql.OPTS})) AS n_combinations,
  count(*) FILTER (WHERE rn > 1 AND prev IS DISTINCT FROM ({sql.OPTS})) AS n_changes,
  CAST(floor((epoch_us(max(quoted_at)) - epoch_us(min(quoted_at))) / 1000000.0) AS BIGINT) AS span_seconds
FROM p GROUP BY customer_ID"""


def option_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per option: consecutive quote pairs, pairs whose level changed, and the change rate."""
    hist = distinct_history(spark, data_dir, "train", COMBO)
    seq = previous_values(hist, KEY, ORDER, COMBO).where("has_prev")
    agg = seq.agg(
        F.count(F.lit(1)).alias("pairs"),
        *[F.count_if(~F.col(o).eqNullSafe(F.col(f"prev_{o}"))).alias(f"ch_{o}") for o in COMBO],
    )
    return agg.select(
        F.stack(F.lit(len(COMBO)), *[x for o in COMBO for x in (F.lit(o), F.col("pairs"), F.col(f"ch_{o}"))]).alias(
            "option", "pairs", "changes"
        )
    ).select("option", "pairs", "changes", (F.col("changes") / F.col("pairs")).alias("change_rate"))


OPTION_CHANGE_RATES_SQL = f"""
WITH dq AS (SELECT DISTINCT * FROM quotes_train),
p AS (SELECT *, {", ".join(f"lag({o}) OVER w AS p_{o}" for o in OPTIONS)}, row_number() OVER w AS rn
      FROM dq WINDOW w AS (PARTITION BY customer_ID ORDER BY shopping_pt)),
s AS (UNPIVOT (SELECT {", ".join(f"CAST({o} IS DISTINCT FROM p_{o} AS INTEGER) AS {o}" for o in OPTIONS)} FROM p WHERE rn > 1)
      ON {sql.OPTS} INTO NAME option VALUE changed)
SELECT option, count(*) AS pairs, CAST(sum(changed) AS BIGINT) AS changes, sum(changed) / count(*) AS change_rate
FROM s GROUP BY option"""


def cost_by_shopping_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per position in the history: quotes, mean cost and the share already equal to the final combination.

    The final combination is joined back to the quotes by customer and block of
    positions, so a customer with a very long history is spread over tasks.
    """
    hist = distinct_history(spark, data_dir, "train", [*COMBO, "cost"])
    combo = F.struct(*[F.col(o) for o in COMBO])
    with_final = with_last_values(hist, KEY, ORDER, COMBO, "final").select(ORDER, "cost", combo.alias("combo"), "final")
    return with_final.groupBy(ORDER).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.avg("cost").alias("avg_cost"),
        F.avg(F.col("combo").eqNullSafe(F.col("final")).cast("double")).alias("final_share"),
    )


COST_BY_SHOPPING_POINT_SQL = f"""
WITH dq AS (SELECT DISTINCT * FROM quotes_train),
f AS (SELECT *, arg_max(({sql.OPTS}), shopping_pt) OVER (PARTITION BY customer_ID) AS fin FROM dq)
SELECT shopping_pt, count(*) AS quotes, avg(cost) AS avg_cost,
  avg(CASE WHEN ({sql.OPTS}) IS NOT DISTINCT FROM fin THEN 1.0 ELSE 0.0 END) AS final_share
FROM f GROUP BY shopping_pt"""


def cost_by_option_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bought cost by option level: customers, mean, lowest and highest last-quote cost per declared level.

    One aggregate of conditional counts and cost statistics over the last
    quotes, unpivoted to one row per (option, level); a level nobody bought
    has 0 customers and null costs.
    """
    last = _last(spark, data_dir)
    names = [(o, v) for o, levels in OPTION_LEVELS.items() for v in levels]
    aggs = []
    for o, v in names:
        hit = F.col(o) == F.lit(v)
        aggs += [
            F.count_if(hit).alias(f"n_{o}_{v}"),
            F.avg(F.when(hit, F.col("cost"))).alias(f"avg_{o}_{v}"),
            F.min(F.when(hit, F.col("cost"))).alias(f"min_{o}_{v}"),
            F.max(F.when(hit, F.col("cost"))).alias(f"max_{o}_{v}"),
        ]
    wide = last.agg(*aggs)
    fields = [
        x
        for o, v in names
        for x in (F.lit(o), F.lit(v), F.col(f"n_{o}_{v}"), F.col(f"avg_{o}_{v}"), F.col(f"min_{o}_{v}"), F.col(f"max_{o}_{v}"))
    ]
    return wide.select(
        F.stack(F.lit(len(names)), *fields).alias("option", "level", "customers", "avg_cost", "min_cost", "max_cost")
    )


COST_BY_OPTION_LEVEL_SQL = f"""
WITH {sql.LAST_TRAIN},
lv(option, level) AS (VALUES {_levels_values_sql()}),
s AS (UNPIVOT (SELECT cost, {sql.OPTS} FROM last) ON {sql.OPTS} INTO NAME option VALUE level),
c AS (SELECT option, level, count(*) AS customers, avg(cost) AS avg_cost, min(cost) AS min_cost, max(cost) AS max_cost
      FROM s GROUP BY ALL)
SELECT lv.option, CAST(lv.level AS INTEGER) AS level, CAST(coalesce(c.customers, 0) AS BIGINT) AS customers,
  c.avg_cost, c.min_cost, c.max_cost
FROM lv LEFT JOIN c ON c.option = lv.option AND c.level = lv.level"""


def option_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per option, how often customers moved from one level to another between consecutive quotes.

    One row per (option, from_level, to_level) with from_level != to_level
    that occurs: transitions, and share of all the option's changes. Built on
    windows over blocks of positions, so long histories are not
    gathered on one task.
    """
    hist = distinct_history(spark, data_dir, "train", COMBO)
    seq = previous_values(hist, KEY, ORDER, COMBO).where("has_prev")
    pairs = seq.select(
        F.stack(
            F.lit(len(COMBO)), *[x for o in COMBO for x in (F.lit(o), F.col(f"prev_{o}"), F.col(o))]
        ).alias("option", "from_level", "to_level")
    ).where(~F.col("from_level").eqNullSafe(F.col("to_level")))
    counted = pairs.groupBy("option", "from_level", "to_level").agg(F.count(F.lit(1)).alias("transitions"))
    per_option = Window.partitionBy("option")
    return counted.withColumn("share", F.col("transitions") / F.sum("transitions").over(per_option))


OPTION_TRANSITION_COUNTS_SQL = f"""
WITH dq AS (SELECT DISTINCT * FROM quotes_train),
p AS (SELECT *, {", ".join(f"lag({o}) OVER w AS p_{o}" for o in OPTIONS)}, row_number() OVER w AS rn
      FROM dq WINDOW w AS (PARTITION BY customer_ID ORDER BY shopping_pt)),
t AS ({" UNION ALL ".join(f"SELECT '{o}' AS option, p_{o} AS from_level, {o} AS to_level FROM p WHERE rn > 1 AND p_{o} IS DISTINCT FROM {o}" for o in OPTIONS)}),
c AS (SELECT option, from_level, to_level, count(*) AS transitions FROM t GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY option) AS share FROM c"""


def quote_conversion_by_cost_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and number of quotes: customers, the share who bought below their first quote, and the mean change."""
    per = last_and_first(distinct_history(spark, data_dir, "train", ["state", "cost"]), ("state", "cost"))
    change = F.col("last.cost") - F.col("first.cost")
    return per.groupBy(F.col("last.state").alias("state"), "n_quotes").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg((change < 0).cast("double")).alias("lower_share"),
        F.avg(change).alias("avg_cost_change"),
    )


QUOTE_CONVERSION_BY_COST_CHANGE_SQL = """
WITH c AS (SELECT customer_ID, count(*) AS n_quotes, arg_max(state, shopping_pt) AS state,
             arg_max(cost, shopping_pt) - arg_min(cost, shopping_pt) AS change
           FROM (SELECT DISTINCT * FROM quotes_train) GROUP BY customer_ID)
SELECT state, n_quotes, count(*) AS customers, avg(CASE WHEN change < 0 THEN 1.0 ELSE 0.0 END) AS lower_share,
  avg(change) AS avg_cost_change
FROM c GROUP BY state, n_quotes"""


def history_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose quotes contradict one another or have gaps, one row per broken rule.

    ``attribute_changed``: the state or an attribute is not the same on all
    quotes. ``position_gap``: a position below the highest is missing.
    ``order_mismatch``: a later position has an earlier time. ``clock_mismatch``:
    ``day`` or ``time`` is not the UTC weekday or time of ``quoted_at``.
    """
    fixed = ["state", *DEFAULT_SPEC.attributes]
    minute = F.floor(F.unix_seconds("quoted_at") / 60)
    weekday = F.pmod(F.floor(minute / 1440) + 3, F.lit(7))  # the first day of the epoch was a Thursday
    clock = F.format_string("%02d:%02d", F.pmod(F.floor(minute / 60), F.lit(24)), F.pmod(minute, F.lit(60)))
    n = F.count(F.lit(1))
    rules = {
        "attribute_changed": reduce(or_, [(F.min(c) != F.max(c)) | F.count(c).between(1, n - 1) for c in fixed]),
        "position_gap": F.count_if(F.col(ORDER) >= 1) < F.max(ORDER),
        "order_mismatch": F.count_if(F.col("quoted_at") < F.col("prev_quoted_at")) > 0,
        "clock_mismatch": F.count_if((F.col("day") != weekday) | (F.col("time") != clock)) > 0,
    }
    parts = []
    for dataset in ("train", "test"):
        history = distinct_history(spark, data_dir, dataset, [*fixed, "quoted_at", "day", "time"])
        quotes = previous_values(history, KEY, ORDER, ["quoted_at"])
        per = quotes.groupBy(KEY).agg(n.alias("quotes"), *[broken.alias(rule) for rule, broken in rules.items()])
        broken = F.array_compact(F.array(*[F.when(F.col(rule), F.lit(rule)) for rule in rules]))
        parts.append(per.select(F.lit(dataset).alias("dataset"), KEY, F.explode(broken).alias("rule"), "quotes"))
    return parts[0].unionByName(parts[1])


_CHANGED_SQL = " OR ".join(
    f"count(DISTINCT {c}) + max(CAST({c} IS NULL AS INTEGER)) > 1" for c in ("state", *DEFAULT_SPEC.attributes)
)
HISTORY_CONSISTENCY_CHECK_SQL = f"""
WITH q AS (SELECT DISTINCT 'train' AS dataset, * FROM quotes_train UNION ALL SELECT DISTINCT 'test' AS dataset, * FROM quotes_test),
p AS (SELECT *, lag(quoted_at) OVER (PARTITION BY dataset, customer_ID ORDER BY shopping_pt) AS before,
        epoch_us(quoted_at) // 60000000 AS minute FROM q),
c AS (SELECT dataset, customer_ID, count(*) AS quotes, {_CHANGED_SQL} AS attribute_changed,
        count(*) < max(shopping_pt) AS position_gap,
        bool_or(quoted_at < before) AS order_mismatch,
        bool_or(day <> (minute // 1440 + 3) % 7
          OR time <> lpad(CAST(minute // 60 % 24 AS VARCHAR), 2, '0') || ':' || lpad(CAST(minute % 60 AS VARCHAR), 2, '0')) AS clock_mismatch
      FROM p GROUP BY dataset, customer_ID)
{" UNION ALL ".join(f"SELECT dataset, customer_ID, '{r}' AS rule, quotes FROM c WHERE {r}" for r in ("attribute_changed", "position_gap", "order_mismatch", "clock_mismatch"))}"""
