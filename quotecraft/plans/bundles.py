"""Option levels that customers buy together, as rules for designing bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecraft.plans.common import distinct_profiles
from quotecraft.session import stored
from quotecraft.spec import OPTIONS


def bundle_rules(customers: DataFrame, min_percent: int = 1) -> DataFrame:
    """Rules "who bought all levels in ``given`` also bought ``also``", with customers, confidence and lift.

    A rule's levels were all bought by at least ``min_percent`` percent of the
    customers. Every set of levels is counted by a cube over the bought
    combinations, of which there are 2,304 at most, however many customers there
    are. A customer without a level for an option counts in the sets that leave
    the option out.
    """
    combinations = customers.groupBy(*OPTIONS).agg(F.count(F.lit(1)).alias("n"))
    level = [F.when(F.grouping(o) == 0, F.concat(F.lit(f"{o}_"), F.coalesce(F.col(o).cast("string"), F.lit("")))) for o in OPTIONS]
    sets = combinations.cube(*OPTIONS).agg(F.sum("n").alias("customers"), F.array_compact(F.array(*level)).alias("levels"))
    sets = sets.select("levels", "customers").where(~F.exists("levels", lambda v: v.endswith("_")))
    sets = stored(sets, "option_sets")
    everyone = sets.where(F.size("levels") == 0).agg(F.max("customers")).first()[0] or 0
    frequent = sets.where(F.col("customers") * 100 >= F.lit(everyone * min_percent))

    rules = frequent.where(F.size("levels") > 1).select("levels", "customers", F.explode("levels").alias("also"))
    rules = rules.withColumn("given", F.array_join(F.array_except("levels", F.array("also")), ","))
    # Every part of a frequent set is at least as frequent, so both joins find their row.
    bought_given = frequent.select(F.array_join("levels", ",").alias("given"), F.col("customers").alias("n_given"))
    bought_also = frequent.where(F.size("levels") == 1).select(F.col("levels")[0].alias("also"), F.col("customers").alias("n_also"))
    confidence = F.col("customers") / F.col("n_given")
    return rules.join(bought_given, "given").join(bought_also, "also").select(
        "given", "also", "customers", confidence.alias("confidence"), (confidence / (F.col("n_also") / F.lit(everyone))).alias("lift")
    )


def option_bundle_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option levels bought together by at least 1% of the training customers."""
    return bundle_rules(distinct_profiles(spark, data_dir, "train").select(*OPTIONS))


_LEVELS = ", ".join(f"'{o}_' || {o}" for o in OPTIONS)
OPTION_BUNDLE_RULES_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM profiles_train),
s AS (
  SELECT list_filter([{_LEVELS}], lambda x, i: (m >> (i - 1)) % 2 = 1) AS levels, count(*) AS n
  FROM p, range(1, 128) t(m) GROUP BY 1
),
f AS (SELECT * FROM s WHERE 100 * n >= (SELECT count(*) FROM p)),
r AS (SELECT levels, n, unnest(levels) AS also FROM f WHERE len(levels) > 1)
SELECT array_to_string(g.levels, ',') AS given, r.also, r.n AS customers, r.n / g.n AS confidence,
  (r.n / g.n) / (a.n / (SELECT count(*) FROM p)) AS lift
FROM r JOIN f g ON g.levels = list_filter(r.levels, lambda x: x <> r.also) JOIN f a ON a.levels = [r.also]"""
