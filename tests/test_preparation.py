"""Preparation jobs against their SQL statements, on the sample and odd-row tables."""

from __future__ import annotations

import pytest

from quotecraft.plans import preparation as prep
from tests.oracle import assert_same

CASES = [
    (prep.clean_quote_history, prep.CLEAN_QUOTE_HISTORY_SQL),
    (prep.build_customer_table, prep.BUILD_CUSTOMER_TABLE_SQL),
    (prep.customer_table_excluding_last, prep.CUSTOMER_TABLE_EXCLUDING_LAST_SQL),
    (prep.aggregate_option_counts, prep.AGGREGATE_OPTION_COUNTS_SQL),
    (prep.expand_option_indicators, prep.EXPAND_OPTION_INDICATORS_SQL),
    (prep.sum_history_by_customer, prep.SUM_HISTORY_BY_CUSTOMER_SQL),
    (prep.encode_car_value, prep.ENCODE_CAR_VALUE_SQL),
    (prep.car_value_mode, prep.CAR_VALUE_MODE_SQL),
    (prep.build_history_snapshots, prep.BUILD_HISTORY_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_counts_add_up_to_history_length(spark, sf001):
    from pyspark.sql import functions as F

    from quotecraft.spec import OPTION_LEVELS

    df = prep.build_customer_table(spark, sf001)
    counts = prep.sum_history_by_customer(spark, sf001).select("customer_ID", "n_quotes")
    joined = df.where("dataset = 'train'").join(counts, "customer_ID")
    for o, levels in OPTION_LEVELS.items():
        total = sum((F.col(f"{o}_{v}") for v in levels), F.lit(0))
        assert joined.where(total != F.col("n_quotes")).count() == 0


def test_excluding_last_plus_last_gives_all(spark, sf001):
    from pyspark.sql import functions as F

    from quotecraft.spec import OPTION_LEVELS

    full = prep.build_customer_table(spark, sf001)
    excl = prep.customer_table_excluding_last(spark, sf001)
    j = full.alias("f").join(excl.alias("e"), ["dataset", "customer_ID"])
    for o, levels in OPTION_LEVELS.items():
        for v in levels:
            back = F.col(f"e.{o}_{v}") + (F.col(f"e.{o}") == v).cast("long")
            assert j.where(back != F.col(f"f.{o}_{v}")).count() == 0


def test_dedupe_report_writes_tables(spark, sf001, tmp_path):
    out = str(tmp_path / "dedupe")
    rep = {r["table_name"]: r for r in prep.dedupe_report(spark, sf001, out).collect()}
    assert rep["quotes_train"]["n_keys"] == rep["quotes_train"]["n_distinct"]
    stored = spark.read.parquet(f"{out}/quotes_train")
    assert stored.count() == rep["quotes_train"]["n_distinct"]
    assert_same(prep.dedupe_report(spark, sf001, str(tmp_path / "again")), sf001, prep.DEDUPE_QUOTE_ROWS_SQL)
