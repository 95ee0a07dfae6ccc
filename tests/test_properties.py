"""Properties of the split, the missing-value split and the customer rows, on rows built here."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotecraft.operators.cleaning import clean_history, recombine, split_missing
from quotecraft.operators.history import customer_table
from quotecraft.operators.metrics import accuracy_report, regression_errors
from quotecraft.sources.tables import QUOTE_SCHEMA

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _bucket(key: int) -> int:
    return int(hashlib.md5(f"12456:{key}".encode()).hexdigest()[:8], 16) % 10000


@SLOW
@given(st.lists(st.tuples(st.integers(1, 50), st.one_of(st.none(), st.integers(1, 4))), min_size=1, max_size=40))
def test_split_on_missing_then_recombine_is_the_input(spark, rows):
    df = spark.createDataFrame(rows, "customer_ID long, risk_factor int")
    observed, missing = split_missing(df, "risk_factor")
    assert observed.where(F.col("risk_factor").isNull()).count() == 0
    assert missing.where(F.col("risk_factor").isNotNull()).count() == 0
    back = recombine(observed, missing)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def _quote(customer, pt, car_value, c_previous, a, cost):
    """A raw quote with the named fields set and plain values elsewhere (made up for the test)."""
    at = dt.datetime(2025, 1, 6, 9, 0) + dt.timedelta(hours=pt)
    row = {
        "customer_ID": customer, "shopping_pt": pt, "day": 0, "time": "09:00", "state": "OH", "location": 10001,
        "group_size": 1, "homeowner": 1, "car_age": 3, "car_value": car_value, "risk_factor": 2, "age_oldest": 40,
        "age_youngest": 40, "married_couple": 0, "C_previous": c_previous,
        "duration_previous": None if c_previous is None else 2,
        "A": a, "B": 0, "C": 1, "D": 1, "E": 0, "F": 0, "G": 1, "cost": cost, "quoted_at": at, "received_at": at,
    }
    return tuple(row[f.name] for f in QUOTE_SCHEMA.fields)


@pytest.fixture()
def worked(spark):
    rows = [
        _quote(1, 1, "e", None, 0, 600),
        _quote(1, 2, "e", None, 1, 620),
        _quote(1, 3, "e", None, 1, 625),
        _quote(1, 3, "e", None, 1, 625),  # a re-delivered copy
        _quote(2, 1, None, 3, 2, 700),
        _quote(3, 1, "a", 1, 1, 640),
        _quote(3, 2, "a", 1, 0, 610),
    ]
    return spark.createDataFrame(rows, QUOTE_SCHEMA)


def test_worked_example_customer_rows(worked):
    rows = {
        r["customer_ID"]: (r["shopping_pt"], r["car_value"], r["C_previous"], r["A"], r["cost"], r["A_0"], r["A_1"], r["A_2"])
        for r in customer_table(clean_history(worked, 5)).collect()
    }
    assert rows == {1: (3, 5, 0, 1, 625, 1, 2, 0), 2: (1, 5, 3, 2, 700, 0, 0, 1), 3: (2, 1, 1, 0, 610, 1, 1, 0)}
    excl = {
        r["customer_ID"]: (r["A_0"], r["A_1"], r["A_2"])
        for r in customer_table(clean_history(worked, 5), include_last=False).collect()
    }
    assert excl == {1: (1, 1, 0), 2: (0, 0, 0), 3: (0, 1, 0)}


def test_worked_example_first_quote_baselines(worked):
    from quotecraft.plans.common import last_and_first

    per = last_and_first(clean_history(worked, 5))
    flat = per.select(F.col("first.A").alias("p"), F.col("last.A").alias("y"), F.col("first.cost").alias("pc"), F.col("last.cost").alias("yc"))
    acc = accuracy_report(flat, {"A": ("y", "p")}).first()
    assert acc["accuracy"] == pytest.approx(1 / 3)
    err = regression_errors(flat, "yc", "pc").first()
    assert err["mae"] == pytest.approx(18.3333, abs=1e-4)
    assert err["rmse"] == pytest.approx(22.5462, abs=1e-4)
