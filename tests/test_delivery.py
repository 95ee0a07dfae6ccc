"""Text export round trip, validated ingestion, resumable model fitting and plan shape."""

from __future__ import annotations

import glob
import os

import pytest

from quotecraft.plans import preparation
from quotecraft.plans.common import cleaned_train_history
from quotecraft.operators.history import customer_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        preparation.build_customer_table,
        preparation.aggregate_option_counts,
        preparation.clean_quote_history,
    ],
)
def test_no_python_udf_in_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_scans_only_needed_columns(spark, sf001):
    from quotecraft.plans import reports

    plan = _plan(reports.office_quote_summary(spark, sf001))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scans
    for line in scans:
        assert "cost" not in line and "car_value" not in line and "quoted_at" not in line


def test_customer_table_shuffles_twice_per_history(spark, sf001):
    df = customer_table(cleaned_train_history(spark, sf001))
    plan = df._jdf.queryExecution().executedPlan().toString()
    # one exchange removes copies, one groups by customer
    assert plan.count("Exchange hashpartitioning") == 2
