"""Incremental refresh: what it reads of the records, and how a batch's customers are merged with the stored ones."""

from __future__ import annotations

import datetime as dt

from quotecraft.operators.cleaning import clean_history
from quotecraft.operators.history import customer_table
from quotecraft.sources.tables import QUOTE_SCHEMA, read_quotes
from quotecraft.streaming import incremental


def _customers(spark, rows):
    """Customer rows of quotes made up for the test."""
    quotes = [{"customer_ID": c, "shopping_pt": p, "cost": cost, "A": a} for c, p, cost, a in rows]
    return customer_table(clean_history(spark.createDataFrame(quotes, QUOTE_SCHEMA), 5))


def test_a_range_of_arrival_is_selected_at_the_scan(spark, sf001):
    records = read_quotes(spark, sf001, "train")
    parts = incremental.received_batches(records, incremental.batch_bounds(records, 3))
    plans = [p._jdf.queryExecution().executedPlan().toString() for p in parts]
    assert "LessThanOrEqual(received_at" in plans[0] and "GreaterThan(received_at" in plans[2]
    assert sum(p.count() for p in parts) == records.count()


def test_records_without_arrival_are_in_no_range_but_a_single_one(spark):
    at = dt.datetime(2025, 3, 1, 0, 0, 0, 7)
    rows = [{"customer_ID": 1, "received_at": at}, {"customer_ID": 2, "received_at": None}]
    rows.append({"customer_ID": 3, "received_at": at + dt.timedelta(microseconds=1)})
    records = spark.createDataFrame(rows, "customer_ID long, received_at timestamp")
    cut = incremental.received_batches(records, incremental.batch_bounds(records, 2))
    assert [[r[0] for r in part.collect()] for part in cut] == [[1], [3]]
    assert incremental.received_batches(records, [])[0].count() == 3


def test_a_run_looks_for_its_customers_buckets_once(spark, sf001, tmp_path, monkeypatch):
    passes, touched = [], incremental.touched_buckets
    monkeypatch.setattr(incremental, "touched_buckets", lambda records: passes.append(1) or touched(records))
    incremental.refresh_customer_table(spark, read_quotes(spark, sf001, "train"), str(tmp_path / "refresh"), batches=3)
    assert len(passes) == 1


def test_merged_customers_add_counts_and_keep_the_last_position(spark):
    """Also without a position, without a customer, and with stored customers that the batch does not touch."""
    previous = _customers(spark, [(1, 3, 30, 0), (2, None, 20, 1), (3, 1, 10, 2), (5, 1, 50, 0), (6, 4, 60, 1), (None, 1, 5, 0)])
    delta = _customers(spark, [(1, 2, 31, 0), (2, 1, 21, 1), (4, 1, 41, 2), (5, 2, 51, 1), (6, None, 61, 1), (None, 2, 6, 0)])
    got = {r.customer_ID: (r.shopping_pt, r.cost, r.A_0, r.A_1, r.A_2) for r in incremental.merge_customers(previous, delta).collect()}
    assert got == {
        1: (3, 30, 2, 0, 0),
        2: (1, 21, 0, 2, 0),
        4: (1, 41, 0, 0, 1),
        5: (2, 51, 1, 1, 0),
        6: (4, 60, 0, 2, 0),
        None: (2, 6, 1, 0, 0),
    }
