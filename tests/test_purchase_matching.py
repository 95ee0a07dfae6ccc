"""Purchases matched with quotes from two streams: late quotes, copies and either stream ahead."""

from __future__ import annotations

import datetime as dt
from itertools import zip_longest

import pytest

from quotecraft.sources.tables import PURCHASE_SCHEMA, QUOTE_SCHEMA
from quotecraft.streaming.purchases import read_matches, start_matching


def _at(hour: int) -> dt.datetime:
    return dt.datetime(2025, 3, 1, hour)


def _row(schema, **values):
    return tuple({**{o: 1 for o in "ABCDEFG"}, **values}.get(f) for f in schema.fieldNames())


def _quote(customer, point, hour, cost, **options):
    return _row(QUOTE_SCHEMA, customer_ID=customer, shopping_pt=point, quoted_at=_at(hour), cost=cost, **options)


def _purchase(customer, hour, cost):
    return _row(PURCHASE_SCHEMA, customer_ID=customer, shopping_pt=9, purchased_at=_at(hour), cost=cost)


# Made up for the test: the quote held by customer 1 arrives after an earlier-made one, that of customer 2
# shares its time with another, customer 3 has only a later quote and customer 4 bought nothing.
QUOTES = [
    [_quote(1, 1, 1, 100), _quote(2, 1, 4, 50, A=0), _quote(4, 1, 1, 10)],
    [_quote(1, 3, 8, 300), _quote(2, 2, 4, 60, A=0, B=0)],
    [_quote(1, 2, 5, 200, G=2), _quote(1, 1, 1, 100), _quote(3, 1, 7, 70)],
]
PURCHASES = [[_purchase(1, 6, 210)], [_purchase(2, 4, 55), _purchase(3, 6, 30), _purchase(1, 6, 210)]]
WANT = {1: (_at(6), 2, _at(5), 1, 10), 2: (_at(4), 2, _at(4), 2, -5), 3: (_at(6), None, None, None, None)}


@pytest.mark.parametrize("ahead", ["quotes", "purchases", "neither"])
def test_every_order_of_arrival_gives_the_same_matches(spark, tmp_path, ahead):
    quotes = [sum(QUOTES, [])] if ahead == "quotes" else QUOTES
    bought = [sum(PURCHASES, [])] if ahead == "purchases" else PURCHASES
    folders = [str(tmp_path / f) for f in ("quotes", "purchases", "table", "checkpoint")]
    for q, p in zip_longest(quotes, bought, fillvalue=[]):
        spark.createDataFrame(q, QUOTE_SCHEMA).write.mode("append").parquet(folders[0])
        spark.createDataFrame(p, PURCHASE_SCHEMA).write.mode("append").parquet(folders[1])
        run = start_matching(spark, *folders)  # each run resumes from the checkpoint of the one before
        run.awaitTermination()
    rows = read_matches(spark, folders[2]).collect()
    assert len(rows) == len(WANT) and {r[0]: tuple(r[1:]) for r in rows} == WANT
