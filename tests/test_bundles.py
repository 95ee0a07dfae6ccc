"""Bundle rules against SQL, their laws, and customers without a level."""

from __future__ import annotations

import pytest

from quotecraft.plans.bundles import OPTION_BUNDLE_RULES_SQL, bundle_rules, option_bundle_rules
from quotecraft.spec import OPTIONS
from tests.conftest import data_root
from tests.oracle import assert_same

SCHEMA = ", ".join(f"{o} int" for o in OPTIONS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, folder):
    d = f"{data_root()}/{folder}"
    assert_same(option_bundle_rules(spark, d), d, OPTION_BUNDLE_RULES_SQL)


def test_rules_of_the_same_levels_have_equal_customers(spark, sf001):
    customers = {}
    for r in option_bundle_rules(spark, sf001).collect():
        levels = frozenset([*r.given.split(","), r.also])
        assert customers.setdefault(levels, r.customers) == r.customers


def test_missing_levels_count_in_the_total_only(spark):
    rows = [(1, 0, 1, 1, 0, 0, 1), (1, None, 1, 1, 0, 0, 1), (0, 0, 2, 1, 0, 0, 1), (1, 0, 2, 2, 1, 1, 2)]
    got = {(r.given, r.also): r for r in bundle_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    rule = got["A_1", "B_0"]
    assert (rule.customers, rule.confidence, rule.lift) == (2, pytest.approx(2 / 3), pytest.approx((2 / 3) / (3 / 4)))
    assert not any("B_," in f"{given},{also}," for given, also in got)


def test_no_customers_give_no_rules(spark):
    assert bundle_rules(spark.createDataFrame([], SCHEMA)).collect() == []
