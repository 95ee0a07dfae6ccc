"""History reports against their SQL statements; sketches against exact counts."""

from __future__ import annotations

import pytest

from quotecraft.plans import reports as rep
from tests.oracle import assert_same, duck

CASES = [
    (rep.missing_value_profile, rep.MISSING_VALUE_PROFILE_SQL),
    (rep.history_length_distribution, rep.HISTORY_LENGTH_DISTRIBUTION_SQL),
    (rep.quote_time_profile, rep.QUOTE_TIME_PROFILE_SQL),
    (rep.late_arrival_report, rep.LATE_ARRIVAL_REPORT_SQL),
    (rep.office_quote_summary, rep.OFFICE_QUOTE_SUMMARY_SQL),
    (rep.option_level_distribution, rep.OPTION_LEVEL_DISTRIBUTION_SQL),
    (rep.cost_by_option_combination, rep.COST_BY_OPTION_COMBINATION_SQL),
    (rep.top_option_combinations, rep.TOP_OPTION_COMBINATIONS_SQL),
    (rep.state_quote_summary, rep.STATE_QUOTE_SUMMARY_SQL),
    (rep.train_test_state_drift, rep.TRAIN_TEST_STATE_DRIFT_SQL),
    (rep.option_level_by_state, rep.OPTION_LEVEL_BY_STATE_SQL),
    (rep.risk_factor_by_age_band, rep.RISK_FACTOR_BY_AGE_BAND_SQL),
    (rep.customer_history_summary, rep.CUSTOMER_HISTORY_SUMMARY_SQL),
    (rep.option_change_rates, rep.OPTION_CHANGE_RATES_SQL),
    (rep.cost_by_shopping_point, rep.COST_BY_SHOPPING_POINT_SQL),
    (rep.quote_conversion_by_cost_change, rep.QUOTE_CONVERSION_BY_COST_CHANGE_SQL),
    (rep.history_consistency_check, rep.HISTORY_CONSISTENCY_CHECK_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_approx_distinct_within_five_percent(spark, sf01):
    got = {r["state"]: r["customers"] for r in rep.approx_distinct_customers_by_state(spark, sf01).collect()}
    exact = dict(
        duck(sf01).execute("SELECT state, count(DISTINCT customer_ID) FROM quotes_train GROUP BY state").fetchall()
    )
    assert set(got) == set(exact)
    for s, n in exact.items():
        assert abs(got[s] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, sf01):
    con = duck(sf01)
    costs = {}
    for s, c in con.execute("SELECT state, cost FROM (SELECT DISTINCT * FROM quotes_train)").fetchall():
        costs.setdefault(s, []).append(c)
    for r in rep.approx_cost_quantiles_by_state(spark, sf01).collect():
        xs = sorted(costs[r["state"]])
        n = len(xs)
        assert r["n"] == n
        for p, v in ((0.1, r["q10"]), (0.5, r["q50"]), (0.9, r["q90"])):
            assert v in xs
            lo = xs.index(v) + 1
            hi = n - xs[::-1].index(v)
            # some rank among the equal values lies within the allowed error
            assert min(abs(k - p * n) for k in range(lo, hi + 1)) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cost_by_option_level_matches_sql(spark, folder):
    from tests.conftest import data_root

    d = f"{data_root()}/{folder}"
    assert_same(rep.cost_by_option_level(spark, d), d, rep.COST_BY_OPTION_LEVEL_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_option_transitions_match_sql(spark, folder):
    from tests.conftest import data_root

    d = f"{data_root()}/{folder}"
    assert_same(rep.option_transition_counts(spark, d), d, rep.OPTION_TRANSITION_COUNTS_SQL)
