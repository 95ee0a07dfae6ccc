"""Customer-table jobs against SQL, and the encodings' invariants."""

from __future__ import annotations

import pytest

from quotecraft.plans import baselines as base
from quotecraft.plans import dictionaries as dic
from tests.oracle import assert_same, duck

CASES = [
    (base.first_quote_accuracy, base.FIRST_QUOTE_ACCURACY_SQL),
    (base.previous_quote_accuracy, base.PREVIOUS_QUOTE_ACCURACY_SQL),
    (base.first_quote_cost_error, base.FIRST_QUOTE_COST_ERROR_SQL),
    (dic.split_customers_holdout, dic.SPLIT_CUSTOMERS_HOLDOUT_SQL),
    (dic.index_states, dic.INDEX_STATES_SQL),
    (dic.index_option_labels, dic.INDEX_OPTION_LABELS_SQL),
    (dic.preview_customers, dic.PREVIEW_CUSTOMERS_SQL),
    (dic.merge_option_predictions, dic.MERGE_OPTION_PREDICTIONS_SQL),
    (dic.attach_most_quoted_options, dic.ATTACH_MOST_QUOTED_OPTIONS_SQL),
    (dic.profile_consistency_check, dic.PROFILE_CONSISTENCY_CHECK_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_one_hot_states_follow_the_dictionary(spark, sf01):
    states = {r["state"]: r["state_index"] for r in dic.index_states(spark, sf01).collect()}
    k = len(states)
    rows = dic.one_hot_states(spark, sf01).collect()
    n_test = duck(sf01).execute("SELECT count(DISTINCT customer_ID) FROM profiles_test").fetchall()[0][0]
    assert len(rows) == n_test
    saw_unseen = False
    for r in rows:
        vec = r["state_vec"]
        assert len(vec) == k
        if r["state"] in states:
            assert vec[states[r["state"]]] == 1.0 and sum(vec) == 1.0
        else:
            saw_unseen = True
            assert sum(vec) == 0.0
    assert saw_unseen


def test_feature_vectors_in_documented_order(spark, sf01):
    from quotecraft.spec import DEFAULT_SPEC

    states = {r["state"]: r["state_index"] for r in dic.index_states(spark, sf01).collect()}
    cols = DEFAULT_SPEC.option_features
    con = duck(sf01)
    want = {
        r[0]: r[1:]
        for r in con.execute(f"SELECT DISTINCT customer_ID, {', '.join(cols)}, state FROM profiles_train").fetchall()
    }
    got = dic.assemble_feature_vectors(spark, sf01).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[r["customer_ID"]]
        f = r["features"]
        assert len(f) == 33 + len(states)
        assert list(f[:33]) == [float(x) for x in w[:33]]
        slots = [0.0] * len(states)
        slots[states[w[33]]] = 1.0
        assert list(f[33:]) == slots


def test_merging_separate_tables_keeps_keys_from_either_side(spark):
    from quotecraft.operators.relational import merge_predictions

    a = spark.createDataFrame([(1, 0), (2, 1)], "customer_ID long, prediction int")
    b = spark.createDataFrame([(2, 3), (3, 4)], "customer_ID long, prediction int")
    rows = {r["customer_ID"]: (r["A"], r["B"]) for r in merge_predictions({"A": a, "B": b}, "customer_ID").collect()}
    assert rows == {1: (0, None), 2: (1, 3), 3: (None, 4)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name", ["one_hot_states", "assemble_feature_vectors"]
)
def test_vectors_match_sql(spark, folder, name):
    from tests.conftest import data_root

    d = f"{data_root()}/{folder}"
    job = getattr(dic, name)
    assert_same(job(spark, d), d, getattr(dic, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_categorical_cost_features_match_sql(spark, folder):
    from quotecraft.plans import costing
    from tests.conftest import data_root

    d = f"{data_root()}/{folder}"
    assert_same(costing.cost_formula_features_categorical(spark, d), d, costing.COST_FORMULA_FEATURES_CATEGORICAL_SQL)
