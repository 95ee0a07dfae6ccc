"""Linear cost model against NumPy least squares, and the cost jobs' laws."""

from __future__ import annotations

import numpy as np
import pytest

from quotecraft.plans import costing
from tests.oracle import assert_same, duck

NUM = [
    "A", "B", "C", "D", "E", "F", "G", "shopping_pt", "group_size", "homeowner", "car_age", "car_value",
    "risk_factor", "age_oldest", "age_youngest", "married_couple", "C_previous", "duration_previous",
]
SPLIT = "(('0x' || substr(md5('12456:' || CAST(customer_ID AS VARCHAR)), 1, 8))::BIGINT % 10000 < 7000)"


def _profiles(data_dir, where="true"):
    return duck(data_dir).execute(
        f"SELECT customer_ID, state, {', '.join(NUM)}, cost, {SPLIT} AS tr FROM (SELECT DISTINCT * FROM profiles_train) WHERE {where}"
    ).fetchall()


def _lstsq(x, y):
    design = np.hstack([np.ones((len(x), 1)), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    return beta


def test_coefficients_match_lstsq(spark, sf01):
    rows = np.array([r[2:20] + (r[20],) for r in _profiles(sf01)], dtype=float)
    beta = _lstsq(rows[:, :18], rows[:, 18])
    got = {r["term"]: r["coefficient"] for r in costing.fit_cost_model(spark, sf01).collect()}
    assert got["intercept"] == pytest.approx(beta[0], rel=1e-6, abs=1e-6)
    for name, b in zip(NUM, beta[1:]):
        assert got[name] == pytest.approx(b, rel=1e-6, abs=1e-6)


def test_holdout_errors_match_lstsq(spark, sf01):
    data = _profiles(sf01)
    tr = np.array([r[2:21] for r in data if r[21]], dtype=float)
    ho = np.array([r[2:21] for r in data if not r[21]], dtype=float)
    beta = _lstsq(tr[:, :18], tr[:, 18])
    err = ho[:, 18] - (beta[0] + ho[:, :18] @ beta[1:])
    r = costing.validate_cost_model(spark, sf01).first()
    assert r["n_train"] == len(tr) and r["n_holdout"] == len(ho)
    assert r["mae"] == pytest.approx(np.abs(err).mean(), rel=1e-6)
    assert r["rmse"] == pytest.approx(np.sqrt((err ** 2).mean()), rel=1e-6)
    assert r["rmse"] >= r["mae"]


def _categorical_design(rows, levels):
    cols = []
    for i, o in enumerate("ABCDEFG"):
        for v in levels[o][:-1]:
            cols.append([1.0 if r[2 + i] == v else 0.0 for r in rows])
    num = np.array([r[9:20] for r in rows], dtype=float)
    return np.hstack([np.array(cols).T, num]) if cols else num


def _levels(rows):
    levels = {}
    for i, o in enumerate("ABCDEFG"):
        counts = {}
        for r in rows:
            counts[r[2 + i]] = counts.get(r[2 + i], 0) + 1
        levels[o] = [v for v, _ in sorted(counts.items(), key=lambda kv: (-kv[1], str(kv[0])))]
    return levels


def test_categorical_holdout_errors_match_lstsq(spark, sf01):
    data = _profiles(sf01)
    tr = [r for r in data if r[21]]
    ho = [r for r in data if not r[21]]
    levels = _levels(tr)
    beta = _lstsq(_categorical_design(tr, levels), np.array([r[20] for r in tr], dtype=float))
    pred = beta[0] + _categorical_design(ho, levels) @ beta[1:]
    err = np.array([r[20] for r in ho], dtype=float) - pred
    r = costing.validate_cost_model_categorical(spark, sf01).first()
    assert r["mae"] == pytest.approx(np.abs(err).mean(), rel=1e-6)
    assert r["rmse"] == pytest.approx(np.sqrt((err ** 2).mean()), rel=1e-6)


def test_categorical_coefficients_and_features(spark, sf01):
    data = _profiles(sf01)
    levels = _levels(data)
    x = _categorical_design(data, levels)
    beta = _lstsq(x, np.array([r[20] for r in data], dtype=float))
    names = ["intercept"] + [f"{o}_{v}" for o in "ABCDEFG" for v in levels[o][:-1]] + NUM[7:]
    got = {r["term"]: r["coefficient"] for r in costing.fit_cost_model_categorical(spark, sf01).collect()}
    assert set(got) == set(names)
    for n, b in zip(names, beta):
        assert got[n] == pytest.approx(b, rel=1e-6, abs=1e-6)
    feats = {r["customer_ID"]: r["features"] for r in costing.cost_formula_features_categorical(spark, sf01).collect()}
    for r, row in zip(data, x):
        assert list(feats[r[0]]) == list(row)


def test_formula_features_match_sql(spark, sf01):
    assert_same(costing.cost_formula_features(spark, sf01), sf01, costing.COST_FORMULA_FEATURES_SQL)


def test_residuals_by_state(spark, sf01):
    data = _profiles(sf01)
    tr = np.array([r[2:21] for r in data if r[21]], dtype=float)
    beta = _lstsq(tr[:, :18], tr[:, 18])
    by_state = {}
    for r in data:
        if not r[21]:
            e = r[20] - (beta[0] + np.array(r[2:20], dtype=float) @ beta[1:])
            by_state.setdefault(r[1], []).append(e)
    got = {r["state"]: r for r in costing.cost_residuals_by_state(spark, sf01).collect()}
    assert set(got) == set(by_state)
    for s, es in by_state.items():
        assert got[s]["n"] == len(es)
        assert got[s]["mean_residual"] == pytest.approx(np.mean(es), rel=1e-6, abs=1e-6)
        assert got[s]["mae"] == pytest.approx(np.mean(np.abs(es)), rel=1e-6)


def test_latest_quote_cost_fit_has_mean_of_cost_on_training_part(spark, sf001):
    df = costing.predict_latest_quote_cost(spark, sf001)
    r = df.where("in_training").agg({"cost": "avg", "predicted": "avg"}).first()
    assert r["avg(predicted)"] == pytest.approx(r["avg(cost)"], rel=1e-9)
    n_customers = duck(sf001).execute("SELECT count(DISTINCT customer_ID) FROM quotes_train").fetchall()[0][0]
    assert df.count() == n_customers


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,statement",
    [
        (costing.fit_cost_model, costing.FIT_COST_MODEL_SQL),
        (costing.validate_cost_model, costing.VALIDATE_COST_MODEL_SQL),
        (costing.cost_residuals_by_state, costing.COST_RESIDUALS_BY_STATE_SQL),
        (costing.predict_latest_quote_cost, costing.PREDICT_LATEST_QUOTE_COST_SQL),
    ],
    ids=["fit", "validate", "residuals", "latest"],
)
def test_least_squares_jobs_match_sql(spark, folder, job, statement):
    from tests.conftest import data_root

    d = f"{data_root()}/{folder}"
    assert_same(job(spark, d), d, statement, rel=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,statement",
    [
        (costing.fit_cost_model_categorical, costing.FIT_COST_MODEL_CATEGORICAL_SQL),
        (costing.validate_cost_model_categorical, costing.VALIDATE_COST_MODEL_CATEGORICAL_SQL),
    ],
    ids=["fit", "validate"],
)
def test_categorical_least_squares_jobs_match_sql(spark, folder, job, statement):
    from tests.conftest import data_root

    d = f"{data_root()}/{folder}"
    assert_same(job(spark, d), d, statement, rel=1e-6)


def test_state_models_match_lstsq(spark, sf01):
    data = _profiles(sf01)
    tr = [r for r in data if r[21]]
    nat = _lstsq(np.array([r[2:20] for r in tr], dtype=float), np.array([r[20] for r in tr], dtype=float))
    by_state = {}
    for r in tr:
        by_state.setdefault(r[1], []).append(r)
    coefs = {}
    for s, rows in by_state.items():
        x = np.hstack([np.ones((len(rows), 1)), np.array([r[2:20] for r in rows], dtype=float)])
        y = np.array([r[20] for r in rows], dtype=float)
        coefs[s] = np.linalg.pinv(x.T @ x) @ (x.T @ y)
    got = {r["state"]: r for r in costing.cost_model_by_state(spark, sf01).collect()}
    hold = [r for r in data if not r[21]]
    assert set(got) == {r[1] for r in hold}
    for s in got:
        rows = [r for r in hold if r[1] == s]
        x = np.hstack([np.ones((len(rows), 1)), np.array([r[2:20] for r in rows], dtype=float)])
        y = np.array([r[20] for r in rows], dtype=float)
        assert got[s]["n_holdout"] == len(rows)
        assert got[s]["n_train"] == len(by_state.get(s, []))
        assert got[s]["mae_national"] == pytest.approx(np.abs(y - x @ nat).mean(), rel=1e-6)
        if s in coefs:
            assert got[s]["mae_state"] == pytest.approx(np.abs(y - x @ coefs[s]).mean(), rel=1e-4)
        else:
            assert got[s]["mae_state"] is None
