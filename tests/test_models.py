"""Laws of the option models on the sample tables and on rows built here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from quotecraft.operators.options import fit_option_models
from quotecraft.plans import modelling
from quotecraft.plans.common import distinct_profiles
from quotecraft.sources.tables import PROFILE_SCHEMA
from quotecraft.spec import OPTIONS, count_columns


def _profile_rows(n: int, seed: int = 7):
    """Customer rows whose bought options follow their most quoted levels exactly."""
    rng = random.Random(seed)
    levels = {"A": (0, 1, 2), "B": (0, 1), "C": (1, 2, 3, 4), "D": (1, 2, 3), "E": (0, 1), "F": (0, 1, 2, 3), "G": (1, 2, 3, 4)}
    rows = []
    for i in range(n):
        pt = rng.randint(2, 8)
        counts, bought = {}, {}
        for o, ls in levels.items():
            top = rng.choice(ls)
            bought[o] = top
            for v in ls:
                counts[f"{o}_{v}"] = pt if v == top else 0
        state = rng.choice(["FL", "NY", "OH", " oh", "PA"])
        row = {
            "customer_ID": 10_000 + i, "state": state, "shopping_pt": pt, "group_size": rng.randint(1, 4),
            "homeowner": rng.randint(0, 1), "car_age": rng.randint(0, 20), "car_value": rng.randint(1, 9),
            "risk_factor": rng.randint(1, 4), "age_oldest": rng.randint(20, 75), "age_youngest": rng.randint(18, 40),
            "married_couple": rng.randint(0, 1), "C_previous": rng.randint(0, 4), "duration_previous": rng.randint(0, 15),
            **counts, **bought, "cost": 600 + rng.randint(0, 100),
        }
        rows.append(tuple(row[f.name] for f in PROFILE_SCHEMA.fields))
    return rows


def test_forest_keeps_every_row_and_predicts_seen_levels(spark):
    rows = _profile_rows(120)
    # the same key twice, and a state never seen in fitting
    rows.append(rows[0])
    odd = list(rows[1])
    odd[1] = "ZZ"
    rows.append(tuple(odd))
    df = spark.createDataFrame(rows, PROFILE_SCHEMA)
    models = fit_option_models(df.limit(100), "forest", num_trees=20)
    scored = models.predict(df)
    assert scored.count() == len(rows)
    for o in OPTIONS:
        seen = {r[0] for r in df.limit(100).select(o).distinct().collect()}
        got = {r[0] for r in scored.select(f"pred_{o}").distinct().collect()}
        assert got <= seen


def test_saved_forest_predicts_the_same(spark, tmp_path):
    from pyspark.ml.classification import RandomForestClassificationModel

    df = spark.createDataFrame(_profile_rows(150), PROFILE_SCHEMA)
    models = fit_option_models(df, "forest", num_trees=10, options=["A"])
    path = str(tmp_path / "forest_A")
    models.classifiers["A"].write().overwrite().save(path)
    models.classifiers["A"] = RandomForestClassificationModel.load(path).setPredictionCol("_cls").setRawPredictionCol("").setProbabilityCol("")
    again = models.predict(df).select("customer_ID", F.col("pred_A").alias("again"))
    first = fit_option_models(df, "forest", num_trees=10, options=["A"]).predict(df).select("customer_ID", "pred_A")
    assert first.join(again, "customer_ID").where("pred_A <> again").count() == 0


def test_quotes_keep_every_customer(spark, sf001):
    test = distinct_profiles(spark, sf001, "test")
    quoted = modelling.quote_options_trees(spark, sf001)
    assert quoted.count() == test.count()
    assert quoted.select("customer_ID").distinct().count() == test.count()
    for o in OPTIONS:
        seen = {r[0] for r in test.select(o).distinct().collect()}
        assert {r[0] for r in quoted.select(o).distinct().collect()} <= seen


def test_quote_cost_mean_matches_input_mean(spark, sf001):
    from quotecraft.operators.cost import fit_cost_model, predict_cost

    test = distinct_profiles(spark, sf001, "test")
    model = fit_cost_model(test, categorical=OPTIONS)
    r = predict_cost(test, model).agg(F.avg("cost").alias("c"), F.avg("predicted").alias("p")).first()
    assert r["p"] == pytest.approx(r["c"], rel=1e-6)


def test_cost_model_with_single_level_option_still_fits(spark):
    rows = [list(r) for r in _profile_rows(80)]
    idx = [f.name for f in PROFILE_SCHEMA.fields].index("B")
    for r in rows:
        r[idx] = 1
    df = spark.createDataFrame([tuple(r) for r in rows], PROFILE_SCHEMA)
    from quotecraft.operators.cost import fit_cost_model

    model = fit_cost_model(df, categorical=OPTIONS)
    assert not any(t.startswith("B_") for t in model.terms)
    assert len(count_columns()) == 22


def test_feature_importances_add_up_per_option(spark, sf001):
    rows = modelling.option_forest_feature_importance(spark, sf001).collect()
    states = distinct_profiles(spark, sf001, "train").select("state").distinct().count()
    by_option = {}
    for r in rows:
        assert r["importance"] >= 0
        by_option.setdefault(r["option"], []).append(r)
    assert set(by_option) == set(OPTIONS)
    for o, rs in by_option.items():
        assert len(rs) == 33 + states
        assert sum(r["importance"] for r in rs) == pytest.approx(1.0, abs=1e-9)
        assert [r["position"] for r in sorted(rs, key=lambda r: r["position"])] == list(range(33 + states))


def test_quotation_keeps_customers_and_mean_cost(spark, sf001, monkeypatch):
    monkeypatch.setattr(modelling, "NUM_TREES", 5)
    test = distinct_profiles(spark, sf001, "test")
    quoted = modelling.quote_options_and_cost(spark, sf001).agg(F.count("*").alias("n"), F.avg("cost").alias("c")).first()
    assert quoted["n"] == test.count()
    assert quoted["c"] == pytest.approx(test.agg(F.avg("cost")).first()[0], rel=1e-6)
