"""Forests: splits against a count by hand, and trees against the rows they were grown on."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from quotecraft.operators import forests
from quotecraft.operators.forests import best_split, fit_forest, fit_forests, forest_rows, forest_votes


def _rows(spark, n=600):
    rng = random.Random(3)
    rows = [(float(rng.randint(0, 5)), rng.random() * 100, rng.randint(0, 3)) for _ in range(n)]
    rows = [(a, b, k, *[float(k == s) for s in range(3)], float(b > 60) + float(k == 1)) for a, b, k in rows]
    return spark.createDataFrame(rows, "a double, b double, k int, k0 double, k1 double, k2 double, label double")


def test_best_split_has_the_highest_gain():
    number = np.array([[5, 0], [4, 1], [0, 6]])
    category = np.array([[6, 2], [2, 5], [1, 0]])
    feature, cut, gain, left = best_split([number, category], [0, 1], np.array([0, 1, 2]), 1)
    assert (feature, cut, left.tolist()) == (0, 1, [9, 1])
    assert gain == pytest.approx((1 - (81 + 49) / 256) - 10 / 16 * (1 - 82 / 100))


def test_forest_learns_numbers_and_categories_from_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(forests, "BLOCK_ROWS", 50)
    df = _rows(spark).coalesce(1)
    rows = forest_rows(df, ["a", "b"], "k", 3, ["label"])
    assert rows.n_blocks == 12 and rows.n_features == 5
    assert rows.cuts[0].tolist() == [0.5, 1.5, 2.5, 3.5, 4.5] and len(rows.cuts[1]) == 31
    model = fit_forest(rows, "label", 3, num_trees=30)
    assert model.getNumTrees == 30 and max(t.depth for t in model.trees) <= 5
    scored = model.transform(VectorAssembler(inputCols=["a", "b", "k0", "k1", "k2"], outputCol="features").transform(df))
    assert scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0] > 0.95
    importance = model.featureImportances.toArray()
    assert importance.sum() == pytest.approx(1) and importance[1] + importance[3] > 0.8


def test_forests_grown_together_equal_those_grown_alone_and_vote_like_spark(spark):
    df = _rows(spark).withColumn("other", F.when(F.col("a") > 0, (F.col("b") > 30).cast("double")))
    rows = forest_rows(df, ["a", "b"], "k", 3, ["label", "other"])
    together = fit_forests(rows, {"label": 3, "other": 2}, num_trees=20)
    alone = fit_forest(rows, "other", 2, num_trees=20)
    assert [t.toDebugString.split("\n", 1)[1] for t in alone.trees] == [t.toDebugString.split("\n", 1)[1] for t in together["other"].trees]
    scored = VectorAssembler(inputCols=["a", "b", "k0", "k1", "k2"], outputCol="features").transform(df)
    votes = forest_votes(together)
    for label, model in together.items():
        both = model.transform(scored.withColumn("votes", F.array(*votes[label])))
        assert all(r["votes"] == r["rawPrediction"].toArray().tolist() for r in both.collect())


def test_rows_drawn_several_times_count_as_often():
    codes, times = np.array([[0, 1, 2, 3, 4, 5], [0, 1, 0, 1, 0, 1]], np.uint8), np.array([0, 3, 1, 0, 2, 1], np.uint8)
    tests = np.full((63, 2), -1)
    tests[0] = 0, 0
    # Two classes: the first column has three codes, the category one. Codes above 0 go right.
    counts = forests._tree_counts(codes, np.flatnonzero(times), times, [3, 1], 2, tests, {1: np.array([0]), 2: np.array([0, 1])}, 1)
    assert counts.tolist() == [0, 3, 0, 0, 0, 0, 0, 0, 1, 0, 2, 1, 3, 1]


def test_small_blocks_are_counted_together_and_draw_their_own_rows(monkeypatch):
    rng, calls, counted = np.random.default_rng(5), [], forests._tree_counts
    monkeypatch.setattr(forests, "_tree_counts", lambda *a: calls.append(1) or counted(*a))
    codes = [np.stack([rng.integers(0, 4, n), rng.integers(0, 2, n)]).astype(np.uint16) for n in (30, 50)]
    labels = [np.where(rng.random(c.shape[1]) < 0.2, forests.NO_CLASS, c[0] // 2).astype(np.uint8) for c in codes]

    def counts(*blocks: int) -> np.ndarray:
        columns = [[c[i].tobytes() for i in blocks] for c in (codes, labels)]
        batch = pa.record_batch({"block": list(blocks), "codes": columns[0], "labels": columns[1], "part": [0] * len(blocks), "parts": [1] * len(blocks)})
        read = forests._counted([4, 3], [(0, 2)], 1, 7, np.full((1, 63, 2), -1), {0: {0: np.array([0, 1])}}, 0)
        return np.frombuffer(next(read(iter([batch]))).column(1)[0].as_py(), np.int64)

    together = counts(0, 1)
    assert len(calls) == 1
    assert together.tolist() == (counts(0) + counts(1)).tolist()


def test_growing_and_scoring_build_no_spark_model(spark):
    forest = fit_forest(forest_rows(_rows(spark), ["a", "b"], "k", 3, ["label"]), "label", 3, num_trees=5)
    forest_votes({"label": forest})
    assert "model" not in vars(forest)
    assert forest.getNumTrees == 5 and "model" in vars(forest)
