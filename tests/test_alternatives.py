"""Priced alternatives and combination accuracy against listing everything."""

from __future__ import annotations

import itertools
import math
import random

from pyspark.sql import functions as F

from quotecraft.operators.alternatives import most_probable_combinations
from quotecraft.plans import modelling
from quotecraft.plans.common import distinct_profiles
from quotecraft.spec import OPTION_LEVELS, OPTIONS


def _choices(r: random.Random, kind: int) -> list[list[tuple[int, float]]]:
    """Level probabilities of the seven options: arbitrary, full of ties, or with impossible levels."""
    out = []
    for levels in OPTION_LEVELS.values():
        if kind == 0:
            p = [r.random() for _ in levels]
        elif kind == 1:
            p = [r.choice([1, 1, 2]) for _ in levels]
        else:
            p = [1.0 * (i == r.randrange(len(levels))) for i in range(len(levels))]
            p = p if sum(p) else [1.0] + [0.0] * (len(p) - 1)
        out.append([(v, x / sum(p)) for v, x in zip(levels, p)])
    return out


def test_best_combinations_equal_listing_all(spark):
    r = random.Random(5)
    rows = [(i, *_choices(r, i % 3)) for i in range(60)]
    schema = "id int, " + ", ".join(f"{o} array<struct<level:int,p:double>>" for o in OPTIONS)
    df = spark.createDataFrame(rows, schema)
    got = df.select("id", most_probable_combinations([F.col(o) for o in OPTIONS], 3).alias("best"))
    for row in got.collect():
        every = []
        for combo in itertools.product(*rows[row.id][1:]):
            p = 1.0
            for _, x in combo:
                p *= x
            every.append((-p, [v for v, _ in combo]))
        want = sorted(every)[:3]
        assert [c.levels for c in row.best] == [v for _, v in want], row.id
        assert all(math.isclose(c.p, -p, rel_tol=1e-12, abs_tol=0) for c, (p, _) in zip(row.best, want))


def test_fewer_combinations_than_asked_for(spark):
    one = F.array(F.struct(F.lit(4).alias("level"), F.lit(1.0).alias("p")))
    two = F.array(*[F.struct(F.lit(v).alias("level"), F.lit(0.5).alias("p")) for v in (1, 2)])
    best = spark.range(1).select(most_probable_combinations([one, two], 3).alias("b")).first().b
    assert [(c.p, c.levels) for c in best] == [(0.5, [4, 1]), (0.5, [4, 2])]


def test_priced_alternatives_follow_the_models(spark, sf001):
    train = distinct_profiles(spark, sf001, "train")
    test = distinct_profiles(spark, sf001, "test").drop(*OPTIONS, "cost")
    rows = modelling.priced_alternatives(train, test, k=3, num_trees=10).collect()
    by_customer: dict[int, list] = {}
    for row in sorted(rows, key=lambda x: (x.customer_ID, x.rank)):
        by_customer.setdefault(row.customer_ID, []).append(row)
    assert len(by_customer) == test.count()
    for alternatives in by_customer.values():
        assert [a.rank for a in alternatives] == [1, 2, 3]
        ps = [a.probability for a in alternatives]
        assert ps == sorted(ps, reverse=True) and 0 <= sum(ps) <= 1 + 1e-9
        assert len({tuple(a[o] for o in OPTIONS) for a in alternatives}) == 3
    # Cost differences depend on the changed options alone.
    steps: dict[tuple, float] = {}
    for first, second, _ in by_customer.values():
        change = tuple((first[o], second[o]) for o in OPTIONS if first[o] != second[o])
        key = (tuple(o for o in OPTIONS if first[o] != second[o]), change)
        assert math.isclose(steps.setdefault(key, second.cost - first.cost), second.cost - first.cost, abs_tol=1e-6)
