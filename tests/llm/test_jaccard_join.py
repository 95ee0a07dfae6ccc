import random
from collections import defaultdict

from quotecraft.llm.components import components
from quotecraft.llm.jaccard_join import _alike, _full_sets, keep_one_of_each, near_duplicates
from tests.llm.conftest import prose


def direct(texts):
    """Set sizes and the smallest linked id, by comparing all pairs."""
    sets, root = {}, {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[j : j + 5]) for j in range(len(w) - 4)} or ({tuple(w)} if w else set())
        root[i] = i
    for i, a in sets.items():
        for j, b in sets.items():
            if j < i and a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if r == old else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in texts}


def test_groups_equal_comparison_of_all_pairs(spark, odd_docs, odd_rows, no_docs):
    r = random.Random(3)
    texts = {row[0]: row[1] for row in odd_rows if row[0] is not None}
    for group in range(6):  # copies with more and more words replaced, around the limit
        base = prose(1000 + group, 120).split()
        for n in range(25):
            copy = list(base)
            for at in r.sample(range(120), n % 7):
                copy[at] = f"x{r.randrange(5)}"
            texts[10_000 + r.randrange(10**6)] = " ".join(copy[: 120 - n % 4 * 9])
    got = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {g.doc_id: (g.n_shingles, g.component_id) for g in got} == direct(texts)
    assert near_duplicates(no_docs).count() == 0
    kept = keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns and {3, 30, 31} & {x.doc_id for x in kept.collect()} == {3}


def test_unlike_pairs_leave_before_their_sets_are_compared(spark):
    base = prose(7, 400).split()
    changed = lambda share: " ".join(w if i >= 400 * share else f"y{i}" for i, w in enumerate(base))
    texts = [(0, " ".join(base)), (1, changed(0.05)), (2, changed(0.13)), (3, changed(0.9)), (4, prose(8, 400)), (5, "two words"), (6, "two words more")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("doc_id", "cast(text as binary) text")
    sets = docs.mapInArrow(_full_sets(5), "doc_id long, n long, tokens array<long>, other array<long>")
    pairs = spark.createDataFrame([(0, i) for i in range(1, 7)] + [(5, 6)], "a long, b long")
    assert {tuple(r) for r in _alike(pairs, sets, 75).collect()} == {(0, 1), (0, 2)}


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(500, i) for i in range(100, 140)] + [(7, 7), (900, 800)]
    got = defaultdict(set)
    for node, component in components(spark.createDataFrame(links, "a long, b long")).collect():
        got[component].add(node)
    assert got == {0: set(range(21)), 100: {*range(100, 140), 500}, 800: {800, 900}}
