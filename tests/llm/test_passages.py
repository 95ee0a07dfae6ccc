import random

import numpy as np

from quotecraft.llm.passages import chain_matches, remove_repeated_passages, repeated_passages
from tests.llm.conftest import SCHEMA, prose


def test_chains_score_as_well_as_comparing_all_predecessors():
    r = random.Random(1)
    for _ in range(200):
        matches = sorted({(r.randrange(60), r.randrange(60)) for _ in range(r.randrange(1, 14))})
        score = []
        for i, (a, b) in enumerate(matches):
            before = [score[j] - 0.1 * (a - c + b - d) for j, (c, d) in enumerate(matches[:i]) if c < a and d < b]
            score.append(8 + max([0, *before]))
        at, source_at = np.array(matches).T
        chains = chain_matches(at, source_at, length=8)
        assert np.isclose(max(score), max(score[c[-1]] for c in chains))
        assert sorted(i for c in chains for i in c) == list(range(len(matches)))
        assert all(matches[i][0] < matches[j][0] and matches[i][1] < matches[j][1] for c in chains for i, j in zip(c, c[1:]))


def test_planted_passages_are_found_and_cut(spark, odd_docs, no_docs):
    shared = prose(1, 70).split()
    fuzzy = [w if i != 35 else "changed" for i, w in enumerate(shared)]
    rows = [(i, f"{prose(100 + i, 60)} {' '.join(shared if i % 2 else fuzzy)} {prose(200 + i, 60)}", "", "", 0, "", 0) for i in range(8)]
    rows += [(50, prose(50, 90), "", "", 0, "", 0), (51, " ".join(shared[:20]) + " " + prose(51, 90), "", "", 0, "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert set(found) == set(range(1, 8))
    assert all(abs(r.first_word - 60) <= 2 and abs(r.n_words - 70) <= 4 for r in found.values())
    left = {r.doc_id: r.text.split() for r in remove_repeated_passages(docs).collect()}
    assert {i: len(t) for i, t in left.items() if i > 7} == {50: 90, 51: 110} and len(left[0]) == 190
    assert all(116 <= len(left[i]) <= 124 for i in range(1, 8))
    assert repeated_passages(no_docs).count() == 0 and remove_repeated_passages(odd_docs).columns == odd_docs.columns


def covered(found, doc_id: int, first: int, n: int) -> float:
    """The share of words from ``first`` on that lie in passages found in a document."""
    words = {w for r in found if r.doc_id == doc_id for w in range(r.first_word, r.first_word + r.n_words)}
    return len(words & set(range(first, first + n))) / n


def test_each_of_several_passages_shared_with_one_document_is_found(spark):
    rows, want = [], []
    for i, (one, gap, two) in enumerate([(60, 100, 60), (300, 400, 300), (300, 400, 60), (60, 40, 60), (60, 45, 300)] * 4):
        a, b = prose(1000 + i, one, 10**6), prose(2000 + i, two, 10**6)
        for side in (0, 1):
            rows.append((2 * i + side, " ".join([prose(3000 + 2 * i + side, 50, 10**6), a, prose(4000 + 2 * i + side, gap, 10**6), b])))
        want += [(2 * i + 1, 50, one), (2 * i + 1, 50 + one + gap, two)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(covered(found, *w) > 0.95 for w in want)
    assert all(r.identity > 0.95 for r in found) and len(found) == len(want)


def test_every_place_of_a_passage_in_a_document_is_found(spark):
    shared = prose(1, 70, 10**6)
    again = " ".join(f"{prose(10 + i, 100, 10**6)} {shared}" for i in range(5)) + f" {shared}"
    docs = spark.createDataFrame([(1, f"{prose(2, 80, 10**6)} {shared}"), (2, again)], "doc_id long, text string")
    found = repeated_passages(docs).collect()
    assert all(covered(found, 2, first, 70) > 0.95 for first in [*range(100, 850, 170), 850])
    (left,) = [r.text.split() for r in remove_repeated_passages(docs).collect() if r.doc_id == 2]
    assert 490 <= len(left) <= 510


def test_a_passage_is_found_though_earlier_documents_hold_parts_of_it(spark):
    rows = []
    for i in range(12):
        shared = prose(100 + i, 60, 10**6).split()
        for j, part in enumerate([shared[:40], shared[20:], shared, shared]):
            rows.append((4 * i + j, f"{prose(1000 + 8 * i + j, 70, 10**6)} {' '.join(part)} {prose(2000 + 8 * i + j, 70, 10**6)}"))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(covered(found, 4 * i + 3, 70, 60) == 1 for i in range(12))
    assert {(r.doc_id, r.source_id) for r in found} == {(4 * i + 3, 4 * i + 2) for i in range(12)}


def changed(words: list[str], every: int, how: str) -> list[str]:
    """The words with one in so many replaced, left out or preceded by another."""
    new = {"replaced": lambda i, w: [f"new{i}"], "left out": lambda i, w: [], "added": lambda i, w: [f"new{i}", w]}[how]
    return [x for i, w in enumerate(words) for x in (new(i, w) if i % every == every - 1 else [w])]


def test_changed_passages_are_found_down_to_the_least_identity(spark):
    rows, want = [], []
    for every, how in [*((n, "replaced") for n in (4, 5, 6, 8, 9, 12, 16)), *((n, h) for n in (12, 16) for h in ("left out", "added"))]:
        for _ in range(20):
            i = len(rows)
            shared = prose(i, 120, 10**5).split()
            own = changed(shared, every, how)
            rows.append((i, f"{prose(5000 + i, 70, 10**5)} {' '.join(shared)} {prose(6000 + i, 70, 10**5)}"))
            rows.append((i + 1, f"{prose(7000 + i, 90, 10**5)} {' '.join(own)} {prose(8000 + i, 70, 10**5)}"))
            want.append((every, how, i + 1, 90, len(own)))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} <= {w[2] for w in want} and all(r.identity >= 0.75 for r in found)
    for kind in {w[:2] for w in want}:
        shares = [covered(found, *w[2:]) for w in want if w[:2] == kind]
        assert sum(s > 0.8 for s in shares) >= 18, (kind, shares)


def test_result_equals_comparing_all_pairs(spark):
    """Exact passages of all lengths, against the longest common runs of every pair."""
    r, pool = random.Random(4), [prose(100 + i, 90, 10**6).split() for i in range(6)]
    docs = []
    for i in range(40):
        words = prose(1000 + i, r.randrange(5, 60), 10**6).split()
        for p in r.sample(pool, 2):
            a = r.randrange(60)
            words += p[a : a + r.randrange(20, 90)] + prose(2000 + 10 * i + a, 20, 10**6).split()
        docs.append(words)
    runs = [{tuple(d[k : k + 50]) for k in range(len(d) - 49)} for d in docs]
    found = repeated_passages(spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")).collect()
    for i, d in enumerate(docs):
        earlier = set().union(*runs[:i]) if i else set()
        want = {w for k in range(len(d) - 49) if tuple(d[k : k + 50]) in earlier for w in range(k, k + 50)}
        got = {w for x in found if x.doc_id == i for w in range(x.first_word, x.first_word + x.n_words)}
        assert len(want - got) <= 16 and len(got - want) <= 2 * 5 * 2, i


def test_repeated_ids_and_clashing_columns(spark):
    shared, other = prose(1, 80, 10**6), prose(2, 80, 10**6)
    rows = [(1, shared), (2, f"{other} {shared}"), (2, None), (2, "short"), (3, shared), (3, shared), (None, shared), (4, None)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, span_id int, spans string")
    found = repeated_passages(docs).collect()
    assert {(r.doc_id, r.source_id) for r in found} == {(2, 1), (3, 1)}
    left = remove_repeated_passages(docs)
    assert left.columns == docs.columns
    texts = sorted(((r.doc_id, r.text) for r in left.collect()), key=str)
    assert (2, None) in texts and (2, "short") in texts and (4, None) in texts and not any(i == 3 for i, _ in texts)
    (cut,) = [t for i, t in texts if i == 2 and t not in (None, "short")]
    assert abs(len(cut.split()) - 80) <= 2


def test_every_place_of_a_text_begins_a_seed():
    from quotecraft.llm.passages import SEED_WORDS, seeds_of
    from quotecraft.llm.text import Words

    words = Words([[b"%d" % i for i in range(40)], [b"few", b"words"], [b"%d" % i for i in range(100, 110)]])
    hashes, at = seeds_of(words)
    assert at.tolist() == [*range(40 - SEED_WORDS + 1), *range(42, 52 - SEED_WORDS + 1)]
    assert len(set(hashes.tolist())) == len(at)


def test_only_places_of_seeds_in_several_documents_are_kept(spark):
    from quotecraft.llm import passages

    texts = ["a b c d e f g", "x a b c d e f g a b c d e f g", "q r s t u v w q r s t u v w", "a b c z e f g"]
    rows = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "doc_id long, text binary")
    for parts in (1, 5):
        held = passages._held(rows, passages._seeds, parts).drop("seed").collect()
        assert sorted(map(tuple, held)) == [(0, 0, 0, 0), (1, 1, 0, 0), (1, 8, 0, 0), (3, 0, 0, 0)]
