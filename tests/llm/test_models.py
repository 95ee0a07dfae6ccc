"""Held-out accuracy of the fitted models, and laws of the language model."""

import math

import numpy as np

from quotecraft.llm.class_model import exchange_classes, fit_class_model, score_texts
from quotecraft.llm.language import identify_languages
from quotecraft.llm.quality_classifier import score_quality
from tests.llm.conftest import prose


def test_exchange_separates_elements_that_follow_each_other():
    r = np.random.default_rng(0)
    pairs = np.zeros((41, 41), np.int64)
    for _ in range(20_000):  # odd elements follow even ones, and the other way round
        a = r.integers(1, 41)
        pairs[a, r.choice(np.arange(1, 41)[(np.arange(1, 41) + a) % 2 == 1])] += 1
    cls = exchange_classes(pairs, n_classes=3)
    assert cls[0] == 0 and len(set(cls[1::2])) == len(set(cls[2::2])) == 1 and cls[1] != cls[2]


def test_language_model(odd_docs, odd_rows, no_docs):
    model, rare = fit_class_model(odd_docs.where("doc_id < 25"))
    assert np.allclose((10**model.move).sum(1), 1)
    words = [(n, c) for n, c in zip(model.frequent_n, model.cls)] + [(r.times, r.cls) for r in rare.collect()]
    for c in {c for _, c in words}:
        own = np.array([n for n, k in words if k == c])
        assert c > 0 and math.isclose((10 ** model.emit(own, c)).sum() + 10 ** model.unseen()[c], 1)
    got = {r.doc_id: r for r in score_texts(odd_docs.dropDuplicates(["doc_id"]), model, rare).collect()}
    seen = [w for r in odd_rows if r[0] is not None and r[0] < 25 for w in [*r[1].encode().lower().split(), b"\n"]]
    for doc_id, text, *_ in odd_rows:
        if doc_id is not None and doc_id < 36:
            words = [*(text or "").encode().lower().split(), b"\n"]
            base = sum(math.log10((seen.count(w) + 1) / (len(seen) + len(set(seen)) + 1)) for w in words)
            assert got[doc_id].n_tokens == len(words) and math.isclose(got[doc_id].base_score, base, rel_tol=1e-9)
    model, rare = fit_class_model(no_docs)
    assert score_texts(no_docs, model, rare).count() == 0
    assert all(r.base_score == 0 for r in score_texts(odd_docs, model, rare).collect())


def test_scores_equal_the_model_applied_token_by_token(spark, odd_docs, odd_rows, monkeypatch):
    from quotecraft.llm import class_model
    from quotecraft.llm.text import Words

    monkeypatch.setattr(class_model, "FREQUENT", 900)  # the others are joined
    model, rare = fit_class_model(odd_docs.where("doc_id < 25"))
    known = {h: (n, c, x) for h, n, c, x in zip(model.frequent.sorted.tolist(), *(v[model.frequent.order] for v in (model.frequent_n, model.cls, model.context)))}
    known |= {r.word: (r.times, r.cls, None) for r in rare.collect()}
    assert len(known) > 900
    want = []
    for doc_id, text, *_ in odd_rows:
        if doc_id is not None:
            words = Words([(text or "").encode().lower().split()])
            score, previous = 0.0, 0
            for h, g in zip(class_model._word_hashes(words).tolist(), class_model._groups(words)):
                n, c, context = known.get(h, (0, model.group_cls[g], None))
                score += model.move[previous, c] + (model.emit(n, c) if n else model.unseen()[c])
                previous = model.group_cls[g] if context is None else context
            want.append((doc_id, score + model.move[previous, 0]))
    got = sorted((r.doc_id, r.score) for r in score_texts(odd_docs, model, rare).collect())
    assert [g[0] for g in got] == [w[0] for w in sorted(want)]  # the repeated row is scored twice
    assert np.allclose([g[1] for g in got], [w[1] for w in sorted(want)], rtol=1e-9)


def test_classes_predict_held_out_text_better_than_single_words(spark):
    # Two made-up languages: each text keeps to one of them.
    texts = [prose(i, 150, 600).replace("w", "ab"[i % 2]) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model, rare = fit_class_model(docs.where("doc_id >= 50"))
    held = score_texts(docs.where("doc_id < 50"), model, rare).collect()
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_quality_scores_on_held_out_documents(spark, odd_docs):
    # Made-up junk: shouting and decorated words.
    rows = [(i, prose(i, 80) if i % 3 else " ".join(w.upper() + "!!" for w in prose(i, 80).split())) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 3 > 0 as int) quality")
    scores = {r.doc_id: r.score for r in score_quality(docs, labels, learn="doc_id % 4 != 2").collect()}
    held = [i for i in scores if i % 4 == 2]
    assert len(scores) == 400 and np.mean([(scores[i] >= 0.7) == (i % 3 > 0) for i in held]) > 0.97
    assert {r.score for r in score_quality(odd_docs, labels.limit(0)).collect()} == {0.5}


def test_page_languages(spark, no_docs):
    words = {"en": "the quick fox and that other thing with", "de": "der schnelle und nicht das andere ding mit"}
    docs = spark.createDataFrame([(f"{t} {i}", lang) for lang, t in words.items() for i in range(30)], "text string, lang string")
    pages = [(i, f"http://{lang}{i % 2}.example.org/{i}", f"<html lang='{lang}'><p>{words[lang]}</p></html>") for i in range(40) for lang in ["de" if i % 2 else "en"]]
    pages += [(100, "http://de1.example.org/x", None), (101, None, "<p>der schnelle"), (102, None, None), (0, pages[0][1], pages[0][2])]
    got = {r.page_id: r.language for r in identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), docs).collect()}
    assert all(got[i] == ("de" if i % 2 else "en") for i in range(40)) and got[100] == got[101] == "de" and got[102]
    assert identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), no_docs).where("language is not null").count() == 0


def test_declared_language_is_read_after_a_long_comment(spark):
    docs = spark.createDataFrame([("the quick fox", "en"), ("der schnelle fuchs", "de")], "text string, lang string")
    page = f"<!-- {'x' * 30_000} -->\n<html lang='de'><p>der schnelle</p></html>"
    pages = spark.createDataFrame([(1, "http://example.org/", page)], "page_id long, url string, html string")
    assert [r.declared for r in identify_languages(pages, docs).collect()] == ["de"]
