"""The jobs on the stored tables, against direct definitions over all of their rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer
from quotecraft.llm import queries
from quotecraft.sources.tables import read_table
from tests.llm.test_line_index import cleaned
from tests.llm.test_quality_rules import WORD, facts
from tests.llm.test_resampling import WORD as PLAIN_WORD
from tests.llm.test_resampling import drawn


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, sf001):
    return {r.doc_id: r.text for r in read_table(spark, sf001, "documents").collect()}


@pytest.fixture(scope="module")
def items(spark, sf001):
    return {r.item_id: r.text for r in read_table(spark, sf001, "benchmark").collect()}


def by_id(df):
    rows = df.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in rows}


def test_benchmark_overlap(spark, sf001, texts, items):
    windows = {}
    for item, text in items.items():
        words = PLAIN_WORD.findall(lower(text))
        for i in range(max(len(words) - 9, 1) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    got = by_id(queries.benchmark_overlap(spark, sf001))
    assert set(got) == set(texts)
    for doc_id, text in texts.items():
        words, hit, found = PLAIN_WORD.findall(lower(text)), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if held := windows.get(tuple(words[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= held
        r = got[doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(words), len(hit), len(found), bool(hit))
        assert r.items_sha256 == sha(",".join(sorted(found)))


def test_near_duplicate_groups(spark, sf001, texts):
    sets = {}
    for doc_id, text in texts.items():
        words = WORD.findall(lower(text))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    got = by_id(queries.near_duplicate_groups(spark, sf001))
    assert {d: (r.n_shingles, r.component_id) for d, r in got.items()} == {d: (len(s), root(d)) for d, s in sets.items()}


def test_document_statistics(spark, sf001, texts):
    verdicts = by_id(queries.document_quality_verdicts(spark, sf001))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = Tokenizer.from_str(f.read())
    tokens = by_id(queries.token_count_report(spark, sf001))
    assert set(verdicts) == set(tokens) == set(texts)
    for doc_id, text in texts.items():
        r, n = verdicts[doc_id], len(tokenizer.encode(text or "", add_special_tokens=False))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == facts(text)
        assert tuple(tokens[doc_id]) == (doc_id, len((text or "").encode()), n, n > 1024)


def test_language_model_scores(spark, sf001, texts):
    held = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d in texts}
    words = {d: [*WORD.findall(lower(t)), "\n"] for d, t in texts.items()}
    seen = Counter(w for d in texts if not held[d] for w in words[d])
    got = by_id(queries.document_language_model_scores(spark, sf001))
    assert {d: (r.held_out, r.n_tokens, r.n_known, r.train_tokens) for d, r in got.items()} == {
        d: (held[d], len(w), sum(x in seen for x in w), seen.total()) for d, w in words.items()
    }
    assert sum(r.score for r in got.values() if r.held_out) > sum(r.base_score for r in got.values() if r.held_out)


def test_source_mix(spark, sf001, texts):
    rows = by_id(queries.source_mix(spark, sf001))
    assert {d: r.size for d, r in rows.items()} == {d: len(WORD.findall(t or "")) for d, t in texts.items()}
    source = {r.doc_id: r.source for r in read_table(spark, sf001, "documents").select("doc_id", "source").collect()}
    taken = Counter()
    for d, r in rows.items():
        taken[source[d]] += r.taken
        assert r.taken <= 2 * r.size
    assert all(abs(taken[source[d]] - r.target) <= 1 for d, r in rows.items())


def test_common_lines_and_draw(spark, sf001, texts, items):
    lines = by_id(queries.documents_without_common_lines(spark, sf001))
    want = cleaned(list(texts.values()))
    assert sorted((r.kept_sha256, r.n_lines, r.n_dropped) for r in lines.values()) == sorted((sha(t), *n) for t, *n in want)
    got = by_id(queries.documents_like_benchmark(spark, sf001))
    expected = drawn(list(texts.items()), list(items.values()), 5, 20, 10_000)
    assert sorted(map(tuple, got.values()), key=str) == sorted(expected, key=str)
