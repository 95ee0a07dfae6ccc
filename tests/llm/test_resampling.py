import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from quotecraft.llm.resampling import appended, resample, run_buckets
from tests.llm.conftest import SCHEMA, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def buckets(text, size):
    return [zlib.crc32(x.encode()) % size for x in runs(text)[1]]


def drawn(docs, target, percent, least, size):
    """The whole result, stated directly."""
    s = Counter(b for _, t in docs for b in buckets(t, size))
    t = Counter(b for x in target for b in buckets(x, size))
    all_s, all_t = sum(s.values()), sum(t.values())
    rows = []
    for i, text in docs:
        found = buckets(text, size)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + size) / ((s[b] + 1) * (all_t + size)))) for b in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((i, runs(text)[0], len(found), weight, score))
    best = sorted((-r[4], r[0], k) for k, r in enumerate(rows) if r[1] >= least)
    rank = {k: n for n, (_, _, k) in enumerate(best[: percent * len(best) // 100], 1)}
    return sorted((*r, rank.get(k)) for k, r in enumerate(rows))


def test_draw_equals_the_direct_definition(spark, odd_docs, odd_rows, no_docs):
    rows = [r for r in odd_rows if r[0] is not None] + [(500 + i, prose(i % 40, 30), None, None, 1, "x", None) for i in range(90)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    texts = [prose(5, 200), None, "", "Ünïcode wörds! Here", prose(7, 50)]
    target = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "item_id long, text string")
    for size in (10_000, 97):
        got = sorted(map(tuple, resample(docs, target, percent=30, buckets=size).collect()), key=str)
        want = sorted(drawn([r[:2] for r in rows], texts, 30, 20, size), key=str)
        assert [g[:5] for g in got] == [w[:5] for w in want]
        # The row that occurs twice ties with itself.
        assert sorted(g[0] for g in got if g[5]) == sorted(w[0] for w in want if w[5])
        assert {(g[0], g[5]) for g in got if g[5]} == {(w[0], w[5]) for w in want if w[5]}
    assert resample(no_docs, target).count() == 0
    assert resample(odd_docs, target.limit(0)).count() == len(odd_rows) - 1


def test_codes_of_runs_follow_from_their_words():
    words = [b"a", b"bc", "é".encode() * 40, b"0" * 1000]
    for x in words:
        for y in words:
            one, two = (np.array([zlib.crc32(w)], np.uint32) for w in (x, y))
            assert appended(one, two, np.array([len(y)])) == zlib.crc32(x + y)
    found, text, counts = run_buckets([b"One two,THREE", b"", b"--", b"x"], 1 << 31)
    assert counts.tolist() == [3, 0, 0, 1] and np.bincount(text).tolist() == [6, 0, 0, 1]
    assert sorted(found[text == 0]) == sorted(zlib.crc32(r.encode()) % (1 << 31) for r in runs("one two three")[1])
