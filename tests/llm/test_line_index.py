import random
from collections import Counter

import numpy as np

from quotecraft.llm import line_index
from quotecraft.llm.line_index import CuckooFilter, LineIndex
from tests.llm.conftest import SCHEMA, prose

WHITE = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def cleaned(texts, counted=None, least=10, min_chars=1):
    """Lines, dropped lines and what is left of each text, by counting directly."""
    held = Counter(k for t in (texts if counted is None else counted) for k in {key(x) for x in (t or "").split("\n")} if len(k) >= min_chars)
    out = []
    for t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if held[key(x)] < least]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def found(df):
    return sorted((r.text, r.n_lines, r.n_dropped) for r in df.collect())


def made_up_rows(n=120):
    r = random.Random(1)
    shared = [prose(900 + i, 6).replace("\n", " ") for i in range(40)] + ["", "  ", "é" * 3, "x"]
    dress = [str, str.upper, lambda x: f" \t{x}\r", lambda x: x.title()]
    texts = ["\n".join(r.choice(dress)(x) for x in [*r.sample(shared, r.randrange(1, 20)), prose(i, 5).replace("\n", " ")]) for i in range(n)]
    return [(i, t, None, None, 1, "x", None) for i, t in enumerate(texts)]


def test_common_lines_go_as_by_direct_counts(spark, tmp_path, odd_docs, odd_rows, no_docs):
    rows = made_up_rows() + [r for r in odd_rows if r[0] is not None]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    for min_chars in (1, 4):
        index = LineIndex(spark, str(tmp_path / str(min_chars)), min_documents=10, min_chars=min_chars)
        index.add(docs)
        want = cleaned([r[1] for r in rows], min_chars=min_chars)
        assert any(dropped for _, _, dropped in want)
        assert found(index.clean(docs)) == want
        assert found(index.clean(docs, broadcast_bytes=0)) == want  # looked up by a join
    nothing = LineIndex(spark, str(tmp_path / "none"))
    assert nothing.clean(no_docs).count() == 0
    nothing.add(no_docs)
    assert found(nothing.clean(odd_docs)) == cleaned([r[1] for r in odd_rows if r[0] is not None], counted=[])


def test_removing_documents_undoes_adding_them(spark, tmp_path, monkeypatch):
    rows = made_up_rows()
    first, second = (spark.createDataFrame(part, SCHEMA) for part in (rows[:50], rows[50:]))
    monkeypatch.setattr(line_index, "SHARD_BUCKETS", 4)  # several shards
    index = LineIndex(spark, str(tmp_path / "index"))
    index.add(first)
    counts, texts = sorted(index.counts().collect()), [r[1] for r in rows]
    alone = found(index.clean(first))
    assert alone == cleaned(texts[:50])
    index.add(second)
    assert found(index.clean(first)) == cleaned(texts[:50], counted=texts)
    # A batch that was stopped before its filters were written does not count.
    second.selectExpr("doc_id as key", "doc_id as n").write.parquet(str(tmp_path / "index/changes/2"))
    index.remove(second)
    assert sorted(index.counts().collect()) == counts and found(index.clean(first)) == alone


def test_filter_holds_what_was_added_until_it_is_removed():
    r = np.random.default_rng(2)
    keys = r.integers(-(2**63), 2**63 - 1, 3500)
    few = CuckooFilter(1024)
    assert few.add(keys) and few.holds(keys).all()
    assert few.holds(r.integers(-(2**63), 2**63 - 1, 100_000)).mean() < 1e-4
    few.remove(keys[:2000])
    assert few.holds(keys[2000:]).all() and not few.holds(keys[:2000]).any()
    assert not few.add(r.integers(-(2**63), 2**63 - 1, 4000))


def test_coincidences_in_the_filters_cost_no_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(line_index.CuckooFilter, "holds", lambda self, keys: np.ones(len(keys), bool))
    rows = made_up_rows(40)
    docs = spark.createDataFrame(rows, SCHEMA)
    index = LineIndex(spark, str(tmp_path / "index"))
    index.add(docs)
    held = line_index.Shards(index._filters(1).collect())
    assert held.holds(np.array([1, 2, 3])).all()
    mistaken = line_index.Shards(index._filters(1).collect(), [1, 3])
    assert mistaken.holds(np.array([1, 2, 3])).tolist() == [False, True, False]
    assert found(index.clean(docs)) == cleaned([r[1] for r in rows])
