import random
import re

import pytest

from quotecraft.llm import decontamination
from quotecraft.llm.decontamination import SuffixAutomaton, find_benchmark_text, remove_benchmark_text
from tests.llm.conftest import SCHEMA, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def direct(words, items, window):
    """Hit words and items found, by comparing every window at every place."""
    hit, found = set(), set()
    for item, own in items:
        k = min(window, len(own))
        windows = {tuple(own[i : i + k]) for i in range(len(own) - k + 1)} if own else set()
        for i in range(len(words) - k + 1):
            if k and tuple(words[i : i + k]) in windows:
                hit |= set(range(i, i + k))
                found.add(item)
    return hit, found


def test_automaton_equals_direct_comparison():
    r = random.Random(5)
    for _ in range(400):
        some = lambda n: r.choices([b"a", b"b", b"c"], k=r.randrange(n))
        items = [(i, some(9)) for i in range(4)]
        words = some(25)
        hit, found = SuffixAutomaton(items, 4).matches(words)
        want = direct(words, items, 4)
        assert (set(hit.nonzero()[0]), found) == want


def test_documents_against_items(spark, odd_docs, odd_rows, no_docs):
    items = [(1, odd_rows[8][1][20:160]), (2, "one"), (2, "one"), (3, None), (None, prose(2, 12)), (4, ""), (5, prose(3, 61).upper())]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    own = [(None if i is None else str(i), words_of(t)) for i, t in items]
    for block_bytes in (1 << 20, 200):
        for r in find_benchmark_text(odd_docs, benchmark, block_bytes=block_bytes).collect():
            words = words_of(next(x[1] for x in odd_rows if x[0] == r.doc_id))
            hit, found = direct(words, own, 10)
            assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(found - {None}))
    assert find_benchmark_text(no_docs, benchmark).count() == 0
    assert find_benchmark_text(odd_docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 20])
def test_benchmark_text_is_cut_out_and_the_rest_stays(spark, block_bytes):
    item = "what is the sum of the first ten odd numbers, please answer"
    rows = [(1, f"Before it. {item.upper()}! And, after: more words stay here than the item holds itself.", "", "", 0, "", 0),
            (2, item, "", "", 0, "", 0), (3, "clean text\n", "", "", 0, "", 0), (4, None, "", "", 0, "", 0)]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    cleaned = remove_benchmark_text(spark.createDataFrame(rows, SCHEMA), benchmark, block_bytes=block_bytes)
    got = {r.doc_id: r.text for r in cleaned.collect()}
    assert got == {1: "Before it. ! And, after: more words stay here than the item holds itself.", 3: "clean text\n", 4: None}


def test_blocks_that_many_documents_touch_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PART_BYTES", 500)
    monkeypatch.setattr(decontamination, "MOST_ROWS", 2)  # nearly all runs reach the join
    items = [(i, prose(i, 30)) for i in range(12)]
    shared = " ".join(items[3][1].split()[5:17])
    rows = [(i, f"{prose(100 + i, 25)} {shared} {prose(200 + i, 9)} {items[i % 12][1] if i % 3 else ''}") for i in range(60)]
    rows += [(7, "another text of the same id"), (8, rows[8][1])]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, hits string, code string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    facts = lambda n: sorted(map(tuple, find_benchmark_text(docs, benchmark, block_bytes=n).collect()))
    assert facts(400) == facts(1 << 20)
    texts = lambda n: sorted(map(tuple, remove_benchmark_text(docs, benchmark, block_bytes=n).collect()))
    assert texts(400) == texts(1 << 20)
    assert max(r[2] for r in facts(400)) > 12
