import re
from collections import Counter

from quotecraft.llm.quality_rules import judge_documents, keep_good_documents
from tests.llm.conftest import SCHEMA, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def facts(text):
    """The word statistics, stated directly."""
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    n = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if n[w] > 1 for j in range(5)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)), len(repeated),
    )


def test_statistics_equal_the_direct_definition(odd_docs, odd_rows, no_docs):
    got = {r.doc_id: r for r in judge_documents(odd_docs).collect()}
    for doc_id, text, *_ in odd_rows:
        if doc_id is not None:
            r, want = got[doc_id], facts(text)
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
            assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
            assert not (r.kept and r.base_failed)
    assert judge_documents(no_docs).count() == 0


def test_lines_shared_within_a_host_are_removed_and_copies_are_not(spark):
    notice = "all rights reserved by the owners of page number {} and its many readers"
    rows = [(i, f"{notice.format(i)}\n{prose(i, 40)}", None, "a", 0, "", 0) for i in range(40)]
    rows += [(100 + i, notice.format(i), None, "a", 0, "", 0) for i in range(5)]  # nothing else
    rows += [(200 + i, prose(7777, 90), None, "a", 0, "", 0) for i in range(60)]  # copies
    rows += [(300 + i, f"{notice.format(i)}\n{prose(500 + i, 40)}", None, "b", 0, "", 0) for i in range(5)]  # rare there
    kept = {r.doc_id: r for r in keep_good_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(kept) == {r[0] for r in rows} - set(range(100, 105))
    assert all(kept[i].text == prose(i, 40) for i in range(40))
    assert all(kept[r[0]] == r for r in rows if r[0] >= 200)


def test_pages_that_share_many_lines_count_each(spark):
    common = [f"{prose(9000 + i, 9)} menu" for i in range(30)]
    rows = [(i, "\n".join([*common, prose(i, 16)]), None, "a", 0, "", 0) for i in range(21)]
    rows += [(100 + i, "\n".join([*common, prose(i, 16)]), None, "b", 0, "", 0) for i in range(20)]
    got = {r.doc_id: r.frequent_lines for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[i] == list(range(30)) and got.get(100 + i) is None for i in range(20))
