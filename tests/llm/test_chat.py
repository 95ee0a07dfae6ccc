from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotecraft.llm.chat import END, START, format_conversations, parse, texts_under_loss

SCHEMA = "conv_id long, turn long, role string, text string, start string"
CONTROL = st.lists(st.sampled_from([START, END, "<|", "|>", "<", "|", "\\", "\n", "assistant", "é", "+", "%zz"]), max_size=8)


def back(spark, rows):
    talks = format_conversations(spark.createDataFrame(rows, SCHEMA))
    talks = talks.select("conv_id", parse(talks.formatted), texts_under_loss(talks.formatted, talks.loss_spans), "formatted")
    return {r[0]: ([tuple(t) for t in r[1]], r[2], r[3]) for r in talks.collect()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["user", "assistant", "a b", "x\ny"]), CONTROL), min_size=1, max_size=40))
def test_turns_are_read_back_exactly(spark, turns):
    rows = [(c, n, role, "".join(parts), "x") for n, (c, role, parts) in enumerate(turns)]
    want = defaultdict(list)
    for c, _, role, text, _ in rows:
        want[c].append((role, text))
    for c, (got, loss, formatted) in back(spark, rows).items():
        assert got == want[c]
        assert loss == [t for role, t in got if role == "assistant"]
        assert formatted.count(START) == formatted.count(END) == len(got)


def test_odd_turns(spark):
    # A made-up conversation with missing parts, repeated rows and plain text that needs no escape.
    rows = [(1, None, None, None, ""), (1, 2, "user", "hi", ""), (1, 2, "user", "hi", ""), (None, 1, "user", "lost", "")]
    got = back(spark, rows)
    assert got == {1: ([("", ""), ("user", "hi"), ("user", "hi")], [], got[1][2])}
    assert got[1][2].endswith(f"{START}user\nhi{END}\n")
    assert back(spark, [])== {}
