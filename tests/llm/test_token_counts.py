import os

import pytest
from tokenizers import Tokenizer

from quotecraft.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_counts_equal_the_library_on_whole_texts(spark, odd_docs, odd_rows, no_docs, tokenizer_json):
    # White space of all kinds, made up to find wrong cuts between pieces.
    spaces = ["a  b", "a \n b", " a", "a ", "\n\n a b　 c", "x!\x1c!y", "don't  's", "a\x85 b", "<|endoftext|> a<|endoftext|>  b"]
    extra = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(spaces)], "doc_id long, text string")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for docs, rows in ((odd_docs, odd_rows), (extra, [(1000 + i, t) for i, t in enumerate(spaces)])):
        got = sorted(map(tuple, count_tokens(docs, tokenizer_json, slice_bytes=5000).collect()))
        want = [
            (r[0], len((r[1] or "").encode()), len(tokenizer.encode(r[1] or "", add_special_tokens=False)))
            for r in rows if r[0] is not None
        ]
        assert got == sorted(want)
    assert count_tokens(no_docs, tokenizer_json).count() == 0
