"""Token counts of texts under a public subword tokenizer.

Only lengths leave the Python workers. Byte-pair tokenizers spend most of
their time on the same words again and again, so each text is split where the
tokenizer itself always splits, between a word and the white space behind it,
and a piece is encoded once while a worker remembers it.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecraft.llm.text import SLICE_BYTES, by_bytes

#: The characters with Unicode's White_Space property. Python's \s holds more, which tokenizers join to symbols.
SPACE = r"\t-\r \x85\xa0  -     　"
PIECE = re.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

REMEMBERED_PIECES = 400_000


def piece_counter(tokenizer_json: str):
    """A function from a text to its number of tokens, and one that encodes the pieces of many texts ahead."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    known: dict[str, int] = {}

    def counts(texts: list[str]) -> list[int]:
        if len(known) > REMEMBERED_PIECES:
            known.clear()
        pieces = [PIECE.findall(t) for t in texts]
        new = list(set().union(*pieces).difference(known))
        known.update(zip(new, map(len, tokenizer.encode_batch(new, add_special_tokens=False))))
        return [sum(map(known.__getitem__, p)) for p in pieces]

    return counts


def count_tokens(docs: DataFrame, tokenizer_json: str, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of each row of ``docs(doc_id, text)``.

    ``tokenizer_json`` is the content of a tokenizer file of the ``tokenizers``
    library whose pre-tokenizer starts a new piece at white space behind a
    word, as byte-level and word-level ones do. Special tokens are neither
    added nor escaped: their strings inside a text count as the library counts
    them. Texts are encoded in slices of about ``slice_bytes``.

    A null text has 0 bytes and 0 tokens. Repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = "doc_id long, n_bytes long, n_tokens long"

    def lengths(batches):
        counts = piece_counter(shared.value)
        for batch in by_bytes(batches, "text", slice_bytes):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_bytes": np.fromiter((len(t.encode()) for t in texts), np.int64, len(texts)),
                    "n_tokens": np.array(counts(texts), np.int64),
                }
            )

    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .where("doc_id is not null")
        .mapInArrow(lengths, schema)
    )
