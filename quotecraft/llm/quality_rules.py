"""Quality rules for documents, with line frequencies counted across documents.

Navigation, licence and cookie lines repeat across the pages of a host.
Normalised lines are hashed and counted per host; lines that too many of its
documents share are removed, and documents that they leave depleted go.

Copies of one document share all their lines without being boilerplate. Documents
with the same set of normalised lines therefore count as one; all others count
each, however many lines they have in common.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecraft.llm.text import Words, by_bytes, repeated_words, texts_of
from quotecraft.session import checkpoint_root

SYMBOLS = b"#*$%&|<>"
#: Everything but the first byte of each code point outside white space.
_NOT_WORD_CHARS = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
_NO_SYMBOLS = bytes(set(range(256)) - set(SYMBOLS))

FACTS = (
    "doc_id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
    " n_repeat_words long, line_set long, lines array<struct<at:int,line:long,words:int>>"
)
LINES = pa.list_(pa.struct([("at", pa.int32()), ("line", pa.int64()), ("words", pa.int32())]))


def line_hash(line: bytes) -> int:
    """Signed 64-bit hash of a line without regard to case, digits and spacing."""
    plain = b" ".join(line.lower().translate(None, b"0123456789").split())
    return int.from_bytes(hashlib.blake2b(plain, digest_size=8).digest(), "little", signed=True)


def _lines(text: bytes) -> tuple[int, int, list[dict]]:
    """How many lines repeat an earlier one, a hash of the set of lines, and position, hash and words of each line with a word."""
    seen: set[bytes] = set()
    found, repeated = [], 0
    for at, line in enumerate(text.split(b"\n")):
        if n := len(line.split()):
            repeated += line in seen
            seen.add(line)
            found.append({"at": at, "line": line_hash(line), "words": n})
    total = sum({x["line"] for x in found})
    return repeated, (total + (1 << 63)) % (1 << 64) - (1 << 63), found


def _facts(batches):
    for batch in by_bytes(batches, "text"):
        texts = texts_of(batch, "text")
        words = Words([t.split() for t in texts])
        lines = [_lines(t) for t in texts]
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "host": batch.column("host"),
                "n_words": words.counts,
                "word_chars": np.array([len(t.translate(None, _NOT_WORD_CHARS)) for t in texts], np.int64),
                "n_symbols": np.array([len(t.translate(None, _NO_SYMBOLS)) for t in texts], np.int64),
                "n_dup_lines": np.array([n for n, _, _ in lines], np.int64),
                "n_repeat_words": repeated_words(words).astype(np.int64),
                "line_set": np.array([s for _, s, _ in lines], np.int64),
                "lines": pa.array([x for _, _, x in lines], LINES),
            }
        )


def judge_documents(
    docs: DataFrame,
    host: str = "source",
    max_documents: int = 20,
    min_words: int = 10,
    min_left: float = 0.3,
    max_repeated_percent: int = 20,
) -> DataFrame:
    """Word statistics, frequent lines and a verdict for each row of ``docs(doc_id, text, <host>)``.

    A document fails the base rules with fewer than ``min_words`` words, or
    with more than ``max_repeated_percent`` of them in repeated runs of five words. A
    line is frequent in more than ``max_documents`` documents of a host; those
    with the same set of lines count once. A document is depleted when frequent lines
    leave fewer than ``min_words`` words or less than ``min_left`` of them.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, frequent_lines`` (their positions in the text,
    null if none) and ``kept``. Null hosts form a host. Rows that repeat an id
    share the frequent lines of that id.
    """
    checkpoint_root(docs.sparkSession)
    facts = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"),
                    F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"))
        .where("doc_id is not null")
        .mapInArrow(_facts, FACTS)
        .checkpoint()
    )
    lines = facts.select("doc_id", "host", "line_set", F.inline("lines"))
    frequent = (
        lines.select("host", "line", "line_set").distinct()
        .groupBy("host", "line").count()
        .where(F.col("count") > max_documents)
        .select("host", "line")
        .checkpoint()  # small; a stored side lets adaptive execution split a host's most common lines
    )
    removed = (
        lines.join(frequent, ["host", "line"])
        .groupBy("doc_id")
        .agg(F.sum("words").alias("gone"), F.sort_array(F.collect_set("at")).alias("frequent_lines"))
    )
    left = F.col("n_words") - F.coalesce("gone", F.lit(0))
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")
    )
    return (
        facts.drop("lines", "line_set", "host")
        .join(removed, "doc_id", "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= min_words) & (left >= min_left * F.col("n_words")))
        .drop("gone")
    )


def keep_good_documents(docs: DataFrame, **rules) -> DataFrame:
    """``docs`` without rejected documents and without frequent lines, with the same columns.

    Rows that repeat an id stay if one of them is good.
    """
    verdicts = (
        judge_documents(docs, **rules)
        .where("kept")
        .select(F.col("doc_id").alias("kept_id"), "frequent_lines")
        .dropDuplicates(["kept_id"])
    )
    frequent = verdicts["frequent_lines"]
    other_lines = F.filter(F.split(docs["text"], "\n"), lambda _, at: ~F.array_contains(frequent, at))
    text = F.when(frequent.isNull(), docs["text"]).otherwise(F.array_join(other_lines, "\n"))
    return docs.join(verdicts, docs["doc_id"] == verdicts["kept_id"]).select(
        *[text.alias(c) if c == "text" else docs[c] for c in docs.columns]
    )
