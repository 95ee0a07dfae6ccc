"""Draw documents that resemble a target collection, by importance resampling of hashed word runs.

Every run of one to three words falls into a bucket by its CRC. A bucket's gain
is how much more frequent it is in the target than in the documents; a document
weighs the gains of its runs. Noise from a fixed hash of the id turns the highest
weights into a random draw in which a document's chance grows with its weight.

Runs are never written out. The distinct words of a block of texts, bounded by
delimiters, form an Aho-Corasick dictionary that carries each word's CRC and
length. Scanning the texts emits these payloads in order, and the CRC of a run
follows from the CRCs and lengths of its words.
"""

from __future__ import annotations

import functools
import math
import re
import zlib

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecraft.llm.decontamination import WORD_BYTES
from quotecraft.llm.text import by_bytes, texts_of
from quotecraft.session import checkpoint_root, stored

JOB = "resampling"
#: Bytes of text that share a dictionary.
BLOCK_BYTES = 1 << 22
LONGEST_RUN = 3
#: The dictionary's depth is that of its longest key.
LONGEST_KEY = 256
_LONG_WORD = re.compile(f"[^ ]{{{LONGEST_KEY + 1},}}")
#: The reversed polynomial of CRC-32.
POLYNOMIAL = 0xEDB88320
_SPACE = np.uint32(zlib.crc32(b" "))


@functools.cache
def _zeros_appended() -> list[np.ndarray]:
    """Lookup tables that give a CRC after 1, 2, 4, ... zero bytes, from its four bytes."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(POLYNOMIAL), table >> 1).astype(np.uint32)
    low = np.arange(256, dtype=np.uint32)
    one = np.stack([table, *[low << np.uint32(8 * k - 8) for k in (1, 2, 3)]])
    tables = [one]
    while len(tables) < 31:
        tables.append(_looked_up(tables[-1], tables[-1]))
    return tables


def _looked_up(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]


def appended(crc: np.ndarray, more: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRCs of concatenations: of texts with ``crc`` and texts with ``more``, which have ``length`` bytes."""
    crc, length = crc.copy(), length.copy()
    for table in _zeros_appended():
        if not length.any():
            break
        odd = (length & 1).astype(bool)
        crc[odd] = _looked_up(table, crc[odd])
        length >>= 1
    return crc ^ more


def _payloads(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC and length of every word in order, and the number of words in each text."""
    texts = [" " + t.translate(WORD_BYTES).decode("latin-1") + " " for t in texts]
    distinct = {word: word for word in "".join(texts).split(" ") if word}
    if any(len(word) > LONGEST_KEY for word in distinct):
        # Very long words stand in the dictionary under short names that no word can have.
        names: dict[str, str] = {}
        texts = [_LONG_WORD.sub(lambda m: names.setdefault(m[0], f"\0{len(names)}"), t) for t in texts]
        distinct = {names.get(word, word): word for word in distinct}
    words = ahocorasick.Automaton()
    for key, word in distinct.items():
        words.add_word(f" {key} ", zlib.crc32(word.encode("latin-1")) | len(word) << 32)
    if not len(words):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    words.make_automaton()
    found = [np.array([payload for _, payload in words.iter(t)], np.int64) for t in texts]
    payloads = np.concatenate(found)
    return (payloads & 0xFFFFFFFF).astype(np.uint32), payloads >> 32, np.array([len(f) for f in found], np.int64)


def run_buckets(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of one to three words and its text, and the number of words in each text."""
    crc, length, counts = _payloads(texts)
    text = np.repeat(np.arange(len(texts)), counts)
    run, found, where = crc, [crc], [text]
    for n in range(1, LONGEST_RUN):
        # Runs that end in another text are left out below; those of one word more begin at the same word.
        run = appended(appended(run[:-1], _SPACE, np.ones(max(len(run) - 1, 0), np.int64)), crc[n:], length[n:])
        inside = text[: len(run)] == text[n:]
        found.append(run[inside])
        where.append(text[: len(run)][inside])
    return (np.concatenate(found) % np.uint32(buckets)).astype(np.int64), np.concatenate(where), counts


def count_buckets(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of all rows of ``texts(text)`` fall into each bucket."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in by_bytes(batches, "text", BLOCK_BYTES):
            total += np.bincount(run_buckets(texts_of(batch, "text"), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "n": total[used]})

    rows = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target, both smoothed by one run a bucket."""
    buckets = len(documents)
    all_documents, all_target = float(documents.sum() + buckets), float(target.sum() + buckets)
    return np.array(
        [math.floor(1000 * math.log((float(t) + 1) * all_documents / ((float(s) + 1) * all_target))) for s, t in zip(documents, target)],
        np.int64,
    )


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, buckets: int = 10_000, seed: int = 42
) -> DataFrame:
    """Draw ``percent`` of the ``docs(doc_id, text)`` with ``min_words`` or more, in favour of those like ``target(text)``.

    Words are letters, digits and non-ASCII characters, in lower case. Returns
    ``doc_id, n_words, n_features, weight, score, rank`` for every document;
    ``rank`` runs from 1 in the order drawn and is null for documents not drawn.
    Equal scores are ordered by id. Rows that repeat an id are weighed each and
    can each be drawn. Without a target text, weights favour rare runs.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    gains = bucket_gains(count_buckets(rows, buckets), count_buckets(target, buckets))

    def weigh(batches):
        for batch in by_bytes(batches, "text", BLOCK_BYTES):
            found, text, counts = run_buckets(texts_of(batch, "text"), buckets)
            weight = np.zeros(len(counts), np.int64)
            np.add.at(weight, text, gains[found])
            runs = np.bincount(text, minlength=len(counts)).astype(np.int64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": counts, "n_features": runs, "weight": weight})

    weighed = rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    digest = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((digest.cast("double") + 0.5) / 4294967296.0)))
    scored = stored(weighed.withColumn("score", (F.col("weight") + noise).cast("long")), JOB)
    return _drawn(scored, F.col("n_words") >= min_words, percent)


def _drawn(scored: DataFrame, eligible, percent: int) -> DataFrame:
    """Number the highest scores among eligible rows, over all partitions of their order."""
    order = [F.desc("eligible"), F.desc("score"), F.asc("doc_id")]
    rows = scored.withColumn("eligible", eligible)
    # Checkpointed, so that partitions keep their rows and numbers after a lost executor.
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    part = F.spark_partition_id().alias("part")
    sizes = rows.select(part, "eligible").groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.count_if("eligible").alias("good")).collect()
    before, so_far = [0] * (max([s.part for s in sizes], default=0) + 1), 0
    for s in sorted(sizes):
        before[s.part] = so_far
        so_far += s.n
    drawn = percent * sum(s.good for s in sizes) // 100
    at = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    ranked = rows.select("*", (F.get(F.array(*map(F.lit, before)), F.spark_partition_id()) + at + 1).cast("long").alias("rank"))
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("eligible")
