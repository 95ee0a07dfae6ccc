"""Mixing sources to target weights with a low-discrepancy schedule.

Slots of equal token counts are dealt to the sources by golden-ratio points on
the cumulative target shares, so every stretch of the mix has nearly the target
weights. Each source's documents form one shuffled line of tokens, cut into
blocks of the slot size; a source's slots take its blocks in turn and start
again at the end.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecraft.llm.text import by_bytes, word_bounds
from quotecraft.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = (5**0.5 - 1) / 2
#: Rows that one window orders: documents of a source, slots of the schedule.
ORDERED_ROWS = 1 << 16


@dataclass
class Mix:
    """``sizes``: doc_id, source, size, source_size, target. ``pieces``: slot, source, epoch, doc_id, first_word, n_words."""

    sizes: DataFrame
    pieces: DataFrame


def source_targets(sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float) -> list[float]:
    """Split ``total`` by weight, no source above ``max_epochs`` times its size; the excess goes to the others."""
    targets, open_ = [0.0] * len(sizes), {i for i, n in enumerate(sizes) if n and weights[i] > 0}
    while open_:
        unit = total / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= max_epochs * sizes[i]}
        for i in full or open_:
            targets[i] = float(max_epochs * sizes[i]) if full else unit * weights[i]
            total -= targets[i]
        open_ = open_ - full if full else set()
    return targets


def _running_start(groups: DataFrame, amount: str, order: str) -> DataFrame:
    """Per source, the sum of ``amount`` over the groups before each one."""
    before = Window.partitionBy("s").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return groups.withColumn("before", F.coalesce(F.sum(amount).over(before), F.lit(0))).drop(amount)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 1000,
    seed: int = 17,
) -> Mix:
    """Plan a mix of ``share`` times all words of ``docs(doc_id, text, source)``.

    ``weights`` maps sources to weights (others get none), or lists weights
    that repeat over the sources in code point order, null last. No source is
    read more than ``max_epochs`` times. Each source fills exactly its target,
    rounded down; its last slot may be shorter. The totals of the sources, one
    row each, are gathered on the driver. Empty documents get no piece. Rows
    that repeat an id are documents of their own. The same rows and seed give
    the same mix, whatever their order.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    sizes = (
        docs.select(
            F.col("doc_id").cast("long"),
            F.col("source").cast("string"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
        .where("doc_id is not null")
        .checkpoint()
    )
    totals = sizes.groupBy("source").agg(F.sum("size"), F.count("*")).collect()
    totals.sort(key=lambda r: (r[0] is None, r[0] or ""))
    names, words = [r[0] for r in totals], [r[1] for r in totals]
    if isinstance(weights, Mapping):
        weighed = [weights.get(n, 0) for n in names]
    else:
        weighed = list(itertools.islice(itertools.cycle(weights), len(names)))
    targets = source_targets(words, weighed, share * sum(words), max_epochs)

    rows, bounds, n_slots = [], [], 0
    for s, (name, n, target) in enumerate(zip(names, words, targets)):
        epochs, rest = divmod(int(target), n) if n else (0, 0)
        blocks, extra = -(-n // block_words), -(-rest // block_words)
        last = rest - (extra - 1) * block_words if extra else block_words
        n_slots += epochs * blocks + extra
        bounds.append(n_slots)
        rows.append((s, name, n, target, blocks, epochs * blocks + extra, last))
    sources = F.broadcast(
        spark.createDataFrame(
            rows,
            "s int, name string, source_size long, target double, blocks long, slots long, last_words long",
        )
    )
    sizes = sizes.join(sources, sizes["source"].eqNullSafe(sources["name"]))
    pieces = _blocks(sizes, sum(r[2] for r in totals), block_words, seed).join(
        _slots(spark, sources, bounds, n_slots), ["s", "block"]
    )
    taken = F.least("n_words", F.col("words") - F.col("at"))
    return Mix(
        sizes.select("doc_id", "source", "size", "source_size", "target"),
        pieces.withColumn("n_words", taken)
        .where("n_words > 0")
        .select("slot", "source", "epoch", "doc_id", "first_word", "n_words"),
    )


def _blocks(sizes: DataFrame, n_docs: int, block_words: int, seed: int) -> DataFrame:
    """The parts of documents in each block of their source's shuffled line of tokens."""
    shuffled = sizes.where("size > 0").select(
        "s", "source", "doc_id", "size", F.xxhash64("doc_id", F.lit(seed)).alias("key")
    )
    shuffled = shuffled.withColumn("bucket", F.pmod(F.shiftright("key", 16), F.lit(1 + n_docs // ORDERED_ROWS)))
    starts = _running_start(shuffled.groupBy("s", "bucket").agg(F.sum("size").alias("n")), "n", "bucket")
    upto = Window.partitionBy("s", "bucket").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    line = shuffled.withColumn("upto", F.sum("size").over(upto)).join(starts, ["s", "bucket"])
    line = line.withColumn("end", F.col("before") + F.col("upto")).withColumn("start", F.col("end") - F.col("size"))
    parts = line.withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")))
    first = F.greatest("start", F.col("block") * block_words)
    return parts.select(
        "s", "source", "block", "doc_id",
        (first - F.col("start")).alias("first_word"),
        (first - F.col("block") * block_words).alias("at"),
        (F.least("end", (F.col("block") + 1) * block_words) - first).alias("n_words"),
    )


def _slots(spark, sources: DataFrame, bounds: list[int], n_slots: int) -> DataFrame:
    """The schedule: which block of which source each slot takes, and how many of its words."""
    point = F.col("id") * F.lit(GOLDEN) % 1.0 * n_slots
    dealt = spark.range(n_slots).select(
        F.col("id").alias("slot"),
        F.size(F.filter(F.lit(bounds) if bounds else F.array(), lambda b: b <= point)).alias("s"),
        F.expr(f"id div {ORDERED_ROWS}").alias("stretch"),
    )
    counts = dealt.groupBy("s", "stretch").agg(F.count("*").alias("n"))
    order = Window.partitionBy("s", "stretch").orderBy("slot")
    ranked = (
        dealt.withColumn("nth", F.row_number().over(order) - 1)
        .join(_running_start(counts, "n", "stretch"), ["s", "stretch"])
        .select("s", "slot", (F.col("before") + F.col("nth")).alias("rank"))
    )
    # The points miss a source's share by a few slots; those close the schedule.
    dealt_slots = counts.groupBy("s").agg(F.sum("n").alias("n"))
    short = sources.join(dealt_slots, "s", "left").withColumn("n", F.coalesce("n", F.lit(0))).where("n < slots")
    closing = short.select("s", F.explode(F.expr("sequence(n, slots - 1)")).alias("rank")).select(
        "s", (F.col("rank") + n_slots).alias("slot"), "rank"
    )
    return (
        ranked.unionByName(closing)
        .join(sources.drop("name"), "s")
        .where("rank < slots")
        .select(
            "s", "slot",
            F.expr("rank div blocks").alias("epoch"),
            F.expr("rank % blocks").alias("block"),
            F.when(F.col("rank") == F.col("slots") - 1, F.col("last_words")).otherwise(1 << 40).alias("words"),
        )
    )


def mixed_texts(docs: DataFrame, mix: Mix) -> DataFrame:
    """The texts of a mix's pieces: ``slot, source, epoch, doc_id, first_word, n_words, text``.

    Order by ``slot`` to train in the order of the schedule. The white space
    inside a piece is kept. ``docs`` must hold each id once.
    """
    parts = mix.pieces.groupBy("doc_id").agg(
        F.collect_list(F.struct("slot", "source", "epoch", "first_word", "n_words")).alias("parts")
    )
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).join(parts, "doc_id")
    schema = "slot long, source string, epoch long, doc_id long, first_word long, n_words long, text string"
    return texts.mapInArrow(_cut_pieces, schema)


def _cut_pieces(batches):
    for batch in by_bytes(batches, "text"):
        rows = []
        for doc_id, text, parts in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "parts"))):
            begins, ends = word_bounds(text)
            for p in parts:
                a, n = p["first_word"], p["n_words"]
                rows.append(p | {"doc_id": doc_id, "text": text[begins[a] : ends[a + n - 1]].decode("utf-8", "replace")})
        yield pa.RecordBatch.from_pylist(rows, _PIECES)


_PIECES = pa.schema(
    [("slot", pa.int64()), ("source", pa.string()), ("epoch", pa.int64()), ("doc_id", pa.int64()),
     ("first_word", pa.int64()), ("n_words", pa.int64()), ("text", pa.string())]
)
