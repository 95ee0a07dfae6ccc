"""Benchmark decontamination with a generalised suffix automaton.

The automaton holds every run of words of the benchmark items. A document's
words are streamed through it, which gives at each word the longest run ending
there that also occurs in an item. Runs as long as the window are benchmark
text; they are cut out, and a document that mostly consists of them goes.

A small benchmark has one automaton, which every task builds. A large one stays
distributed: a join of hashed windows finds the items that a document may hold,
and automata are built for blocks of items.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecraft.llm.text import Words, by_bytes, texts_of, without_words
from quotecraft.session import stored

JOB = "decontamination"

#: Rows of 64 bits, at most, in the broadcast table of word runs (8 MB). A fuller table lets more
#: runs through to the join, which is exact.
MOST_ROWS = 1 << 20
#: Text that is searched in one task for one block of items.
PART_BYTES = 1 << 26

#: Lower-cases A-Z and turns all but letters, digits and non-ASCII bytes into spaces.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

BETWEEN = np.frombuffer(WORD_BYTES, np.uint8) == 32


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class SuffixAutomaton:
    """All word runs of a set of items, with the items that hold each run of ``window`` words.

    An item shorter than the window counts as one window of its own length.
    """

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends = []
        for item, words in items:
            state = 0
            for w in words:
                state = self._extend(state, w)
            ends.append((item, words))
        self.whole: dict[int, set] = {}  # items by the state of one of their windows
        self.short: dict[int, set] = {}  # short items, with their length, likewise
        for item, words in ends:
            state = 0
            for n, w in enumerate(words, 1):
                state = self.next[state][w]
                if n >= window:
                    self.whole.setdefault(self._holding(state, window), set()).add(item)
            if 0 < len(words) < window:
                self.short.setdefault(self._holding(state, len(words)), set()).add((len(words), item))
        self.least = min([window, *(n for found in self.short.values() for n, _ in found)])

    def _new(self, length: int, link: int, moves: dict) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _extend(self, last: int, w: bytes) -> int:
        """The state reached from ``last`` by ``w``, after adding all suffixes that end in it."""
        if (known := self.next[last].get(w)) is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, known, w)
        state = self._new(self.length[last] + 1, 0, {})
        while last != -1 and w not in self.next[last]:
            self.next[last][w] = state
            last = self.link[last]
        if last != -1:
            known = self.next[last][w]
            fits = self.length[known] == self.length[last] + 1
            self.link[state] = known if fits else self._split(last, known, w)
        return state

    def _split(self, last: int, known: int, w: bytes) -> int:
        """A state of its own for the runs of ``known`` that are no longer than ``last`` plus ``w``."""
        part = self._new(self.length[last] + 1, self.link[known], dict(self.next[known]))
        self.link[known] = part
        while last != -1 and self.next[last].get(w) == known:
            self.next[last][w] = part
            last = self.link[last]
        return part

    def _holding(self, state: int, length: int) -> int:
        """The suffix state that holds the last ``length`` words of ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words lie in an occurrence of a window, and the items with one."""
        edge, items = None, set()
        moves, link, length = self.next, self.link, self.length
        state = n = 0
        for at, w in enumerate(words, 1):
            while (to := moves[state].get(w)) is None and state:
                state = link[state]
                n = length[state]
            if to is None:
                continue
            state, n = to, n + 1
            if n < self.least:
                continue
            found = 0
            if n >= self.window:
                found = self.window
                items |= self.whole[self._holding(state, found)]
            suffix = state
            while self.short and suffix > 0:
                for size, item in self.short.get(suffix, ()):
                    if size <= n:
                        items.add(item)
                        found = max(found, size)
                suffix = link[suffix]
            if found:
                if edge is None:
                    edge = np.zeros(len(words) + 1, np.int32)
                edge[at - found] += 1
                edge[at] -= 1
        hit = np.zeros(len(words), bool) if edge is None else np.cumsum(edge[:-1]) > 0
        return hit, items


def _windows(window: int):
    def read(batches):
        for batch in by_bytes(batches, "text"):
            words = Words([words_of(t) for t in texts_of(batch, "text")])
            runs, at = words.hashes(window)
            short = np.flatnonzero((words.counts > 0) & (words.counts < window))
            runs = np.r_[runs, words.ranges(words.first[short], words.first[short + 1])]
            length = np.r_[np.full(len(at), window), words.counts[short]]
            item = np.r_[words.doc[at], short]
            yield pa.record_batch({"block": batch.column("block").take(pa.array(item)), "length": length, "run": runs.view(np.int64)})

    return read


def _run_table(windows: DataFrame, size: int) -> tuple[int, np.ndarray]:
    """Bits that tell which runs may be windows, in rows of 64, and how far a run's hash is shifted to get its row."""
    shift = 64 - min(max(size - 1, 1).bit_length(), MOST_ROWS.bit_length() - 1)
    rows = windows.groupBy(F.shiftrightunsigned("run", shift).alias("row")).agg(F.expr("bit_or(shiftleft(1L, cast(run & 63 as int)))").alias("bits"))
    rows, table = rows.toArrow(), np.zeros(1 << (64 - shift), np.uint64)
    table[rows["row"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return shift, table


def _candidates(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """``code, block, n_bytes``: the blocks with a window that occurs in a text of ``texts(code, text)``."""
    size, lengths = windows.agg(F.count("*"), F.collect_set("length")).first()
    shift, table = _run_table(windows, size)
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def read(batches):
        for batch in by_bytes(batches, "text"):
            words = Words([words_of(t) for t in texts_of(batch, "text")])
            runs, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for length in lengths:
                run, at = words.hashes(length)
                may = shared.value[run >> np.uint64(shift)] >> (run & np.uint64(63)) & np.uint64(1) == 1
                runs.append(run[may])
                docs.append(words.doc[at[may]])
            found = np.unique(np.rec.fromarrays([np.concatenate(docs), np.concatenate(runs)], names="doc,run"))
            doc = pa.array(found["doc"])
            n_bytes = pc.binary_length(batch.column("text")).cast(pa.int64())
            yield pa.record_batch(
                {"code": batch.column("code").take(doc), "n_bytes": n_bytes.take(doc), "run": np.ascontiguousarray(found["run"]).view(np.int64)}
            )

    runs = stored(texts.mapInArrow(read, "code string, n_bytes long, run long").distinct(), JOB)
    return stored(runs.join(windows.select("run", "block"), "run").select("code", "block", "n_bytes").distinct(), JOB)


def _streamed(window: int):
    """Stream the documents that follow a block's items through the block's automaton."""

    def search(batches):
        at = automaton = None
        items: list = []
        for batch in by_bytes(batches, "text"):
            codes, hits, found = [], [], []
            columns = (batch.column(c).to_pylist() for c in ("block", "part", "is_text", "id", "text"))
            for block, part, is_text, name, text in zip(*columns):
                if (block, part) != at:
                    at, items, automaton = (block, part), [], None
                if not is_text:
                    items.append((name, words_of(text)))
                    continue
                automaton = automaton or SuffixAutomaton(items, window)
                hit, names = automaton.matches(words_of(text))
                if hit.any():
                    codes.append(name)
                    hits.append(np.flatnonzero(np.diff(np.r_[False, hit, False])).astype(np.int32))
                    found.append([i for i in names if i is not None])
            yield pa.record_batch(
                {"code": pa.array(codes, pa.string()), "hits": pa.array(hits, pa.list_(pa.int32())), "items": pa.array(found, pa.list_(pa.string()))}
            )

    return search


def _joined_hits(texts: DataFrame, items: DataFrame, n_blocks: int, window: int) -> DataFrame:
    """``code, hits, items`` for each text of ``texts(code, text)`` with benchmark text, without broadcasting the items.

    ``hits`` lists where runs of hit words begin and end. Items are dealt into
    blocks. Hashed windows tell which blocks a text has to be compared with,
    and only those texts move. A block that many texts touch is searched by
    several tasks, each with an automaton of its own.
    """
    items = stored(items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))), JOB)
    windows = stored(items.mapInArrow(_windows(window), "block long, length long, run long").distinct(), JOB)
    candidates = _candidates(texts, windows)
    blocks = candidates.groupBy("block").agg((1 + F.floor(F.sum("n_bytes") / PART_BYTES)).alias("parts"))
    blocks = stored(blocks, JOB)

    moved = texts.join(candidates.select("code").distinct(), "code", "left_semi").dropDuplicates(["code"])
    part = F.pmod(F.xxhash64("code"), F.col("parts")).alias("part")
    moved = moved.join(candidates, "code").join(blocks, "block").select("block", part, F.lit(True).alias("is_text"), F.col("code").alias("id"), "text")
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    items = items.join(blocks, "block").select("block", parts, F.lit(False).alias("is_text"), F.col("item_id").alias("id"), "text")
    rows = items.unionByName(moved).repartition("block", "part").sortWithinPartitions("block", "part", "is_text")
    found = rows.mapInArrow(_streamed(window), "code string, hits array<int>, items array<string>")
    found = found.groupBy("code").agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("hits", "items")])
    return stored(found, JOB)


def _searched(docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int):
    """``docs`` ready to be read in batches, and a function that reads them.

    The function yields slices with the columns of ``docs``, and for each row
    which words are hit and the items found.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    names, text_at = docs.columns, docs.columns.index("text")

    def words_in(batch):
        return [words_of(t or b"") for t in batch.column(text_at).cast(pa.binary()).to_pylist()]

    if total <= block_bytes:
        shared = docs.sparkSession.sparkContext.broadcast([(r[0], words_of(bytes(r[1]))) for r in items.collect()])

        def search(batches):
            automaton = SuffixAutomaton(shared.value, window)
            for batch in by_bytes(batches, text_at):
                yield batch, [automaton.matches(words) for words in words_in(batch)]

        return docs, search

    code = F.md5(docs["text"].cast("binary"))
    texts = docs.select(code.alias("code"), docs["text"].cast("binary").alias("text")).where("text is not null")
    found = _joined_hits(texts, items, 1 + total // block_bytes, window)

    def read(batches):
        for batch in by_bytes(batches, text_at):
            *columns, hits, found_items = batch.columns
            rows = []
            for words, turns, own in zip(words_in(batch), hits.to_pylist(), found_items.to_pylist()):
                hit = np.zeros(len(words), bool)
                for a, b in zip((turns or [])[::2], (turns or [])[1::2]):
                    hit[a:b] = True
                rows.append((hit, set(own or [])))
            yield pa.RecordBatch.from_arrays(columns, names=names), rows

    joined = docs.join(found, code == found["code"], "left").select(*[docs[c] for c in names], found["hits"], found["items"])
    # Numbered, since the documents may have a column of any name.
    return joined.toDF(*map(str, range(len(names) + 2))), read


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 1 << 20) -> DataFrame:
    """Benchmark text in each row of ``docs(doc_id, text)``.

    ``benchmark`` has ``item_id, text``. Words are runs of letters, digits and
    non-ASCII characters without regard to ASCII case. A word is hit if it lies
    in ``window`` consecutive words of an item, or in a whole shorter item.
    Returns ``doc_id, n_words, n_hit`` and ``items``, the sorted distinct ids,
    as strings, of the items found; null ids are not listed.

    A benchmark of up to ``block_bytes`` of text is sent to every task. A larger
    one stays distributed, in blocks of about that size, and documents are
    joined with the blocks that hold a window of theirs. Results are the same.
    Repeated rows give repeated results.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).where("doc_id is not null")
    rows, search = _searched(rows, benchmark, window, block_bytes)

    def report(batches):
        for batch, found in search(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0),
                    "n_words": pa.array([len(hit) for hit, _ in found], pa.int64()),
                    "n_hit": pa.array([int(hit.sum()) for hit, _ in found], pa.int64()),
                    "items": pa.array([sorted(i for i in items if i is not None) for _, items in found], pa.list_(pa.string())),
                }
            )

    return rows.mapInArrow(report, "doc_id long, n_words long, n_hit long, items array<string>")


def remove_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5, block_bytes: int = 1 << 20
) -> DataFrame:
    """``docs`` without benchmark text, with the same columns.

    Hit words are cut out, with what stands between them. A document with more
    than ``max_coverage`` of its words hit is dropped. ``block_bytes`` is that
    of ``find_benchmark_text``.
    """
    text_at, schema = docs.columns.index("text"), docs.schema
    rows, search = _searched(docs, benchmark, window, block_bytes)

    def clean(batches):
        for batch, found in search(batches):
            if any(hit.any() for hit, _ in found):
                column = batch.column(text_at)
                texts, keep = column.to_pylist(), np.ones(batch.num_rows, bool)
                for i, (hit, _) in enumerate(found):
                    if hit.any():
                        keep[i] = hit.mean() <= max_coverage
                        texts[i] = without_words(texts[i].encode(), hit, BETWEEN).decode("utf-8", "replace")
                columns = list(batch.columns)
                columns[text_at] = pa.array(texts, column.type)
                batch = pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(pa.array(keep))
            yield batch

    return rows.mapInArrow(clean, schema)
