"""A class-based bigram language model, P(word | previous) = P(class | class of previous) P(word | class).

Words are grouped into classes by exchange clustering, which moves each word to
the class that raises the likelihood of the training text most. It begins on a
small scale: the most frequent words, and groups of all others by their last
letters, change places one at a time. Then rounds over the whole vocabulary count
the classes that each word stands next to, and every word moves to the class that
its own neighbours suggest. A word seen a few times leans on the words that end
like it.

Word counts and classes cover the whole vocabulary and stay distributed; only
counts between classes come together. The classes of the most frequent words go
to every task. Other words count by their last letters where they stand before a
word, so no text needs all of its words' classes at once, and a word that was
never seen has a class too. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecraft.llm.text import Words, by_bytes, mix, texts_of
from quotecraft.session import checkpoint_root

#: Frequent words that are elements of their own, and groups of the other words.
OWN, GROUPS = 767, 256
ELEMENTS = 1 + OWN + GROUPS  # element 0 is the end of a text
CLASSES = 48
#: Words whose counts are sent to every task: 16 bytes each.
FREQUENT = 200_000
#: Rounds over the whole vocabulary, and the occurrences that the words with the same last letters count for in them.
ROUNDS, LEAN = 2, 3.0
#: Taken from each word's count for the unseen words of its class.
DISCOUNT = 0.75
#: Counted like a word; no word has this hash but by chance.
END_HASH = -1


def _word_hashes(words: Words) -> np.ndarray:
    at = np.arange(len(words.doc))
    return words.ranges(at, at + 1).view(np.int64) if len(at) else np.zeros(0, np.int64)


def _groups(words: Words) -> np.ndarray:
    """Group of each word, by its last three bytes."""
    data, ends = words.data, words.ends
    last = np.zeros(len(ends), np.uint64)
    inside = np.ones(len(ends), bool)
    for back in (1, 2, 3):
        at = np.maximum(ends - back, 0)
        inside = inside & (ends >= back) & (data[at] != 32)
        last = last << np.uint64(8) | np.where(inside, data[at], 0).astype(np.uint64)
    return (mix(last) % np.uint64(GROUPS)).astype(np.int64)


class Table:
    """Sorted hashes with a position each; -1 for a hash that is not there."""

    def __init__(self, hashes):
        hashes = np.asarray(hashes, np.int64)
        self.order = np.argsort(hashes)
        self.sorted = hashes[self.order]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.sorted) or not len(hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.sorted, hashes), len(self.sorted) - 1)
        return np.where(self.sorted[at] == hashes, self.order[at], -1)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (hash), ``n`` and ``grp`` for all distinct words of ``docs(text)``, and the ends of texts."""

    def count(batches):
        for batch in by_bytes(batches, "text", 1 << 21):
            words = Words([t.lower().split() for t in texts_of(batch, "text")])
            hashes, first, n = np.unique(_word_hashes(words), return_index=True, return_counts=True)
            yield pa.record_batch(
                {"word": np.r_[hashes, END_HASH], "n": np.r_[n, batch.num_rows].astype(np.int64),
                 "grp": np.r_[_groups(words)[first], -1].astype(np.int32)}
            )

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word long, n long, grp int")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.max("grp").alias("grp")).where("n > 0")


def _elements(words: Words, own: Table) -> np.ndarray:
    at = own.find(_word_hashes(words))
    return np.where(at >= 0, 1 + at, 1 + OWN + _groups(words))


def _with_ends(words: Words, values: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The values of each text followed by ``end``, all texts in a row, and the text of each value."""
    texts = np.arange(len(words.counts))
    return np.insert(values, words.first[1:], end), np.insert(words.doc, words.first[1:], texts)


def count_pairs(docs: DataFrame, own: Table) -> np.ndarray:
    """How often each element follows each other one in ``docs(text)``: a matrix of fixed size."""

    def count(batches):
        pairs = np.zeros(ELEMENTS * ELEMENTS, np.int64)
        for batch in by_bytes(batches, "text", 1 << 21):
            words = Words([t.lower().split() for t in texts_of(batch, "text")])
            line, _ = _with_ends(words, _elements(words, own), 0)
            pairs += np.bincount(np.r_[0, line[:-1]] * ELEMENTS + line, minlength=len(pairs))
        (code,) = pairs.nonzero()
        yield pa.record_batch({"code": code.astype(np.int32), "n": pairs[code]})

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(count, "code int, n long")
    found = counted.groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(ELEMENTS * ELEMENTS, np.int64)
    pairs[found["code"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(ELEMENTS, ELEMENTS)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, n_classes: int = CLASSES, rounds: int = 12) -> np.ndarray:
    """The class of each element; the end of a text keeps class 0 to itself.

    Starts from elements dealt out by frequency. Each round visits all
    elements; the likelihood never falls, and a round without a move ends it.
    """
    n = pairs.sum(0)
    order = np.argsort(-n[1:], kind="stable") + 1
    cls = np.zeros(len(n), np.int64)
    cls[order] = 1 + np.arange(len(order)) % (n_classes - 1)
    one_hot = np.eye(n_classes, dtype=np.float64)[cls]
    after, before = pairs @ one_hot, pairs.T @ one_hot  # per element, followers and predecessors by class
    table, size = one_hot.T @ after, one_hot.T @ n
    diagonal = np.arange(n_classes)
    for _ in range(rounds):
        moved = 0
        for w in order[n[order] > 0]:
            old, own = cls[w], float(pairs[w, w])
            right, left = after[w].copy(), before[w].copy()
            right[old] -= own
            left[old] -= own
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= own
            size[old] -= n[w]
            # The gain of adding the element to each class: its row, its column, their crossing, its size.
            gain = (_xlogx(table + right) - _xlogx(table)).sum(1) + (_xlogx(table + left[:, None]) - _xlogx(table)).sum(0)
            own_cell = table[diagonal, diagonal]
            gain += _xlogx(own_cell + right + left + own) - _xlogx(own_cell + right) - _xlogx(own_cell + left) + _xlogx(own_cell)
            gain -= 2 * (_xlogx(size + n[w]) - _xlogx(size))
            gain[0] = -np.inf
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-6:
                new = old
            table[new] += right
            table[:, new] += left
            table[new, new] += own
            size[new] += n[w]
            if new != old:
                moved += 1
                cls[w] = new
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, new] += pairs[w]
        if not moved:
            break
    return cls


def _transitions(table: np.ndarray) -> np.ndarray:
    """log10 P(class | previous class), smoothed by how frequent each class is anywhere."""
    anywhere = (table.sum(0) + 1) / (table.sum() + CLASSES)
    return np.log10((table + CLASSES * anywhere) / (table.sum(1, keepdims=True) + CLASSES))


def _neighbours(docs: DataFrame, frequent: Table, context: np.ndarray, group_context: np.ndarray) -> DataFrame:
    """``word, near``: the classes before each word and, for frequent words, after it, with counts.

    ``near`` is an array of ``struct(code, n)``; codes from ``CLASSES`` on are classes after the word.
    """

    def count(batches):
        for batch in by_bytes(batches, "text", 1 << 21):
            words = Words([t.lower().split() for t in texts_of(batch, "text")])
            hashes = _word_hashes(words)
            at = frequent.find(hashes)
            cls = np.where(at >= 0, context[at], group_context[_groups(words)]) if len(context) else group_context[_groups(words)]
            line, _ = _with_ends(words, cls, 0)
            word, _ = _with_ends(words, hashes, END_HASH)
            known, _ = _with_ends(words, at >= 0, False)
            after = np.flatnonzero(known)  # the end of a text follows at the latest
            # Words are numbered in the batch, so that a pair is one number.
            distinct, number = np.unique(word, return_inverse=True)
            pairs = np.r_[number * 2 * CLASSES + np.r_[0, line[:-1]], number[after] * 2 * CLASSES + CLASSES + line[after + 1]]
            pairs, n = np.unique(pairs, return_counts=True)
            yield pa.record_batch(
                {"word": distinct[pairs // (2 * CLASSES)], "code": (pairs % (2 * CLASSES)).astype(np.int32), "n": n.astype(np.int64)}
            )

    found = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word long, code int, n long")
    found = found.groupBy("word", "code").agg(F.sum("n").alias("n"))
    return found.groupBy("word").agg(F.collect_list(F.struct("code", "n")).alias("near"))


def _best_classes(table: np.ndarray, leanings: np.ndarray):
    """Give each word the class that its neighbours make most likely, by the counts between classes so far."""
    size = np.maximum(table.sum(0), 1)
    before = np.log((table + 0.1) / size)  # by class before the word and class of the word
    after = np.log((table.T + 0.1) / size)
    worth = np.concatenate([before, after])
    worth[:, 0] = -np.inf  # the end's own class

    def choose(batches):
        for batch in batches:
            near = batch.column("near")
            row = np.repeat(np.arange(batch.num_rows), near.value_lengths().to_numpy())
            flat = near.flatten()
            counts = np.zeros((batch.num_rows, 2 * CLASSES))
            np.add.at(counts, (row, flat.field("code").to_numpy()), flat.field("n").to_numpy())
            counts[:, :CLASSES] += leanings[batch.column("grp").to_numpy()]
            cls = (counts @ np.where(np.isinf(worth), -1e9, worth)).argmax(1)
            cls[batch.column("word").to_numpy() == END_HASH] = 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cls.astype(np.int32))], names=[*batch.schema.names, "cls"])

    return choose


@dataclass
class ClassModel:
    """What every task needs to score a text, all of it of bounded size; logarithms to base 10."""

    frequent: Table
    frequent_n: np.ndarray
    cls: np.ndarray  # class of each frequent word
    context: np.ndarray  # and its class where it stands before a word
    group_cls: np.ndarray  # class of other words by their last letters: before a word, and if never seen
    move: np.ndarray  # log P(class | previous class)
    class_n: np.ndarray  # training tokens of each class
    class_words: np.ndarray  # distinct words of each class
    total: int
    distinct: int

    def emit(self, n: np.ndarray, cls: np.ndarray) -> np.ndarray:
        """log P(word | class) of a word counted ``n`` times."""
        return np.log10((n - DISCOUNT) / self.class_n[cls])

    def unseen(self) -> np.ndarray:
        """Per class, the log of the share left to words outside the training text."""
        return np.log10(np.where(self.class_words > 0, DISCOUNT * self.class_words / np.maximum(self.class_n, 1), 1.0))

    def base(self, n: np.ndarray) -> np.ndarray:
        """log of the add-one estimate without classes."""
        return np.log10((n + 1) / (self.total + self.distinct + 1))


def fit_class_model(docs: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of the whole texts in ``docs(text)``, and ``word, times, cls`` of its less frequent words."""
    checkpoint_root(docs.sparkSession)
    counts = count_words(docs).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.where(f"word != {END_HASH}").orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    hashes, n, group = (top[c].to_numpy() for c in ("word", "n", "grp"))
    frequent = Table(hashes)
    pairs = count_pairs(docs, Table(hashes[:OWN]))
    elements = exchange_classes(pairs)

    one_hot = np.eye(CLASSES)[elements]
    table, group_cls = one_hot.T @ pairs @ one_hot, elements[1 + OWN :]
    before = (pairs.T @ one_hot)[1 + OWN :]
    leanings = np.concatenate([LEAN * before / np.maximum(before.sum(1, keepdims=True), 1), np.zeros((1, CLASSES))])  # last: the end
    cls = np.where(np.arange(len(hashes)) < OWN, elements[1 : 1 + OWN][np.minimum(np.arange(len(hashes)), OWN - 1)], group_cls[group])
    for _ in range(ROUNDS):
        context = cls
        near = _neighbours(docs, frequent, context, group_cls).join(counts, "word")
        kind = "word long, near array<struct<code:int,n:long>>, n long, grp int, cls int"
        words = near.mapInArrow(_best_classes(table, leanings), kind).checkpoint()
        moved = words.select("cls", F.inline("near")).where(F.col("code") < CLASSES).groupBy("code", "cls").agg(F.sum("n")).collect()
        table = np.zeros((CLASSES, CLASSES))
        for previous, own, times in moved:
            table[previous, own] = times
        is_frequent = (F.col("n") > int(n[-1])) | ((F.col("n") == int(n[-1])) & (F.col("word") <= int(hashes[-1]))) if len(n) else F.lit(False)
        chosen = words.where(is_frequent & (F.col("word") != END_HASH)).select("word", "cls").toArrow()
        cls = np.zeros(len(hashes), np.int64)
        cls[frequent.find(chosen["word"].to_numpy())] = chosen["cls"].to_numpy()

    class_n, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for c, tokens, types in words.where("cls > 0").groupBy("cls").agg(F.sum("n"), F.count("*")).collect():
        class_n[c], class_words[c] = tokens, types
    model = ClassModel(frequent, n, cls, context, group_cls, _transitions(table), class_n, class_words, total, distinct)
    rare = words.where(~is_frequent & (F.col("word") != END_HASH))
    return model, rare.select("word", F.col("n").alias("times"), "cls")


def score_texts(docs: DataFrame, model: ClassModel, rare: DataFrame) -> DataFrame:
    """Log10 probabilities of each row of ``docs(doc_id, text)``.

    Returns ``doc_id, n_tokens, n_known, base_score, score``. A token is a word
    or the end of a text; known ones occur in the training text. ``base_score``
    is the add-one estimate from single words, ``score`` the class model's. An
    empty text has its end as only token. Rows that repeat an id are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kinds = (
        "row long, doc_id long, word long, is_word boolean, previous int, grp int,"
        " n_tokens long, n_known long, base_score double, score double"
    )

    def look_up(batches):
        m = shared.value
        end_n = m.total - m.class_n.sum()
        base_end = m.base(np.array([end_n]))[0]
        for batch in by_bytes(batches, "text", 1 << 21):
            words = Words([t.lower().split() for t in texts_of(batch, "text")])
            hashes, group, rows = _word_hashes(words), _groups(words), len(words.counts)
            at = m.frequent.find(hashes)
            known = at >= 0
            n, cls, context = np.ones(len(at)), np.zeros(len(at), np.int64), m.group_cls[group]
            n[known], cls[known], context[known] = m.frequent_n[at[known]], m.cls[at[known]], m.context[at[known]]

            # The class before each token; a text begins after an end.
            line, doc = _with_ends(words, context, 0)
            previous = np.r_[0, line[:-1]]
            is_end = np.zeros(len(line), bool)
            is_end[words.first[1:] + np.arange(rows)] = True
            within = previous[~is_end]
            steps = np.where(known, m.move[within, cls] + m.emit(n, np.where(known, cls, 1)), 0.0)
            ends = m.move[previous[is_end], 0]
            add = lambda v: np.bincount(words.doc, v, minlength=rows)
            ids, numbers = batch.column("doc_id").to_numpy(), batch.column("row").to_numpy()
            other = np.flatnonzero(~known)
            zeros = np.zeros(len(other), np.int64)
            yield pa.record_batch(
                {
                    "row": np.r_[numbers, numbers[words.doc[other]]],
                    "doc_id": np.r_[ids, ids[words.doc[other]]],
                    # A document's own row needs no word; its key only spreads the rows.
                    "word": np.r_[mix(numbers.astype(np.uint64)).view(np.int64), hashes[other]],
                    "is_word": np.r_[np.zeros(rows, bool), np.ones(len(other), bool)],
                    "previous": np.r_[np.zeros(rows, np.int64), within[other]].astype(np.int32),
                    "grp": np.r_[np.zeros(rows, np.int64), group[other]].astype(np.int32),
                    "n_tokens": np.r_[words.counts + 1, zeros],
                    "n_known": np.r_[add(known).astype(np.int64) + (end_n > 0), zeros].astype(np.int64),
                    "base_score": np.r_[add(m.base(n) * known) + base_end, zeros],
                    "score": np.r_[add(steps) + ends, zeros],
                }
            )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    found = rows.where("doc_id is not null").mapInArrow(look_up, kinds).join(rare, "word", "left")
    seen, times = F.col("times").isNotNull() & F.col("is_word"), F.col("times")

    def entry(values: np.ndarray, at):
        return F.get(F.lit([float(v) for v in values.ravel()]), at)

    never = F.get(F.lit([int(c) for c in model.group_cls]), F.col("grp"))
    cls = F.when(seen, F.col("cls")).otherwise(never).cast("int")
    emitted = F.when(seen, F.log10((times - DISCOUNT) / entry(np.maximum(model.class_n, 1), cls))).otherwise(entry(model.unseen(), cls))
    score = entry(model.move, F.col("previous") * CLASSES + cls) + emitted
    base = F.log10((F.when(seen, times).otherwise(0) + 1) / (model.total + model.distinct + 1))
    return (
        found.select(
            "row", "doc_id", "n_tokens",
            (F.col("n_known") + seen.cast("long")).alias("n_known"),
            F.when(F.col("is_word"), base).otherwise(F.col("base_score")).alias("base_score"),
            F.when(F.col("is_word"), score).otherwise(F.col("score")).alias("score"),
        )
        .groupBy("row", "doc_id")
        .agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
        .drop("row")
    )
