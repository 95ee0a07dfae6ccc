"""Near-duplicate documents: exact Jaccard similarity of word shingles, found through several token orders.

If two sets are similar enough, they share a token among the first tokens of
each, whatever order all tokens are put in. The join uses several orders, and a
pair is verified only if it passes under each:

1. By hash. The first tokens in a random order are a sample of the union, so
   similar sets share many of them. Documents whose first tokens hardly occur
   elsewhere have no partner and leave here, most of a usual collection.
2. By rarity among the documents left. Common passages come last, so documents
   that only have such a passage in common do not meet.
3. By another hash. The first tokens of both documents of a pair are compared,
   and full sets move only for pairs that share enough of them.

Equal sets are joined first. Documents that share a token are compared with the
most typical one among them, not all with each other. After that, only those
outside the component that is most frequent at the token are compared further,
until none are left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecraft.llm.components import components
from quotecraft.llm.text import Words, by_bytes, mix, texts_of
from quotecraft.session import stored

JOB = "near_duplicates"

#: First tokens by hash. Sets with a Jaccard similarity of 0.75 share fewer than LEAST_SHARED of them
#: with a probability below 1e-11.
FIRST_TOKENS, LEAST_SHARED = 48, 12
#: Tokens in more documents than this are frequent.
FREQUENT = 16
#: Documents per shared token that the others are compared with at once in the second round; later, more.
LEADERS = 64
#: Ids that may be sent to every task, 8 bytes each; more are joined by shuffling.
BROADCAST_IDS = 4_000_000


def shingle_sets(texts: list[bytes], k: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``k``-word shingles, or of all its words if there are fewer."""
    words = Words([t.lower().split() for t in texts])
    hashes, at = words.hashes(k)
    short = np.flatnonzero((words.counts > 0) & (words.counts < k))
    hashes = np.r_[hashes, words.ranges(words.first[short], words.first[short + 1])] if len(short) else hashes
    doc = np.r_[words.doc[at], short]
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])][: len(doc)]
    hashes, doc = hashes[new], doc[new]
    return np.split(hashes, np.searchsorted(doc, np.arange(1, len(texts))))


def _arrays(sets: list[np.ndarray]) -> pa.Array:
    offsets = np.r_[0, np.cumsum([len(s) for s in sets])].astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64))


def _facts(k: int):
    def read(batches):
        for batch in by_bytes(batches, "text"):
            sets = shingle_sets(texts_of(batch, "text"), k)
            total = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for f in (mix, lambda s: mix(s ^ np.uint64(k)))]
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "n": np.array([len(s) for s in sets], np.int64),
                 "set1": total[0], "set2": total[1], "first": _arrays([s[:FIRST_TOKENS] for s in sets])}
            )

    return read


def _full_sets(k: int):
    def read(batches):
        for batch in by_bytes(batches, "text"):
            sets = shingle_sets(texts_of(batch, "text"), k)
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "n": np.array([len(s) for s in sets], np.int64), "tokens": _arrays(sets),
                 "other": _arrays([np.sort(mix(s ^ np.uint64(FIRST_TOKENS)))[:FIRST_TOKENS] for s in sets])}
            )

    return read


def _least_shared(n: Column, percent: int) -> Column:
    """How many of its first tokens a document of ``n`` tokens shares at least with one it links to."""
    return F.least(F.lit(LEAST_SHARED), F.ceil(n * percent / 100))


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose first tokens in the third order agree well enough for a link."""
    x = sets.select(F.col("doc_id").alias("a"), F.col("n").alias("x_n"), F.col("other").alias("x"))
    y = sets.select(F.col("doc_id").alias("b"), F.col("n").alias("y_n"), F.col("other").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return pairs.join(y, "b").join(x, "a").where(shared >= _least_shared(F.greatest("x_n", "y_n"), percent)).select("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links among ``pairs(a, b)``."""

    def check(batches):
        for batch in batches:
            values = {}
            for side in "xy":
                column = batch.column(side)
                offsets = column.offsets.to_numpy()
                values[side] = np.split(column.values.to_numpy()[: offsets[-1]].view(np.uint64), offsets[1:-1]), offsets[0]
            keep = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(values["x"][0], values["y"][0])):
                if i == 0:
                    x, y = x[values["x"][1] :], y[values["y"][1] :]
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep[i] = 100 * shared >= percent * (len(x) + len(y) - shared)
            yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b")}).filter(pa.array(keep))

    x = sets.select(F.col("doc_id").alias("a"), F.col("tokens").alias("x"))
    y = sets.select(F.col("doc_id").alias("b"), F.col("tokens").alias("y"))
    return pairs.join(y, "b").join(x, "a").select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def _may_link(percent: int, reach: Column, n: Column, other_n: Column) -> Column:
    """Whether a document of ``n`` tokens can link to one of ``other_n``, sharing at most ``reach`` tokens."""
    return (100 + percent) * reach >= percent * (n + other_n)


def _members(sets: DataFrame, percent: int) -> DataFrame:
    """The documents at each token of their second prefix: ``token, doc_id, n, reach``.

    ``reach`` bounds what a document can share with another one at this token.
    Two documents that also share a rare token meet there, where all are
    compared. So at a frequent token, only frequent tokens count.
    """
    tokens = sets.select("doc_id", "n", F.explode("tokens").alias("token"))
    found = stored(tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1"), JOB)
    own = tokens.join(found, "token").groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("rarest"))
    shared, frequent = F.size("rarest"), F.size(F.filter("rarest", lambda t: t["df"] > FREQUENT))
    # The tokens found nowhere else come first in the order and can't be shared.
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - shared)
    members = own.select("doc_id", "n", shared.alias("shared"), frequent.alias("frequent"), prefix.cast("int").alias("prefix"), "rarest")
    members = members.where("prefix > 0").select("doc_id", "n", "shared", "frequent", F.inline(F.slice("rarest", F.lit(1), F.col("prefix"))))
    reach = F.when(F.col("df") > FREQUENT, F.col("frequent")).otherwise(F.col("shared"))
    return stored(members.select("token", "doc_id", "n", reach.alias("reach")), JOB)


def _open(members: DataFrame, percent: int) -> DataFrame:
    """Members that may still link to one of another component at their token, with its most frequent component as ``main``."""
    at = members.groupBy("token", "component").agg(F.count("*").alias("size"), F.min("n").alias("least_n"))
    at = at.groupBy("token").agg(F.max(F.struct("size", "component")).alias("largest"), F.min("least_n").alias("least_n"), F.count("*").alias("components"))
    at = at.where("components > 1").select("token", "least_n", F.col("largest.component").alias("main"))
    members = members.join(stored(at, JOB), "token")
    return stored(members.where(_may_link(percent, F.col("reach"), F.col("n"), F.col("least_n"))).drop("least_n"), JOB)


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: each document of ``sets(doc_id, n, tokens, other)`` that has links, and its component."""
    members = _members(sets, percent).withColumn("component", F.col("doc_id"))
    typical = F.struct((1 - F.col("reach") / F.col("n")).alias("odd"), "doc_id", "component", "n", "reach")
    leaders = members.groupBy("token").agg(F.min(typical).alias("l"), F.count("*").alias("found")).where("found > 1")
    leaders = stored(leaders.select("token", "l.*").drop("odd"), JOB)
    at_once = LEADERS
    by_size = Window.partitionBy("token").orderBy("n", "doc_id")
    links = sets.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).limit(0)
    while not leaders.isEmpty():
        near = (
            _may_link(percent, F.least("m.reach", "l.reach"), F.col("m.n"), F.col("l.n"))
            & (F.col("m.component") != F.col("l.component"))
        )
        pairs = members.alias("m").join(leaders.alias("l"), "token").where(near)
        pairs = pairs.select(F.least("m.doc_id", "l.doc_id").alias("a"), F.greatest("m.doc_id", "l.doc_id").alias("b"))
        new = stored(_verified(_alike(pairs.distinct(), sets, percent), sets, percent), JOB)
        if not new.isEmpty():
            links = components(links.unionByName(new)).toDF("a", "b")
        # Leaders have been compared with all others at their token and are done with it.
        rest = members.join(leaders.select("token", "doc_id"), ["token", "doc_id"], "left_anti").select("token", "doc_id", "n", "reach")
        rest = rest.join(links.toDF("doc_id", "component"), "doc_id", "left")
        members = _open(rest.withColumn("component", F.coalesce("component", "doc_id")), percent)
        # Every pair of different components has a side outside the most frequent one, so those inside need not lead.
        leaders = members.where("component != main").withColumn("nth", F.row_number().over(by_size))
        leaders = stored(leaders.where(F.col("nth") <= at_once).drop("nth"), JOB)
        at_once *= 16  # what still has to be compared is little by now, and rounds cost time
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """The group of near duplicates of each row of ``docs(doc_id, text)``.

    Words are separated by ASCII white space; case does not matter for A-Z. A
    document's set holds its distinct shingles of ``shingle_words`` words; with
    fewer words, all of them form one shingle. Two documents link if their
    shared shingles are ``percent`` or more of all shingles of both. Returns
    ``doc_id, n_shingles, component_id``, the smallest id reachable by links.

    Documents without words link with nothing. Rows that repeat an id are one
    node of the links. Sets hold 64-bit hashes.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).where("doc_id is not null")
    facts = rows.mapInArrow(_facts(shingle_words), "doc_id long, n long, set1 long, set2 long, first array<long>")
    facts = stored(facts, JOB)
    copies = stored(facts.where("n > 0").groupBy("set1", "set2", "n").agg(F.min("doc_id").alias("least")), JOB)

    # First order: keep one document of each set whose first tokens are largely found elsewhere.
    distinct = copies.select(F.col("least").alias("doc_id")).distinct()
    tokens = facts.join(distinct, "doc_id").select("doc_id", "n", F.explode("first").alias("token"))
    found = stored(tokens.groupBy("token").count().where("count > 1").select("token"), JOB)
    alive = tokens.join(found, "token").groupBy("doc_id").agg(F.count("*").alias("shared"), F.max("n").alias("n"))
    alive = alive.where(F.col("shared") >= _least_shared(F.col("n"), percent))
    alive = stored(alive.select("doc_id"), JOB)
    few = alive.count() <= BROADCAST_IDS
    sets = rows.join(F.broadcast(alive) if few else alive, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = stored(sets.mapInArrow(_full_sets(shingle_words), "doc_id long, n long, tokens array<long>, other array<long>"), JOB)

    group = _links(sets, percent).select(F.col("a").alias("least"), F.col("b").alias("group"))
    classes = copies.join(group, "least", "left").select("set1", "set2", "n", F.coalesce("group", "least").alias("group"))
    return facts.join(stored(classes, JOB), ["set1", "set2", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("group", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id."""
    groups = near_duplicates(docs, shingle_words, percent).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_semi").select(*docs.columns)
