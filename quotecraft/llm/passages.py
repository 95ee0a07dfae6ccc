"""Passages that repeat across documents, exactly or with small changes.

Seeds are pairs of three equal words with any word between them, so one changed
word in four still leaves seeds. Every place of a text begins one. A seed
that occurs in several documents is matched with its occurrence in the first of
them, so a passage in very many documents gives one match each. The matches of a
document with another one are chained in order, with a cost for the gaps between
them: a Fenwick tree over the places in the other text gives each match its best
predecessor. The words along a chain are then aligned, which gives the ends and
the identity of the passages in it.

The first document with a seed may hold less of the passage than a later one. So
where all seeds of a long enough run are known from earlier documents, but no
passage found covers it, the runs themselves are matched, each with its first
occurrence.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecraft.llm.text import Words, by_bytes, mix, texts_of, without_words
from quotecraft.session import stored

JOB = "passages"
#: A seed is so many words, any word, and so many words again.
SIDE_WORDS = 3
SEED_WORDS = 2 * SIDE_WORDS + 1
#: Seeds that a chain must have to be aligned. Phrases in common use match alone.
LEAST_SEEDS = 2
GAP_COST = 0.1
#: Chains end where a match is farther than this from the one before it, in either text.
REACH = 64
#: Passages end at a longer gap. Two parts of under 50 words with more than this between them never
#: reach an identity of 0.75 together.
LONGEST_GAP = 32
#: Words on both sides of a chain that may still belong to its passage.
MARGIN = 64
#: Words of a run that may stick out of a passage found before the run is looked for by itself.
NEARLY = 16
#: Words of a text that are moved together.
BLOCK_WORDS = 128
#: Ids that may be sent to every task, 8 bytes each; more are joined by shuffling.
BROADCAST_IDS = 4_000_000

#: Bytes of text whose seeds are matched in one group, and places of seeds that leave a task together.
GROUP_BYTES = 4 << 20
PLACES_SENT = 1 << 19

#: Places of one group's seeds: three columns of numbers, packed.
PACKED = "part int, seeds binary, ids binary, places binary"
HELD = "seed long, doc_id long, at int, source_id long, source_at int"
LINKED = "doc_id long, places array<int>, chains array<struct<source_id:long,a:int,b:int,source_a:int,source_b:int>>"
FOUND = (
    "doc_id long, first_word long, n_words long, source_id long, source_first_word long, source_words long,"
    " identity double, uncovered long"
)


def _split(text: bytes) -> list[bytes]:
    return text.lower().split()


def seeds_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all seeds, and the index of each one's first word."""
    at = np.arange(max(0, len(words.doc) - SEED_WORDS + 1))
    at = at[words.doc[at] == words.doc[at + SEED_WORDS - 1]]
    right = at + SIDE_WORDS + 1
    hashes = mix(words.ranges(at, at + SIDE_WORDS) * np.uint64(3) + words.ranges(right, right + SIDE_WORDS))
    return hashes.view(np.int64), at


def _seeds(batches):
    """The hash, document and place of all seeds."""
    for batch in by_bytes(batches, "text"):
        words = Words([_split(t) for t in texts_of(batch, "text")])
        hashes, first = seeds_of(words)
        doc = words.doc[first]
        yield hashes, batch.column("doc_id").to_numpy()[doc], (first - words.first[doc]).astype(np.int32)


def _by_byte(values: np.ndarray) -> bytes:
    """The first byte of every value, then the second and so on: those of ascending numbers compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _from_bytes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _packed(places_in, parts: int):
    """Deals what ``places_in`` finds over ``parts`` groups by the hash, and packs each group's share."""

    def pack(found) -> pa.RecordBatch:
        seeds, ids, at = (np.concatenate(c) for c in zip(*found))
        part = (seeds.view(np.uint64) % np.uint64(parts)).astype(np.min_scalar_type(parts))
        order = np.argsort(part, kind="stable")
        names, starts = np.unique(part[order], return_index=True)
        shares = [order[i:j] for i, j in zip(starts, [*starts[1:], len(order)])]
        columns = [names.astype(np.int32), [seeds[o].tobytes() for o in shares], *([_by_byte(c[o]) for o in shares] for c in (ids, at))]
        kinds = [pa.int32(), *[pa.binary()] * 3]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["part", "seeds", "ids", "places"])

    def read(batches):
        waiting, n = [], 0
        for found in places_in(batches):
            waiting.append(found)
            n += len(found[0])
            if n >= PLACES_SENT:
                yield pack(waiting)
                waiting, n = [], 0
        if n:
            yield pack(waiting)

    return read


def _held_by_several(table: pa.Table) -> pa.Table:
    """The places of those seeds of a group that several documents hold, each with the seed's first place."""
    kinds = dict(seeds=np.int64, ids=np.int64, places=np.int32)
    read = dict(seeds=np.frombuffer, ids=_from_bytes, places=_from_bytes)
    seed, ids, at = (np.concatenate([read[c](v.as_buffer(), k) for v in table.column(c)]) for c, k in kinds.items())
    # Most seeds occur once and need no further order.
    order = np.argsort(seed)
    same = seed[order[1:]] == seed[order[:-1]]
    order = order[np.r_[False, same] | np.r_[same, False]] if len(same) else order[:0]
    order = order[np.lexsort((at[order], ids[order], seed[order]))]
    seed, ids, at = seed[order], ids[order], at[order]
    begins = np.flatnonzero(np.r_[True, seed[1:] != seed[:-1]][: len(seed)])
    ends = np.r_[begins[1:], len(seed)][: len(begins)]
    first, last = (np.repeat(i, ends - begins) for i in (begins, ends - 1))
    several = np.flatnonzero(ids[last] > ids[first])
    first = first[several]
    return pa.table({"seed": seed[several], "doc_id": ids[several], "at": at[several], "source_id": ids[first], "source_at": at[first]})


def chain_matches(at: np.ndarray, source_at: np.ndarray, length: int = SEED_WORDS, gap_cost: float = GAP_COST) -> list[list[int]]:
    """Chains of matches that ascend in both texts, each as the list of its matches.

    A match scores ``length``, less ``gap_cost`` for each word that a step from
    its predecessor advances in the two texts. Each match is in one chain; the
    best chains are taken first and end at steps beyond ``REACH``.
    """
    steps = np.stack([np.diff(at), np.diff(source_at)])
    if len(at) and (steps >= 1).all() and (steps <= REACH).all() and (gap_cost * steps.sum(0) < length).all():
        return [list(range(len(at)))]  # each match gains by following the one before it
    order = np.lexsort((-source_at, at)).tolist()
    rank = np.unique(source_at, return_inverse=True)[1].tolist()
    at, source_at = at.tolist(), source_at.tolist()
    # The tree holds, for each rank, the best score so far plus the cost of the way there.
    tree = [(0.0, -1)] * (max(rank, default=0) + 2)
    score, before = [0.0] * len(at), [-1] * len(at)
    for i in order:
        way, best, k = gap_cost * (at[i] + source_at[i]), (0.0, -1), rank[i]
        while k > 0:
            best = max(best, tree[k])
            k &= k - 1
        gain = best[0] - way if best[1] >= 0 else 0.0
        score[i], before[i] = length + max(gain, 0.0), best[1] if gain > 0 else -1
        entry, k = (score[i] + way, i), rank[i] + 1
        while k < len(tree):
            tree[k] = max(tree[k], entry)
            k += k & -k
    chains, used = [], [False] * len(at)
    for end in sorted(range(len(at)), key=lambda i: (-score[i], -i)):
        chain, i = [], end
        while i >= 0 and not used[i]:
            if chain and max(at[chain[-1]] - at[i], source_at[chain[-1]] - source_at[i]) > REACH:
                chains.append(chain[::-1])
                chain = []
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def _linked(length: int, least: int, min_words: int):
    """Per document, the places of its matches and its chains, up to, without, ``b``."""

    def read(batches):
        for batch in batches:
            ids, places, chains = [], [], []
            for doc_id, matches in zip(batch.column("doc_id").to_pylist(), batch.column("matches")):
                m = matches.values
                source, at, source_at = (m.field(c).to_numpy() for c in ("source_id", "at", "source_at"))
                order = np.lexsort((at, source))
                source, at, source_at = source[order], at[order], source_at[order]
                found = []
                for i, j in zip(cuts := np.flatnonzero(np.r_[True, source[1:] != source[:-1]]), [*cuts[1:], len(source)]):
                    for chain in chain_matches(at[i:j], source_at[i:j]) if j - i >= least else ():
                        if len(chain) >= least:
                            first, last = i + chain[0], i + chain[-1]
                            ends = (at[first], at[last] + length, source_at[first], source_at[last] + length)
                            found.append(dict(zip(("source_id", "a", "b", "source_a", "source_b"), map(int, (source[i], *ends)))))
                at = np.unique(at)
                # A run known from several documents has matches throughout, even if none of them chain.
                some = min_words // 4
                dense = len(at) > some and (at[some:] - at[:-some] < min_words).any()
                if found or dense:
                    ids.append(doc_id)
                    places.append(at)
                    chains.append(found)
            columns = [pa.array(ids, pa.int64()), pa.array(places, pa.list_(pa.int32())), pa.array(chains, _CHAINS)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "places", "chains"])

    return read


_CHAINS = pa.list_(pa.struct([("source_id", pa.int64()), *[(c, pa.int32()) for c in ("a", "b", "source_a", "source_b")]]))


def _word_codes(words: Words) -> np.ndarray:
    """A 32-bit hash of every word."""
    at = np.arange(len(words.doc))
    return (words.ranges(at, at + 1) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _blocks(batches):
    """The words of each text in the ``blocks`` asked for, hashed."""
    for batch in by_bytes(batches, "text"):
        words = Words([_split(t) for t in texts_of(batch, "text")])
        codes, ids, at, parts = _word_codes(words), [], [], []
        for i, (doc_id, blocks) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("blocks").to_pylist())):
            own = codes[words.first[i] : words.first[i + 1]]
            ids += [doc_id] * len(blocks)
            at += blocks
            parts += [own[b * BLOCK_WORDS : (b + 1) * BLOCK_WORDS] for b in blocks]
        yield pa.record_batch({"source_id": pa.array(ids, pa.int64()), "block": pa.array(at, pa.int32()), "words": pa.array(parts, pa.list_(pa.int32()))})


def _agreeing(x: np.ndarray, y: np.ndarray) -> int:
    """How many words agree from the start, ending at the last place where two thirds of the words before it do."""
    n = min(len(x), len(y))
    balance = np.cumsum(np.where(x[:n] == y[:n], 1, -2))
    return int(balance.argmax()) + 1 if n and balance.max() > 0 else 0


def _equal_runs(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Runs of equal words at equal places: start in both, length."""
    turns = np.flatnonzero(np.diff(np.r_[False, x == y, False]))
    return np.stack([turns[::2], turns[::2], turns[1::2] - turns[::2]], 1)


def _with_gaps(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Runs of equal words where words were added or left out, aligned between word pairs that occur once in both."""
    pairs = [mix(z[:-1].astype(np.uint64) << np.uint64(32) ^ z[1:].astype(np.uint32).astype(np.uint64)) for z in (x, y)]
    once = []
    for p in pairs:
        value, first, n = np.unique(p, return_index=True, return_counts=True)
        once.append((value[n == 1], first[n == 1]))
    _, i, j = np.intersect1d(once[0][0], once[1][0], return_indices=True)
    i, j = once[0][1][i], once[1][1][j]
    chain = max(chain_matches(i, j, 2, 0.01), key=len, default=[]) if len(i) else []
    ends = np.array([(0, 0), *zip(i[chain], j[chain]), (len(x), len(y))], np.int64)
    # Between pairs at equal distance in both texts, all words are compared at once. The first pairs
    # stay, since ``passages_in`` also looks at the first run by itself.
    shifts = np.diff(ends[:, 0] - ends[:, 1]) != 0
    kept = np.r_[True, shifts[1:] | shifts[:-1], True]
    kept[:3] = True
    ends = ends[kept].tolist()
    runs = []
    for (a, c), (b, d) in zip(ends, ends[1:]):
        if b - a == d - c:
            runs.append(_equal_runs(x[a:b], y[c:d]) + [a, c, 0])
        elif b > a and d > c:
            matcher = SequenceMatcher(None, x[a:b].tolist(), y[c:d].tolist(), autojunk=False)
            runs.append(np.array(matcher.get_matching_blocks()[:-1], np.int64).reshape(-1, 3) + [a, c, 0])
    return np.concatenate([np.zeros((0, 3), np.int64), *runs])


def align(x: np.ndarray, y: np.ndarray, a: int, b: int, c: int, d: int) -> np.ndarray:
    """Align ``x[a:b]`` with ``y[c:d]``, extended on both sides while most words agree.

    Returns the runs of equal words in order: start in ``x``, start in ``y``, length.
    """
    back, on = _agreeing(x[:a][::-1], y[:c][::-1]), _agreeing(x[b:], y[d:])
    a, b, c, d = a - back, b + on, c - back, d + on
    runs = _equal_runs(x[a:b], y[c:d]) if b - a == d - c else np.zeros((0, 3), np.int64)
    if runs[:, 2].sum() < 0.9 * (b - a):
        runs = max(runs, _with_gaps(x[a:b], y[c:d]), key=lambda r: r[:, 2].sum())
    return runs + [a, c, 0]


def passages_in(runs: np.ndarray, min_words: int, min_identity: float) -> list[tuple[int, int, int, int, float]]:
    """The passages in an alignment: start and words in both texts, and the share of the longer one's words that match.

    An alignment is split where differing words outnumber equal ones by more
    than ``LONGEST_GAP``. Of a part that differs too much as a whole, the
    longest stretches that do not are taken. Ends that mostly differ are left
    out unless the passage needs them to be long enough.
    """
    if not len(runs):
        return []
    if len(runs) == 1:
        (i, j, n), = runs.tolist()
        return [(i, n, j, n, 1.0)] if n >= min_words else []
    i, j, n = runs.T
    gap = np.maximum(i[1:] - i[:-1], j[1:] - j[:-1]) - n[:-1]
    begin = np.r_[0, np.cumsum(n[:-1] + gap)]  # of each run, in words of the alignment
    end, equal = begin + n, np.r_[0, np.cumsum(n)]
    opens, closes = 2 * equal[:-1] - begin, 2 * equal[1:] - end  # equal words less differing ones
    cuts, peak = [0], 0
    for k, (low, high) in enumerate(zip(opens.tolist(), closes.tolist())):
        if closes[peak] - low > LONGEST_GAP:
            cuts += [peak + 1, k]
            peak = k
        elif high >= closes[peak]:
            peak = k
    cuts.append(len(n))

    def words(f: int, t: int) -> tuple[int, int]:
        return int(i[t - 1] + n[t - 1] - i[f]), int(j[t - 1] + n[t - 1] - j[f])

    todo, found = list(zip(cuts, cuts[1:])), []
    while todo:
        f, t = todo.pop()
        if f >= t or end[t - 1] - begin[f] < min_words:
            continue
        u, v = f, t
        if equal[t] - equal[f] < min_identity * max(words(f, t)):
            up, down = equal[f:t] - min_identity * begin[f:t], equal[f + 1 : t + 1] - min_identity * end[f:t]
            last = np.searchsorted(-np.maximum.accumulate(down[::-1])[::-1], -up, side="right") - 1
            first = int(np.argmax(end[f:t][last] - begin[f:t]))
            u, v = f + first, f + int(last[first]) + 1
            if end[v - 1] - begin[u] < min_words:
                continue
        stop = int(np.argmax(closes[u:v] - np.minimum.accumulate(opens[u:v])))
        core = u + int(np.argmin(opens[u : u + stop + 1])), u + stop + 1
        if words(*core)[0] >= min_words:
            u, v = core
        if words(u, v)[0] >= min_words:
            found.append((int(i[u]), words(u, v)[0], int(j[u]), words(u, v)[1], float(equal[v] - equal[u]) / max(words(u, v))))
        todo += [(f, u), (v, t)]
    return found


def _uncovered(n_words: int, seeds: np.ndarray, hashes: np.ndarray, places: np.ndarray, found, min_words: int) -> np.ndarray:
    """Seeds in runs of ``min_words`` whose seeds are all matched, though no passage found covers (nearly) the run."""
    known = np.isin(seeds, places)

    def marked(first, last):
        edge = np.zeros(n_words + 2, np.int64)
        np.add.at(edge, np.clip(first, 0, n_words), 1)
        np.add.at(edge, np.clip(last, 0, n_words) + 1, -1)
        return np.cumsum(edge)[:-1] > 0

    def around(at):  # the runs that hold a seed begin here
        return np.maximum(at + SEED_WORDS - min_words, 0), at

    covered = np.array([(first - NEARLY, first + n - min_words + NEARLY) for first, n in found], np.int64).reshape(-1, 2)
    starts = marked(*around(seeds[known])) & ~marked(*around(seeds[~known])) & ~marked(*covered.T)
    starts[max(n_words - min_words + 1, 0) :] = False
    before = np.r_[0, np.cumsum(starts)]
    first, last = around(seeds)
    return hashes[known & (before[last + 1] > before[first])]


def _aligned(min_words: int, min_identity: float):
    def read(batches):
        for batch in by_bytes(batches, "text"):
            words = Words([_split(t) for t in texts_of(batch, "text")])
            codes, (hashes, at), rows = _word_codes(words), seeds_of(words), []
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                begin, end = words.first[i], words.first[i + 1]
                x, parts, found = codes[begin:end], {}, []
                for part in batch.column("parts")[i].values or ():
                    parts.setdefault(part["chain"].as_py(), {})[part["block"].as_py()] = part["words"].values.to_numpy()
                for n, chain in enumerate(batch.column("chains")[i].as_py()):
                    blocks = parts[n]
                    start = min(blocks) * BLOCK_WORDS
                    y = np.concatenate([blocks[b] for b in sorted(blocks)])
                    low, high = max(chain["a"] - MARGIN, 0), chain["b"] + MARGIN
                    runs = align(x[low:high], y, chain["a"] - low, chain["b"] - low, chain["source_a"] - start, chain["source_b"] - start)
                    for a, m, c, k, same in passages_in(runs, min_words, min_identity):
                        found.append((a + low, m))
                        rows.append((doc_id, a + low, m, chain["source_id"], c + start, k, same, None))
                own = slice(*np.searchsorted(at, [begin, end]))
                places = batch.column("places")[i].values.to_numpy()
                left = _uncovered(len(x), at[own] - begin, hashes[own], places, found, min_words)
                rows += [(doc_id, *[None] * 6, int(seed)) for seed in left]
            columns = list(zip(*rows)) or [()] * 8
            kinds = [*[pa.int64()] * 6, pa.float64(), pa.int64()]
            names = [c.split()[0] for c in FOUND.split(", ")]
            yield pa.record_batch({n: pa.array(v, t) for n, v, t in zip(names, columns, kinds)})

    return read


def _runs(n: int):
    """The hash, document and place of all runs of ``n`` words that hold one of the seeds at ``places``."""

    def read(batches):
        for batch in by_bytes(batches, "text"):
            words = Words([_split(t) for t in texts_of(batch, "text")])
            starts = []
            for places, first, count in zip(batch.column("places"), words.first, words.counts):
                at = np.unique(places.values.to_numpy()[:, None] - np.arange(max(n - SEED_WORDS, 0) + 1))
                starts.append(first + at[(at >= 0) & (at + n <= count)])
            at = np.concatenate([*starts, np.zeros(0, np.int64)]).astype(np.int64)
            doc = words.doc[at]
            yield words.ranges(at, at + n).view(np.int64), batch.column("doc_id").to_numpy()[doc], (at - words.first[doc]).astype(np.int32)

    return read


def _held(texts: DataFrame, places_in, parts: int) -> DataFrame:
    """Places of what ``places_in`` finds in several ``texts``, each with the first place in the first document that has it."""
    return texts.mapInArrow(_packed(places_in, parts), PACKED).groupBy("part").applyInArrow(_held_by_several, HELD)


def _matches(held: DataFrame) -> DataFrame:
    return held.where("doc_id > source_id").drop("seed")


def _texts(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of the stored ``ids(doc_id)``."""
    few = ids.count() <= BROADCAST_IDS
    return rows.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")


def _passages(rows: DataFrame, matches: DataFrame, length: int, least: int, min_words: int, min_identity: float) -> DataFrame:
    """Passages along chains of at least so many matches of ``length`` words, and the seeds of runs left uncovered."""
    lists = matches.groupBy("doc_id").agg(F.collect_list(F.struct("source_id", "at", "source_at")).alias("matches"))
    linked = stored(lists.mapInArrow(_linked(length, least, min_words), LINKED), JOB)

    # The other texts come in blocks, each read once however many documents share it.
    chains = linked.select("doc_id", F.posexplode("chains").alias("chain", "c"))
    first, last = (F.greatest(c, F.lit(0)) for c in (F.col("c.source_a") - MARGIN, F.col("c.source_b") + MARGIN - 1))
    blocks = F.sequence(F.floor(first / BLOCK_WORDS), F.floor(last / BLOCK_WORDS)).cast("array<int>")
    chains = chains.select("doc_id", "chain", F.col("c.source_id").alias("source_id"), F.explode(blocks).alias("block"))
    wanted = stored(chains.groupBy("source_id").agg(F.collect_set("block").alias("blocks")).withColumnRenamed("source_id", "doc_id"), JOB)
    sources = _texts(rows, wanted.select("doc_id")).join(wanted, "doc_id")
    parts = stored(sources.mapInArrow(_blocks, "source_id long, block int, words array<int>"), JOB)
    parts = chains.join(parts, ["source_id", "block"]).groupBy("doc_id").agg(F.collect_list(F.struct("chain", "block", "words")).alias("parts"))
    texts = _texts(rows, linked.select("doc_id")).join(linked, "doc_id").join(parts, "doc_id", "left")
    return texts.mapInArrow(_aligned(min_words, min_identity), FOUND)


def _repeated_ids(rows: DataFrame) -> DataFrame | None:
    """Ids that occur in several ``rows(doc_id, text)``, with the text that sorts last; None if there are none."""
    ids = stored(rows.groupBy("doc_id").count().where("count > 1").select("doc_id"), JOB)
    return None if ids.isEmpty() else stored(_texts(rows, ids).groupBy("doc_id").agg(F.max("text").alias("text")), JOB)


def _rows(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), text.alias("text"))


def repeated_passages(docs: DataFrame, min_words: int = 50, min_identity: float = 0.75) -> DataFrame:
    """Passages of ``docs(doc_id, text)`` that an earlier document, by id, holds too.

    Returns ``doc_id, first_word, n_words, source_id, source_first_word,
    source_words, identity``, one row per passage of ``min_words`` or more and
    source. Words are separated by ASCII white space, and the case of A-Z does
    not matter. Changed passages can be missed if earlier documents than their
    source hold parts of them. A passage that a document holds
    several times is listed each time if an earlier document has it; repeats of
    a document's own text are not. Rows that repeat an id count as one, with the
    text that sorts last.
    """
    rows = _rows(docs)
    repeated = _repeated_ids(rows)
    if repeated is not None:
        rows = rows.join(repeated.select("doc_id"), "doc_id", "left_anti").unionByName(repeated)
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = n_bytes // GROUP_BYTES + 1
    seeds = stored(_held(rows, _seeds, parts), JOB)
    found = stored(_passages(rows, _matches(seeds), SEED_WORDS, LEAST_SEEDS, min_words, min_identity), JOB)

    uncovered = stored(found.where("uncovered is not null").select(F.col("uncovered").alias("seed")).distinct(), JOB)
    places = stored(seeds.join(uncovered, "seed").groupBy("doc_id").agg(F.collect_set("at").alias("places")), JOB)
    texts = _texts(rows, places.select("doc_id")).join(places, "doc_id")
    runs = _held(texts, _runs(min_words), parts)
    spans = found.select(F.col("doc_id").alias("found_id"), "first_word", "n_words").where("first_word is not null").distinct()
    inside = (
        (F.col("doc_id") == F.col("found_id"))
        & (F.col("first_word") <= F.col("at"))
        & (F.col("first_word") + F.col("n_words") >= F.col("at") + min_words)
    )
    more = _passages(rows, _matches(runs).join(spans, inside, "left_anti"), min_words, 1, min_words, min_identity)
    return found.unionByName(more).where("first_word is not null").drop("uncovered").distinct()


def remove_repeated_passages(docs: DataFrame, min_words: int = 50, min_identity: float = 0.75) -> DataFrame:
    """``docs`` without passages that an earlier document holds, with the same columns.

    Documents of which nothing is left go; those without words stay. Of rows
    that repeat an id with different texts, the text that sorts last is cut.
    """
    found = repeated_passages(docs, min_words, min_identity)
    spans = found.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "n_words")).alias("spans"))
    repeated = _repeated_ids(_rows(docs))
    if repeated is None:
        spans = spans.withColumn("code", F.lit(None).cast("long"))
    else:
        spans = spans.join(repeated.select("doc_id", F.xxhash64("text").alias("code")), "doc_id", "left")
    spans = stored(spans, JOB)
    text_at, schema = docs.columns.index("text"), docs.schema

    def cut(batches):
        for batch in by_bytes(batches, text_at):
            texts, keep = batch.column(text_at).to_pylist(), []
            for i, found in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                if found and texts[i]:
                    raw = texts[i].encode()
                    hit = np.zeros(len(raw.split()), bool)
                    for s in found:
                        hit[s["first_word"] : s["first_word"] + s["n_words"]] = True
                    texts[i] = without_words(raw, hit).decode("utf-8", "replace")
                    keep.append(not hit.all())
                else:
                    keep.append(True)
            columns = batch.columns[:-1]
            columns[text_at] = pa.array(texts, columns[text_at].type)
            yield pa.RecordBatch.from_arrays(columns, names=schema.names).filter(pa.array(keep, pa.bool_()))

    read = spans["code"].isNull() | (spans["code"] == F.xxhash64(docs["text"].cast("binary")))
    joined = docs.join(spans, (docs["doc_id"] == spans["doc_id"]) & read, "left")
    joined = joined.select(*[docs[c] for c in docs.columns], spans["spans"])
    # Numbered, since the documents may have a column of any name.
    return joined.toDF(*map(str, range(len(schema) + 1))).mapInArrow(cut, schema)
