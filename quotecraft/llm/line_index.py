"""Lines that many documents share, counted so that documents can come and go.

The index counts for each line, told apart by a 64-bit hash, how many documents
hold it. Documents are added and removed in batches; removing what was added
restores the earlier counts, so a line comes back once few documents are left
that hold it.

Cuckoo filters, sharded by hash, hold the lines that are common. They are small
enough for every task, so documents are cleaned without sending their lines
anywhere. The exact counts decide which lines enter and leave the filters, and
name the few rare lines that a filter takes for common ones.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecraft.llm.text import by_bytes, texts_of
from quotecraft.session import stored

#: Cells in a bucket of a filter. A cell holds 32 bits of a line's hash, or 0.
CELLS = 4
#: Buckets of a shard at most; more lines make more shards.
SHARD_BUCKETS = 1 << 18
#: Share of the cells that may be taken before the filters are laid out anew, larger.
FULL = 0.8
#: Bytes of filters that may be sent to every task. Beyond it, lines are looked up by a join.
BROADCAST_BYTES = 64 << 20
FILTERS = "shard int, buckets long, held long, cells binary"
JOB = "line_index"


class CuckooFilter:
    """A set of 64-bit hashes in buckets of short fingerprints; each hash has two buckets."""

    def __init__(self, buckets: int, cells: np.ndarray | None = None):
        self.cells = np.zeros((buckets, CELLS), np.uint32) if cells is None else cells.reshape(buckets, CELLS).copy()
        self._random = random.Random(0)

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The fingerprint and the two buckets of each hash."""
        keys = keys.astype(np.uint64)
        mark = np.maximum((keys >> np.uint64(24)).astype(np.uint32), np.uint32(1))
        one = (keys & np.uint64(len(self.cells) - 1)).astype(np.int64)
        return mark, one, self._other(mark, one)

    def _other(self, mark, bucket):
        return bucket ^ ((np.uint64(0x9E3779B1) * np.uint64(mark) >> np.uint64(7)).astype(np.int64) & (len(self.cells) - 1))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether each hash may be in the set; those in it always are."""
        mark, one, two = self.places(keys)
        return ((self.cells[one] == mark[:, None]) | (self.cells[two] == mark[:, None])).any(1)

    def add(self, keys: np.ndarray) -> bool:
        """Add new hashes; False when there is no room, after which the filter must be built anew."""
        for mark, *buckets in zip(*self.places(keys)):
            for _ in range(500):
                free = [(b, c) for b in buckets for c in np.flatnonzero(self.cells[b] == 0)[:1]]
                if free:
                    self.cells[free[0]] = mark
                    break
                place = self._random.choice(buckets), self._random.randrange(CELLS)
                mark, self.cells[place] = self.cells[place], mark
                buckets = [int(self._other(mark, np.int64(place[0])))]
            else:
                return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        """Remove hashes that were added."""
        for mark, *buckets in zip(*self.places(keys)):
            b, c = next((b, c) for b in buckets for c in np.flatnonzero(self.cells[b] == mark)[:1])
            self.cells[b, c] = 0


class Shards:
    """The filters of all shards as one set, less the ``mistaken`` hashes that they hold by coincidence."""

    def __init__(self, rows, mistaken=()):
        rows = sorted(rows, key=lambda r: r.shard)
        self.cells = np.stack([np.frombuffer(r.cells, np.uint32) for r in rows]) if rows else np.zeros((0, 0), np.uint32)
        self.mistaken = np.array(sorted(mistaken), np.int64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        shard = shard_of(keys, len(self.cells))
        for i, cells in enumerate(self.cells):
            at = np.flatnonzero(shard == i)
            found[at] = CuckooFilter(len(cells) // CELLS, cells).holds(keys[at])
        return found & ~np.isin(keys, self.mistaken)


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each hash, from its highest bits; ``shards`` is a power of two."""
    return (keys.view(np.uint64) >> np.uint64(32)) * np.uint64(max(shards, 1)) >> np.uint64(32)


def lines_of(text: bytes, min_chars: int) -> tuple[list[bytes], list[int]]:
    """The lines of a text, and a hash of each without the white space around it and the case of A-Z.

    Lines of fewer than ``min_chars`` characters have the hash 0.
    """
    keys = []
    for line in text.lower().split(b"\n"):
        line = line.strip()
        short = len(line) < min_chars or (min_chars > 1 and len(line.decode("utf-8", "replace")) < min_chars)
        keys.append(0 if short else xxhash.xxh3_64_intdigest(line) or 1)
    return text.split(b"\n"), keys


def _documents_by_line(min_chars: int, id_column: str | None = None):
    """Each document's distinct lines: with its id, or added up per batch."""

    def read(batches):
        for batch in by_bytes(batches, "text"):
            keys = [np.unique(np.array(lines_of(t, min_chars)[1], np.uint64)).view(np.int64) for t in texts_of(batch, "text")]
            if id_column:
                ids = batch.column(id_column).take(pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys])))
                rows = pa.record_batch({"id": ids, "key": np.concatenate(keys)})
                yield rows.filter(pa.array(np.concatenate(keys) != 0))
            elif keys:
                key, n = np.unique(np.concatenate(keys), return_counts=True)
                yield pa.record_batch({"key": key[key != 0], "n": n[key != 0].astype(np.int64)})

    return read


def _without(held: Shards | None, min_chars: int):
    """Drop the lines that ``held`` has, or those in the column ``common`` of each row."""

    def read(batches):
        for batch in by_bytes(batches, "text"):
            lines, keys = zip(*[lines_of(t, min_chars) for t in texts_of(batch, "text")])
            counts = [len(k) for k in keys]
            flat = np.array([k for found in keys for k in found], np.uint64).view(np.int64)
            if held:
                common = held.holds(flat)
            else:
                listed = batch.column("common").to_pylist()
                common = np.array([k in own for found, own in zip(np.split(flat, np.cumsum(counts)[:-1]), map(set, (x or () for x in listed))) for k in found.tolist()], bool)
            common &= flat != 0
            parts = np.split(common, np.cumsum(counts)[:-1])
            texts = [b"\n".join([x for x, gone in zip(own, part.tolist()) if not gone]) if part.any() else b"\n".join(own) for own, part in zip(lines, parts)]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "text": pa.array(texts, pa.binary()).cast(pa.string()),
                    "n_lines": np.array(counts, np.int64),
                    "n_dropped": np.array([p.sum() for p in parts], np.int64),
                }
            )

    return read


def _updated_filter(turned: pa.Table, old: pa.Table) -> pa.Table:
    """A shard's filter after lines became common or rare; without cells if it had no room."""
    (row,) = old.to_pylist()
    cells = None if row["cells"] is None else np.frombuffer(row["cells"], np.uint32)
    new = CuckooFilter(row["buckets"], cells)
    keys, common = turned.column("key").to_numpy(), turned.column("common").to_numpy().astype(bool)
    new.remove(keys[~common])
    fits = new.add(keys[common])
    row |= {"held": row["held"] + int(common.sum()) - int((~common).sum()), "cells": new.cells.tobytes() if fits else None}
    return pa.Table.from_pylist([row], old.schema)


class LineIndex:
    """The number of documents that hold each line, kept in ``folder``.

    A line is common when ``min_documents`` or more hold it. Lines of fewer than
    ``min_chars`` characters are never common. Each update writes a batch of its
    own; one that was stopped before its end is written again by the next.
    """

    def __init__(self, spark: SparkSession, folder: str, min_documents: int = 10, min_chars: int = 1):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.min_documents, self.min_chars = min_documents, min_chars

    def add(self, docs: DataFrame) -> None:
        """Count the lines of new rows ``docs(text)``. Each row counts as a document."""
        self._update(docs, 1)

    def remove(self, docs: DataFrame) -> None:
        """Take rows out that were added before, given with the same texts."""
        self._update(docs, -1)

    def counts(self, batches: int | None = None) -> DataFrame:
        """``key, n``: how many documents hold each line, after the first ``batches`` updates or all."""
        batches = self._batches() if batches is None else batches
        if not batches:
            return self.spark.createDataFrame([], "key long, n long")
        changes = self._changes(*range(batches))
        return changes if batches == 1 else changes.groupBy("key").agg(F.sum("n").alias("n")).where("n > 0")

    def clean(self, docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
        """``doc_id, text, n_lines, n_dropped`` for each row of ``docs(doc_id, text)``, without its common lines.

        A null text is one empty line. Rows that repeat an id are cleaned each.
        """
        rows = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary"))
        kind = dict(rows.dtypes)["doc_id"]
        schema = f"doc_id {kind}, text string, n_lines long, n_dropped long"
        filters, most = self._filters(self._batches()), broadcast_bytes // 8
        if (filters.agg(F.sum(F.length("cells"))).first()[0] or 0) <= broadcast_bytes:
            held = Shards(filters.collect())
            mistaken = self._mistaken(held).limit(most + 1).collect()
            if len(mistaken) <= most:
                return rows.mapInArrow(_without(Shards(filters.collect(), [r.key for r in mistaken]), self.min_chars), schema)
        keys = rows.mapInArrow(_documents_by_line(self.min_chars, "doc_id"), f"id {kind}, key long")
        found = keys.join(self._common(), "key").groupBy("id").agg(F.collect_set("key").alias("common"))
        return rows.join(found, rows["doc_id"] == found["id"], "left").drop("id").mapInArrow(_without(None, self.min_chars), schema)

    def _common(self, batches: int | None = None) -> DataFrame:
        return self.counts(batches).where(F.col("n") >= self.min_documents).select("key")

    def _mistaken(self, held: Shards) -> DataFrame:
        """Lines that are not common but look like it to the filters."""

        def read(batches):
            for batch in batches:
                yield batch.filter(pa.array(held.holds(batch.column("key").to_numpy())))

        return self.counts().where(F.col("n") < self.min_documents).select("key").mapInArrow(read, "key long")

    def _batches(self) -> int:
        """How many updates are complete."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/filters/*/_SUCCESS")
        return len(path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path) or [])

    def _changes(self, *batches: int) -> DataFrame:
        return self.spark.read.schema("key long, n long").parquet(*[f"{self.folder}/changes/{b}" for b in batches])

    def _filters(self, batches: int) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], FILTERS)
        return self.spark.read.schema(FILTERS).parquet(f"{self.folder}/filters/{batches - 1}")

    def _update(self, docs: DataFrame, sign: int) -> None:
        batch = self._batches()
        keys = docs.select(F.col("text").cast("binary")).mapInArrow(_documents_by_line(self.min_chars), "key long, n long")
        change = keys.groupBy("key").agg((sign * F.sum("n")).alias("n"))
        change.write.mode("overwrite").parquet(f"{self.folder}/changes/{batch}")
        if not batch:
            return self._lay_out(batch)
        before = self.counts(batch).withColumnRenamed("n", "before")
        change = self._changes(batch).join(before, "key", "left").na.fill(0, ["before"])
        common = F.col("before") + F.col("n") >= self.min_documents
        turned = stored(change.where(common != (F.col("before") >= self.min_documents)).select("key", common.alias("common")), JOB)
        old = self._filters(batch)
        held, cells = old.agg(F.sum("held"), F.sum(F.col("buckets") * CELLS)).first()
        if held + turned.where("common").count() > FULL * cells or not self._write_filters(batch, turned, old):
            self._lay_out(batch)

    def _lay_out(self, batch: int) -> None:
        """Filters of a new size from the exact counts, at most half full."""
        common = stored(self._common(batch + 1).withColumn("common", F.lit(True)), JOB)
        buckets = 1 << max(4, math.ceil(math.log2(common.count() * 2 / CELLS + 1)))
        while True:
            shards = max(1, buckets // SHARD_BUCKETS)
            empty = self.spark.createDataFrame([(i, buckets // shards, 0, None) for i in range(shards)], FILTERS)
            if self._write_filters(batch, common, empty):
                return
            buckets *= 2

    def _write_filters(self, batch: int, turned: DataFrame, old: DataFrame) -> bool:
        """Store the ``old`` filters with the lines that turned common or rare; False if one had no room."""
        shards = old.count()
        high = F.shiftrightunsigned("key", 32)
        turned = turned.withColumn("shard", F.shiftright(high * shards, 32).cast("int"))
        new = stored(turned.groupBy("shard").cogroup(old.groupBy("shard")).applyInArrow(_updated_filter, FILTERS), JOB)
        if not new.where("cells is null").isEmpty():
            return False
        new.write.mode("overwrite").parquet(f"{self.folder}/filters/{batch}")
        return True
