"""Keyed tables of micro-batches: newest row per key, reads as of a batch, replays, stops, level storage."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quotecraft.streaming.changelog import read_current, upsert_sink, write_changes

SCHEMA = "k long, v int"


def _batches(seed: int = 5, n: int = 13):
    rng = random.Random(seed)
    return [[(rng.randint(1, 40), rng.randint(0, 1000)) for _ in range(rng.randint(1, 15))] for _ in range(n)]


def _expected(batches, upto=None):
    table = {}
    for i, rows in enumerate(batches):
        if upto is not None and i > upto:
            break
        batch = {}
        for k, v in rows:
            batch[k] = v
        table.update(batch)
    return table


def test_newest_row_per_key_with_compaction(spark, tmp_path):
    from pyspark.sql import types as T

    log = str(tmp_path / "log")
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.IntegerType())])
    sink = upsert_sink(log, ["k"], schema, parts=8)
    batches = _batches()
    for i, rows in enumerate(batches):
        # one row per key within a batch, as a keyed aggregate emits
        dedup = list({k: (k, v) for k, v in rows}.values())
        sink(spark.createDataFrame(dedup, SCHEMA), i)
    got = {r["k"]: r["v"] for r in read_current(spark, log, ["k"], schema, parts=8).collect()}
    assert got == _expected(batches)
    as_of = {r["k"]: r["v"] for r in read_current(spark, log, ["k"], schema, before=6, parts=8).collect()}
    assert as_of == _expected(batches, upto=5)


def test_replayed_batch_replaces_its_rows(spark, tmp_path):
    from pyspark.sql import types as T

    log = str(tmp_path / "log")
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.IntegerType())])
    for batch, rows in [(0, [(1, 10), (2, 20)]), (1, [(1, 11)]), (1, [(1, 12), (3, 30)]), (2, [(2, 21)])]:
        write_changes(spark.createDataFrame(rows, SCHEMA), log, ["k"], schema, batch)
    got = {r["k"]: r["v"] for r in read_current(spark, log, ["k"], schema).collect()}
    assert got == {1: 12, 2: 21, 3: 30}


def _bytes(folder) -> int:
    return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())


def test_storage_stays_level_and_a_stop_loses_nothing(spark, tmp_path):
    """Batches rewrite the same keys; some are stopped after their changes or in the middle of a base."""
    from pyspark.sql import types as T

    table = tmp_path / "table"
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.IntegerType())])
    sizes, parts = [], 3
    for i in range(24):
        rows = spark.range(0, 300, 1, 1).where(f"id % 5 = {i % 5}").select(F.col("id").alias("k"), F.lit(i).alias("v"))
        write_changes(rows, str(table), ["k"], schema, i, parts)
        if i % 4 == 3:
            # As if the run had stopped while it wrote the base: the batch is run again.
            base = table / f"base/{i % parts}/{i // parts % 2}"
            (base / "_SUCCESS").unlink()
            want = {k: max(j for j in range(i + 1) if j % 5 == k % 5) for k in range(300) if k % 5 <= i}
            assert {r.k: r.v for r in read_current(spark, str(table), ["k"], schema, parts=parts).collect()} == want
            write_changes(rows, str(table), ["k"], schema, i, parts)
        sizes.append(_bytes(table))
    got = {r.k: r.v for r in read_current(spark, str(table), ["k"], schema, parts=parts).collect()}
    assert got == {k: max(j for j in range(24) if j % 5 == k % 5) for k in range(300)}
    assert max(sizes[12:]) < 1.1 * max(sizes[6:12])


def test_incremental_refresh_with_frequent_compaction(spark, sf001, tmp_path):
    from quotecraft.plans import preparation
    from quotecraft.sources.tables import read_quotes
    from quotecraft.streaming import incremental

    state = str(tmp_path / "refresh")
    records = read_quotes(spark, sf001, "train")
    bounds = incremental.batch_bounds(records, 6)
    for i, part in enumerate(incremental.received_batches(records, bounds)):
        incremental.apply_batch(spark, part, state, i, 5, parts=2)
    table = read_current(spark, f"{state}/table", ["customer_ID"], incremental.customer_schema(spark), parts=2)
    built = preparation.build_customer_table(spark, sf001).where("dataset = 'train'").drop("dataset")
    # quotes_train's car_value mode is 5 here, so the fixed fill gives the same rows
    assert table.exceptAll(built).count() == 0 and built.exceptAll(table).count() == 0


def test_incremental_refresh_takes_records_that_come_after_earlier_runs(spark, sf001, tmp_path):
    from quotecraft.plans import preparation
    from quotecraft.sources.tables import read_quotes
    from quotecraft.streaming.incremental import refresh_customer_table

    state = str(tmp_path / "refresh")
    records = read_quotes(spark, sf001, "train")
    refresh_customer_table(spark, records.where("customer_ID % 2 = 0"), state, batches=2)
    refresh_customer_table(spark, records, state, batches=3, stop_after=1)
    table = refresh_customer_table(spark, records, state, batches=2)
    built = preparation.build_customer_table(spark, sf001).where("dataset = 'train'").drop("dataset")
    assert table.exceptAll(built).count() == 0 and built.exceptAll(table).count() == 0
    assert refresh_customer_table(spark, records, state).count() == built.count()
