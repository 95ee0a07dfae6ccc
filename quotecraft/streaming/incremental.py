"""Incremental refresh of the customer table from batches of quote records.

Records are taken in received_at order in batches. Each batch:

1. drops copies within the batch and records already stored by earlier
   batches (equal (customer_ID, shopping_pt) means a copy);
2. stores its new records as the batch's own folder of the distinct history;
3. merges the customers it touches: option-level counts add up, and the last
   quote is whichever of the stored and the new records has the highest
   shopping_pt, so a late, older record changes counts but never the latest
   combination;
4. writes the merged rows of those customers to the keyed table and marks the
   batch done.

Every write of a batch replaces that batch's folders, and a batch is only
skipped when its done marker exists, so a stop at any point followed by a
restart never counts a batch twice. Each run takes the records that no done
batch has stored, however late they arrived, and cuts them into new batches at
approximate quantiles of received_at.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotecraft.operators.cleaning import clean_history
from quotecraft.operators.history import customer_table
from quotecraft.sources.tables import QUOTE_SCHEMA
from quotecraft.spec import DEFAULT_SPEC, KEY, ORDER, QuoteSpec
from quotecraft.streaming.changelog import BATCH, PARTS, read_current, write_changes

SPEC = DEFAULT_SPEC
#: The distinct history is stored by hashed customer, so that a batch is compared with its own customers' buckets.
BUCKET, HISTORY_BUCKETS = "bucket", 64


def batch_bounds(df: DataFrame, batches: int, relative_error: float = 0.001) -> list[float]:
    """received_at bounds (microseconds) that cut ``df`` into ``batches`` of about equal size."""
    probs = [i / batches for i in range(1, batches)]
    return df.select(F.unix_micros("received_at").alias("_ts")).approxQuantile("_ts", probs, relative_error) if probs else []


def received_batches(df: DataFrame, bounds: list[float]) -> list[DataFrame]:
    """Cut ``df`` into consecutive received_at ranges at ``bounds``.

    The bounds are compared as timestamps, so that files in order of arrival are read only for their own range.
    """
    ts = F.col("received_at")
    parts, lower = [], None
    for b in [*[F.timestamp_micros(F.lit(int(b))) for b in bounds], None]:
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (ts > lower)
        if b is not None:
            cond = cond & (ts <= b)
        parts.append(df.where(cond))
        lower = b
    return parts


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        return spark.read.text(path).count() > 0
    except AnalysisException:
        return False


def next_batch(spark: SparkSession, state_dir: str) -> int:
    """The number after the last done batch."""
    try:
        last = spark.read.text(f"{state_dir}/done").agg(F.max(BATCH)).first()[0]
    except AnalysisException:
        return 0
    return 0 if last is None else int(last) + 1


def with_bucket(records: DataFrame) -> DataFrame:
    return records.withColumn(BUCKET, F.pmod(F.xxhash64(KEY), F.lit(HISTORY_BUCKETS)).cast("int"))


def touched_buckets(records: DataFrame) -> list[int]:
    """The buckets of the customers among ``records``."""
    return [r[0] for r in with_bucket(records).select(BUCKET).distinct().collect()]


def not_stored(
    spark: SparkSession, records: DataFrame, state_dir: str, before: int, buckets: list[int] | None = None
) -> DataFrame:
    """The ``records`` whose customer and position no batch before ``before`` has stored.

    Only ``buckets`` are read, which must hold those of the records; without them the records are read for theirs.
    """
    if before == 0:
        return records
    keys = T.StructType(
        [T.StructField(KEY, T.LongType()), T.StructField(ORDER, T.IntegerType())]
        + [T.StructField(BATCH, T.LongType()), T.StructField(BUCKET, T.IntegerType())]
    )
    touched = touched_buckets(records) if buckets is None else buckets
    records = with_bucket(records)
    try:
        stored = spark.read.schema(keys).parquet(f"{state_dir}/history").where((F.col(BATCH) < before) & F.col(BUCKET).isin(touched))
    except AnalysisException:
        return records.drop(BUCKET)
    return records.join(stored.select(KEY, ORDER, BUCKET), [KEY, ORDER, BUCKET], "left_anti").drop(BUCKET)


def customer_schema(spark: SparkSession, spec: QuoteSpec = SPEC) -> T.StructType:
    empty = spark.createDataFrame([], QUOTE_SCHEMA)
    return customer_table(clean_history(empty, 5), spec).schema


def apply_batch(
    spark: SparkSession,
    batch: DataFrame,
    state_dir: str,
    batch_id: int,
    car_value_fill: int,
    spec: QuoteSpec = SPEC,
    parts: int = PARTS,
    buckets: list[int] | None = None,
) -> bool:
    """Merge one batch into the stored table; False when the batch was already done.

    ``buckets``, if known, are all that the batch's customers are in.
    """
    done = f"{state_dir}/done/{BATCH}={batch_id}"
    if _exists(spark, done):
        return False
    history_dir, table_dir = f"{state_dir}/history", f"{state_dir}/table"
    schema = customer_schema(spark, spec)
    cleaned = clean_history(batch, car_value_fill)
    new = not_stored(spark, cleaned, state_dir, batch_id, buckets)
    with_bucket(new).write.mode("overwrite").partitionBy(BUCKET).parquet(f"{history_dir}/{BATCH}={batch_id}")
    new = spark.read.schema(cleaned.schema).parquet(f"{history_dir}/{BATCH}={batch_id}").select(*cleaned.columns)
    # On a replay the batch's own earlier output is ignored: only earlier batches are merged.
    previous = read_current(spark, table_dir, [KEY], schema, batch_id, parts)
    merged = merge_customers(previous, customer_table(new, spec), spec)
    write_changes(merged, table_dir, [KEY], schema, batch_id, parts)
    spark.createDataFrame([("done",)], "value string").write.mode("overwrite").text(done)
    return True


def merge_customers(previous: DataFrame, delta: DataFrame, spec: QuoteSpec = SPEC) -> DataFrame:
    """The customers of ``delta``, with their ``previous`` counts added and the last quote of the highest position.

    Both tables have one row per customer. A row without a position has no last quote.
    """
    both = delta.alias("new").join(previous.alias("old"), spec.key, "left")
    new_is_last = F.col(f"old.{spec.order}").isNull() | (F.col(f"new.{spec.order}") >= F.col(f"old.{spec.order}"))

    def merged(column: str) -> F.Column:
        new, old = F.col(f"new.{column}"), F.col(f"old.{column}")
        return new + F.coalesce(old, F.lit(0)) if column in spec.counts else F.when(new_is_last, new).otherwise(old)

    return both.select(spec.key, *[merged(c).alias(c) for c in delta.columns if c != spec.key])


def refresh_customer_table(
    spark: SparkSession,
    records: DataFrame,
    state_dir: str,
    batches: int = 4,
    car_value_fill: int = 5,
    stop_after: int | None = None,
) -> DataFrame:
    """Apply the ``records`` not applied yet in ``batches`` received_at batches; return the table.

    ``car_value_fill`` is the value for missing or invalid car values (5, the
    usual mode, by default). ``stop_after`` ends the run after that many newly
    applied batches, as a stop would.
    """
    first = next_batch(spark, state_dir)
    fresh = not_stored(spark, records, state_dir, first)
    buckets = touched_buckets(fresh)
    if buckets:
        parts = received_batches(fresh, batch_bounds(fresh, batches))
        for i, part in enumerate(parts[:stop_after], first):
            apply_batch(spark, part, state_dir, i, car_value_fill, buckets=buckets)
    return read_current(spark, f"{state_dir}/table", [KEY], customer_schema(spark))
