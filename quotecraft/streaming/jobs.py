"""Structured Streaming jobs over quote records arriving as files.

Quote files land in a folder; each job reads them with the declared schema
as a stream, keeps its progress and operator state in a checkpoint folder,
and resumes where it stopped. Re-delivered copies are dropped by streaming
deduplication on (customer_ID, shopping_pt), whose state remembers every key
already seen, so a copy arriving in a later micro-batch is still dropped.

* ``start_ingest`` appends each new distinct record to a Parquet table
  through the file sink, whose commit log makes every batch land exactly once.
* ``start_latest_quote`` and ``start_option_counts`` maintain per-customer
  tables with stateful aggregations (``max_by`` on shopping_pt, conditional
  counts); changed customers are upserted through a change log.
* ``start_hourly_by_state`` counts records in hourly event-time windows,
  with a watermark one day behind so state for closed hours is dropped, and
  sets records more than a day late aside in their own table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quotecraft.operators.history import level_count_aggs
from quotecraft.sources.tables import QUOTE_SCHEMA
from quotecraft.spec import KEY, OPTION_LEVELS, OPTIONS, ORDER, count_columns
from quotecraft.streaming.changelog import read_current, upsert_sink

LATE_SECONDS = 86400


def quote_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Quote records as a stream of the files arriving in ``landing_dir``."""
    reader = spark.readStream.schema(QUOTE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def distinct_records(stream: DataFrame) -> DataFrame:
    """Drop re-delivered copies across micro-batches (equal keys are copies)."""
    return stream.dropDuplicates([KEY, ORDER])


# ----------------------------------------------------------------- ingest


def start_ingest(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Append every distinct quote record once to the Parquet table at ``table_dir``."""
    stream = distinct_records(quote_stream(spark, landing_dir))
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", table_dir)
    )
    return _trigger(writer, available_now).start()


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested table; only files committed by the stream are visible."""
    return spark.read.schema(QUOTE_SCHEMA).parquet(table_dir)


# ------------------------------------------------------- per-customer tables


def start_latest_quote(
    spark: SparkSession, landing_dir: str, log_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keep each customer's record with the highest shopping_pt; late lower ones change nothing."""
    stream = quote_stream(spark, landing_dir)
    others = [c for c in QUOTE_SCHEMA.fieldNames() if c != KEY]
    latest = stream.groupBy(KEY).agg(F.max_by(F.struct(*others), F.col(ORDER)).alias("_r"))
    rows = latest.select(KEY, *[F.col(f"_r.{c}").alias(c) for c in others])
    writer = (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert_sink(log_dir, [KEY], QUOTE_SCHEMA))
    )
    return _trigger(writer, available_now).start()


def read_latest_quote(spark: SparkSession, log_dir: str) -> DataFrame:
    return read_current(spark, log_dir, [KEY], QUOTE_SCHEMA)


OPTION_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.LongType()),
        T.StructField("n_quotes", T.LongType()),
        T.StructField("last_shopping_pt", T.IntegerType()),
        *[T.StructField(o, T.IntegerType()) for o in OPTIONS],
        T.StructField("cost", T.IntegerType()),
        *[T.StructField(c, T.LongType()) for c in count_columns()],
    ]
)


def start_option_counts(
    spark: SparkSession, landing_dir: str, log_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Per customer: distinct quotes, latest position and combination, and option-level counts."""
    stream = distinct_records(quote_stream(spark, landing_dir))
    agg = stream.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.max(ORDER).alias("last_shopping_pt"),
        F.max_by(F.struct(*OPTIONS, "cost"), F.col(ORDER)).alias("_last"),
        *level_count_aggs(OPTION_LEVELS),
    )
    rows = agg.select(
        KEY,
        "n_quotes",
        "last_shopping_pt",
        *[F.col(f"_last.{o}").alias(o) for o in OPTIONS],
        F.col("_last.cost").alias("cost"),
        *count_columns(),
    )
    writer = (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert_sink(log_dir, [KEY], OPTION_COUNTS_SCHEMA))
    )
    return _trigger(writer, available_now).start()


def read_option_counts(spark: SparkSession, log_dir: str) -> DataFrame:
    return read_current(spark, log_dir, [KEY], OPTION_COUNTS_SCHEMA)


# ------------------------------------------------------------ hourly windows

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("quotes", T.LongType()),
    ]
)


def lag_seconds() -> F.Column:
    return (F.unix_micros("received_at") - F.unix_micros("quoted_at")) / F.lit(1_000_000)


def start_hourly_by_state(
    spark: SparkSession,
    landing_dir: str,
    log_dir: str,
    late_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Count distinct records per state and event-time hour; records over a day late go to ``late_dir``.

    Returns the counting query and the query writing the late records.
    """
    stream = quote_stream(spark, landing_dir)
    too_late = lag_seconds() > F.lit(LATE_SECONDS)
    late_writer = (
        stream.where(too_late)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint_dir}/late")
        .option("path", late_dir)
    )
    counted = (
        stream.where(~too_late)
        .withWatermark("quoted_at", "25 hours")
        .dropDuplicates([KEY, ORDER, "quoted_at"])
        .groupBy("state", F.window("quoted_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("quotes"))
        .select("state", F.col("window.start").alias("window_start"), "quotes")
    )
    count_writer = (
        counted.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint_dir}/counts")
        .foreachBatch(upsert_sink(log_dir, ["state", "window_start"], HOURLY_SCHEMA))
    )
    return [_trigger(count_writer, available_now).start(), _trigger(late_writer, available_now).start()]


def read_hourly_by_state(spark: SparkSession, log_dir: str) -> DataFrame:
    return read_current(spark, log_dir, ["state", "window_start"], HOURLY_SCHEMA)


def await_all(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for trigger-once style queries to finish; re-raise a failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
