"""Re-quote customers on the stream whenever a new quote of theirs arrives.

Arriving records are cleaned as in batch (previous-policy gaps to 0,
car value coded and filled), copies are dropped with streaming
deduplication, and a stateful aggregation keeps each customer's row: the
latest quote's attributes and the option-level counts over all quotes. Every
micro-batch emits the customers it touched; ``score`` turns those rows into
quotes (imputing the risk class and applying saved option and cost models,
for instance) and the quotes are upserted through a change log keyed by
customer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quotecraft.operators.cleaning import clean_history
from quotecraft.operators.history import customer_table
from quotecraft.spec import DEFAULT_SPEC, KEY, OPTIONS
from quotecraft.streaming.changelog import read_current, upsert_sink
from quotecraft.streaming.jobs import quote_stream

QUOTE_OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.LongType()),
        *[T.StructField(o, T.IntegerType()) for o in OPTIONS],
        T.StructField("cost", T.DoubleType()),
    ]
)


def start_scoring(
    spark: SparkSession,
    landing_dir: str,
    log_dir: str,
    checkpoint_dir: str,
    score: Callable[[DataFrame], DataFrame],
    car_value_fill: int,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain each customer's row from the stream and re-quote the customers of every micro-batch."""
    customers = customer_table(clean_history(quote_stream(spark, landing_dir), car_value_fill), DEFAULT_SPEC)

    store = upsert_sink(log_dir, [KEY], QUOTE_OUTPUT_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        store(score(batch), batch_id)

    writer = (
        customers.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(sink)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_quotes_table(spark: SparkSession, log_dir: str) -> DataFrame:
    """Each customer's latest quote."""
    return read_current(spark, log_dir, [KEY], QUOTE_OUTPUT_SCHEMA)

