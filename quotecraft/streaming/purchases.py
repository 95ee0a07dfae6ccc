"""Match purchases with the quote the customer held when buying, as both arrive.

Quotes and purchases are two streams, and either may run ahead. A join of the
streams remembers both sides and gives every pair of a purchase and an earlier
quote once both have arrived. The stored table keeps the latest-made quote of
each pair's customer, so a quote that arrives late revises the match, and copies
change nothing.

Neither side can be forgotten: a purchase may follow its quote by any time, and the
other way round. The join's state therefore grows with the streams; keep it in
RocksDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quotecraft.sources.tables import PURCHASE_SCHEMA
from quotecraft.spec import KEY, OPTIONS, ORDER
from quotecraft.streaming.changelog import read_current, write_changes
from quotecraft.streaming.jobs import quote_stream

MATCH_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.LongType()),
        T.StructField("purchased_at", T.TimestampType()),
        T.StructField(ORDER, T.IntegerType()),
        T.StructField("quoted_at", T.TimestampType()),
        T.StructField("options_changed", T.IntegerType()),
        T.StructField("cost_change", T.IntegerType()),
    ]
)
LATEST = ("quoted_at", ORDER)
# A customer's quotes are dealt over this many join keys, so one customer's do not land in one task.
SLICES = 8


def matched(purchases: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each purchase with every quote of the customer made by then, and once without a quote."""
    differ = sum(F.when(F.col(f"bought_{o}").eqNullSafe(F.col(o)), 0).otherwise(1) for o in OPTIONS)
    bought = purchases.select(KEY, "purchased_at", *[F.col(c).alias(f"bought_{c}") for c in (*OPTIONS, "cost")])
    held = quotes.select(KEY, ORDER, "quoted_at", *OPTIONS, "cost", F.pmod(F.xxhash64(ORDER), F.lit(SLICES)).cast("int").alias("slice"))
    pairs = bought.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))).join(held, [KEY, "slice"])
    pairs = pairs.where(F.col("quoted_at") <= F.col("purchased_at")).select(
        KEY, "purchased_at", ORDER, "quoted_at", differ.alias("options_changed"), (F.col("bought_cost") - F.col("cost")).alias("cost_change")
    )
    alone = purchases.select(KEY, "purchased_at", *[F.lit(None).cast(f.dataType).alias(f.name) for f in MATCH_SCHEMA[2:]])
    return pairs.unionByName(alone)


def start_matching(
    spark: SparkSession, quotes_dir: str, purchases_dir: str, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keep one row per purchase with the latest quote made by then; nulls where there is none."""
    purchases = spark.readStream.schema(PURCHASE_SCHEMA).parquet(purchases_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        values = MATCH_SCHEMA.fieldNames()[1:]
        best = batch.groupBy(KEY).agg(F.max_by(F.struct(*values), F.struct(*LATEST)).alias("m")).select(KEY, "m.*")
        write_changes(best, table_dir, [KEY], MATCH_SCHEMA, batch_id, rank=LATEST)

    writer = matched(purchases, quote_stream(spark, quotes_dir)).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_matches(spark: SparkSession, table_dir: str) -> DataFrame:
    """The matched purchases, one row per customer who bought."""
    return read_current(spark, table_dir, [KEY], MATCH_SCHEMA, rank=LATEST)
