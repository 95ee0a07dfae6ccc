"""A keyed table maintained by micro-batches, at a level cost and size.

Each batch stores the rows it changed, tagged with its number. The current table
is the newest row per key (merge on read). So that readers need not look at all
batches, the keys are dealt over ``parts``, and every batch also folds the changes
of one part, in turn, into that part's base. A batch therefore costs what it
changed and one part of the table.

Storage does not grow with the number of batches. Changes are kept for two turns
over the parts and then overwritten. Each part has two bases, written in turn, so
one is whole whenever a run stops, and the changes since it are still there. A
batch that is run again after a stop replaces what it wrote. Batches are numbered
from 0 without gaps, and a table keeps the number of parts it began with.

A table can also keep the row with the greatest values in the columns ``rank``
instead of the newest one. Its batches then need not look at what is stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
PARTS = 10


def written(spark: SparkSession, pattern: str) -> list[str]:
    """Folders like ``pattern`` whose writing was finished."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return [f.getPath().getParent().toString() for f in found]


def _part(keys: Sequence[str], parts: int):
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


def _bases(spark: SparkSession, table_dir: str, full: T.StructType, before: int | None) -> dict[int, tuple[int, str]]:
    """For each part, the last batch of its newest base below ``before``, and the base's folder."""
    newest: dict[int, tuple[int, str]] = {}
    folders = written(spark, f"{table_dir}/base/*/*")
    if folders:
        rows = spark.read.schema(full).parquet(*folders).select(BATCH, F.input_file_name().alias("file"))
        for upto, file in rows.groupBy(F.substring_index("file", "/", -3).alias("f")).agg(F.max(BATCH).alias(BATCH)).select(BATCH, "f").collect():
            part, slot, _ = file.split("/")
            if before is None or upto < before:
                newest[int(part)] = max(newest.get(int(part), (-1, "")), (upto, f"{table_dir}/base/{part}/{slot}"))
    return newest


def read_current(
    spark: SparkSession,
    table_dir: str,
    keys: Sequence[str],
    schema: T.StructType,
    before: int | None = None,
    parts: int = PARTS,
    rank: Sequence[str] = (),
) -> DataFrame:
    """The newest row per key, over the batches below ``before`` (all when None).

    ``before`` reaches back over the last ``parts`` batches.
    """
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    return _newest(_rows(spark, table_dir, keys, full, before, before, parts), keys, schema, rank).select(*schema.fieldNames())


def _rows(spark, table_dir, keys, full, before, base_before, parts, only: int | None = None) -> DataFrame:
    """The newest bases and all changes since, of all parts or one."""
    bases = _bases(spark, table_dir, full, base_before)
    upto = F.get(F.array(*[F.lit(bases.get(p, (-1, ""))[0]) for p in range(parts)]), _part(keys, parts))
    rows = spark.createDataFrame([], full)
    if changes := written(spark, f"{table_dir}/changes/*"):
        new = spark.read.schema(full).parquet(*changes).where(F.col(BATCH) > upto)
        rows = new if before is None else new.where(F.col(BATCH) < before)
    folders = [folder for p, (_, folder) in bases.items() if only in (None, p)]
    if folders:
        rows = rows.unionByName(spark.read.schema(full).parquet(*folders))
    return rows if only is None else rows.where(_part(keys, parts) == only)


def _newest(rows: DataFrame, keys: Sequence[str], schema: T.StructType, rank: Sequence[str]) -> DataFrame:
    values = [f.name for f in schema.fields if f.name not in keys]
    order = F.struct(*rank) if rank else F.col(BATCH)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def write_changes(
    df: DataFrame,
    table_dir: str,
    keys: Sequence[str],
    schema: T.StructType,
    batch_id: int,
    parts: int = PARTS,
    rank: Sequence[str] = (),
) -> None:
    """Store the rows that a batch changed, then fold one part's changes into its base."""
    spark = df.sparkSession
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    tagged = df.select(*schema.fieldNames(), F.lit(batch_id).cast("long").alias(BATCH))
    tagged.write.mode("overwrite").parquet(f"{table_dir}/changes/{batch_id % (2 * parts)}")
    part = batch_id % parts
    # An earlier try of this batch may have written the same base, which is not read here.
    rows = _rows(spark, table_dir, keys, full, batch_id + 1, batch_id, parts, only=part)
    base = _newest(rows, keys, schema, rank).select(*schema.fieldNames(), F.lit(batch_id).cast("long").alias(BATCH))
    base.write.mode("overwrite").parquet(f"{table_dir}/base/{part}/{batch_id // parts % 2}")


def upsert_sink(table_dir: str, keys: Sequence[str], schema: T.StructType, parts: int = PARTS, rank: Sequence[str] = ()):
    """A ``foreachBatch`` function that stores each micro-batch's changed rows."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, table_dir, keys, schema, batch_id, parts, rank)

    return sink
