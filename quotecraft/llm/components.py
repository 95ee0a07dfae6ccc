"""Connected components of a large set of links, by repeated aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecraft.session import stored

JOB = "components"


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node in ``links(a, b)``; the component is its smallest node.

    Each round ties all neighbours of a node to the smallest of them, first the
    larger ones, then the smaller ones, until every component is a star. The
    number of rounds grows with the logarithm of the longest path. Smallest
    neighbours are stored before they are joined, so adaptive execution can
    split the links of a node that has very many.
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.min("a")).alias("m")), JOB)
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = stored(larger.where("a != b"), JOB)
        least = stored(larger.groupBy("a").agg(F.min("b").alias("m")), JOB)
        smaller = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = stored(least.withColumnRenamed("m", "b").unionByName(smaller).distinct(), JOB)
        if _are_stars(pairs):
            roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _are_stars(pairs: DataFrame) -> bool:
    """Whether each node of ``pairs(a, b)`` is either tied to one smaller node or a centre."""
    ends = pairs.select(F.col("a").alias("node"), F.lit(1).alias("ties"), F.lit(0).alias("centre")).unionByName(
        pairs.select(F.col("b").alias("node"), F.lit(0).alias("ties"), F.lit(1).alias("centre"))
    )
    return ends.groupBy("node").agg(F.sum("ties").alias("t"), F.max("centre").alias("c")).where("t + c > 1").isEmpty()
