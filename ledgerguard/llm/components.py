"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.session import cut_lineage, temporary_tables


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Give every node that has a link the smallest node it can reach.

    ``links`` has columns a and b.  Large-star and small-star steps alternate
    until nothing changes: each node passes the smallest node it knows to its
    neighbours, so chains shorten by half a step.  A hub's neighbours pass one
    task, as rows of two numbers.  Returns node, component.
    """
    with temporary_tables(spark):
        pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        while True:
            both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
            least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
            large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            least = large.groupBy("a").agg(F.min("b").alias("m"))
            small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            pairs = cut_lineage(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), spark, "links")
            # Done when every node has one partner, which has none itself.
            roles = pairs.select(F.col("a").alias("node"), F.lit(1).alias("n")).unionByName(
                pairs.select(F.col("b").alias("node"), F.lit(0).alias("n")).distinct())
            if roles.groupBy("node").agg(F.sum("n").alias("n"), F.min("n").alias("low")).where("n > 1 or (n = 1 and low = 0)").isEmpty():
                return cut_lineage(pairs.select(F.col("a").alias("node"), F.col("b").alias("component")), spark, "components", outlives=True)
