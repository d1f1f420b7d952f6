"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours (the larger, or the smaller ones and itself) to the least of them."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if large:
        both = both.union(links.select(F.col("b").alias("node"), F.col("a").alias("near")))
    least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    joined = both.join(least, "node")
    if large:
        new = joined.where(F.col("near") > F.col("node")).select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        new = joined.select(F.col("near").alias("a"), F.col("least").alias("b")).union(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return new.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every node that `links` (a, b) names: root is the least node of its component.

    Each round halves the height of the trees or better; it ends when every node hangs
    straight on its root. Rounds are cut off with checkpoints, so lost executors repeat one round only.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while True:
        links = _star(_star(links, large=True), large=False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
