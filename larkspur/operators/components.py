"""Groups of numbers that links join, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.session import checkpoint_root


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest number that each one of ``links`` (``a``, ``b`` bigint) reaches.

    Returns ``member`` and ``smallest``.  In turn, the larger neighbours of a number and then
    the smaller ones are linked to the smallest of them, until each member has one link.  Long
    chains shrink fast, and no task holds a whole group.  Every turn is checkpointed.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
        links = smaller.unionByName(least.withColumnRenamed("least", "b")).distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("member"), F.col("b").alias("smallest")).distinct()
    return links.select(F.col("a").alias("member"), F.col("b").alias("smallest")).unionByName(roots)
