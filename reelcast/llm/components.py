"""Connected components of a link table that no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.common import stage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: ``id``, ``component``. ``links`` has ids ``a`` and ``b``.

    Links are rewired in rounds, as stars around ever smaller ids, until nothing changes: first every larger
    neighbour of an id is tied to the smallest of its neighbours, then every smaller one. The number of rounds grows
    with the logarithm of a component's size. Neighbours are never gathered, so an id may have any number of them.
    """
    tree = stage(links.where("a != b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("up")).distinct())
    seen = None
    while True:
        state = tuple(tree.agg(F.count("*"), F.sum(F.xxhash64("id", "up").cast("decimal(38,0)"))).first())
        if state == seen or not state[0]:
            break
        seen = state
        both = tree.select("id", "up").union(tree.select(F.col("up").alias("id"), F.col("id").alias("up")))
        low = both.groupBy("id").agg(F.least(F.min("up"), "id").alias("low"))
        large = both.join(low, "id").where("up > id").select(F.col("up").alias("id"), F.col("low").alias("up"))
        large = stage(large.distinct())
        low = large.groupBy("id").agg(F.min("up").alias("low"))
        small = large.join(low, "id").where("up != low").select(F.col("up").alias("id"), F.col("low").alias("up"))
        tree = stage(small.union(low.select("id", F.col("low").alias("up"))).distinct())
    roots = tree.select(F.col("up").alias("id"), F.col("up").alias("component"))
    return tree.select("id", F.col("up").alias("component")).union(roots.distinct())
