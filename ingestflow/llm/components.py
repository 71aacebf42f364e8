"""Connected components of a link table, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestflow.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in the ``a, b`` links.

    Alternates two steps until nothing changes: every node hands its larger neighbours over to its
    smallest one, then its smaller neighbours likewise. Links only ever move towards smaller ids,
    and the number of steps grows with the logarithm of the longest chain.
    """
    def hand_over(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        if larger:
            both = both.unionByName(both.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = both.join(least, "u")
        if larger:
            moved = moved.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
        else:
            moved = moved.select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
        return moved.where(F.col("a") != F.col("b")).distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = scratch.table(f"{name}-0", links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .where(F.col("a") != F.col("b")).distinct())
    step, now, before = 0, state(edges), None
    while now != before:
        step += 1
        edges = scratch.table(f"{name}-{step}", hand_over(hand_over(edges, True), False))
        scratch.drop(f"{name}-{step - 1}")
        now, before = state(edges), now
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")))
            .distinct())
