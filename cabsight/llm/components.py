"""Connected components of a graph given as rows of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabsight.session import shared_dir


def saved(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, its lineage cut."""
    shared_dir(spark)
    return df.checkpoint()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge.

    ``edges`` has two columns of one orderable type, one row per link in either direction;
    loops, repeats and null ends are ignored. Returns ``node`` and ``root``, the smallest node
    it is linked to over any number of steps.

    Rounds of large-star and small-star hang each node's neighbours on its smallest one until
    nothing changes; the number of rounds grows with the logarithm of the graph. A node's
    smallest neighbour is found by partial aggregation, and the join that uses it may be split
    by Spark where one node has very many neighbours.
    """
    a, b = edges.columns
    down = saved(spark, edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                 .where("u <> v").distinct())
    before = None
    while (now := _state(down)) != before:
        before = now
        both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        down = _star(both, larger=True)
        down = saved(spark, _star(down, larger=False))
    roots = down.select(F.col("v").alias("node"), F.col("v").alias("root"))
    return down.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots).distinct()


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Links from each node's neighbours (the larger ones, or all and the node) to its least."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    moved = edges.where("v > u") if larger else edges
    moved = moved.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not larger:
        moved = moved.unionByName(least.select("u", F.col("m").alias("v")))
    return moved.where("u <> v").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
