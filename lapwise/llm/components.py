"""Connected components of a graph held as an edge table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.llm.corpus import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a, b: comparable ids) to the smallest node it can reach.

    Alternates two steps that hang nodes below ever smaller neighbours until
    the edges form stars.  Each step is an aggregation and a join, so a hub
    with many neighbours is pre-aggregated and split like any hot key, and the
    edge table never grows.  Every round is written to the shared folder.
    Self-loops and repeated edges are harmless; a null end drops the edge.

    Returns (node, component) with one row for each node that has an edge.
    """
    edges = store(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.where("b > a").join(lowest, "a").where("b != low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where("a != b").distinct())
        edges = store(small, "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
