"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) of ids -> (id, component_id) for every linked id.

    ``component_id`` is the smallest id that links reach.  Alternating star
    contractions halve the distance to that id each time, so long chains need
    few passes.  Self links and null ends are ignored.  Each pass is cut with
    a reliable checkpoint.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    # Many links may say the same; the first step leaves about one per id.
    edges = _small_star(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    ).checkpoint()
    before = None
    while True:
        now = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if now == before or now[0] == 0:
            break
        before = now
        edges = _small_star(_large_star(edges)).checkpoint()
    roots = edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
    return roots.unionByName(roots.select(F.col("component_id").alias("id"), "component_id").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest one."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    return (
        both.join(smallest, "u")
        .where("v > u")
        .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = F.min("v").over(Window.partitionBy("u"))
    return (
        edges.select("u", "v", smallest.alias("m"))
        .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                F.col("m").alias("v"))
        .where("u <> v")
        .distinct()
    )
