"""Find the connected components of a document graph, each identified by its smallest id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.joins import join_size_aware
from lendscope.operators.sizing import materialize_and_measure
from lendscope.workspace import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Reduce ``high``-to-``low`` edges to one edge per id, pointing to its component's smallest id.

    Component roots have no row. The large-star and small-star steps of Kiveris et al. (2014)
    alternate until the graph is a star forest. Neither step adds edges or collects a node's
    neighbours, and even long chains converge in few iterations.
    """
    edges = materialize(
        edges.filter(F.col("high") != F.col("low")).select("high", "low").distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return nodes.filter("is_high = 1 AND links > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbors = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    joined = join_size_aware(
        edges, materialize_and_measure(min_neighbors), ["low"], "left"
    )
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges.join(min_neighbors, "high").select(
        new_high.alias("high"), F.col("least").alias("low")
    )
