"""Connected components of an undirected graph held as an edge DataFrame.

Edges are turned into stars: each vertex hands its neighbours on to the smallest vertex that it knows,
first the larger neighbours, then the smaller ones. That halves long ways again and again, so even a long
chain needs few rounds. Each round is written to the session's shared checkpoint folder, which keeps the
lineage short; a lost executor only recomputes the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Join every vertex's larger neighbours to the smallest of its neighbours and itself."""
    both = edges.union(edges.select("low", "high")).toDF("at", "other")
    smallest = both.groupBy("at").agg(F.least(F.min("other"), "at").alias("low"))
    return both.where("other > at").join(smallest, "at").select(F.col("other").alias("high"), "low").distinct()


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Join every vertex and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    others = edges.join(smallest, "high").where("low > smallest").select("low", "smallest")
    return smallest.union(others).toDF("high", "low").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether each vertex has one smaller neighbour at most, which has none itself."""
    if not edges.groupBy("high").count().where("count > 1").isEmpty():
        return False
    return edges.join(edges.select(F.col("high").alias("low")), "low", "left_semi").isEmpty()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` where component is the smallest vertex id of the id's component.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst`` (either direction) between them.
    Requires a checkpoint folder on the session.
    """
    stars = edges.where("src != dst").select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
    stars = stars.distinct().checkpoint()
    while not _are_stars(stars):
        stars = _smaller_to_smallest(_larger_to_smallest(stars)).checkpoint()
    centres = stars.select(F.col("high").alias("id"), F.col("low").alias("component"))
    return vertices.select("id").distinct().join(centres, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
