"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from playtally.llm.tables import materialize
from playtally.operators.skew import find_busy, salted_join


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has columns ``high`` and ``low``, with ``low < high``. Small-star and large-star steps
    alternate until every component is a star, in a number of iterations logarithmic in component
    size. The edge count never grows, and no node's adjacency list is ever collected.
    """
    edges = materialize(
        edges.select("high", "low").distinct().withColumn("moved", lit(True))
    )
    while not edges.filter("moved").isEmpty():
        is_hot_key = find_busy(edges, ["low"])
        # Small-star: connect each node and its other smaller neighbours to its minimum neighbour.
        is_rewired = col("low") != col("least")
        small_star_edges = edges.join(_min_neighbours(edges), "high").select(
            when(is_rewired, col("low")).otherwise(col("high")).alias("high"),
            col("least").alias("low"),
            is_rewired.alias("moved"),
        )
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        min_neighbours = _min_neighbours(small_star_edges).withColumnRenamed(
            "high", "low"
        )
        edges = materialize(
            salted_join(small_star_edges, min_neighbours, ["low"], "left", is_hot_key)
            .groupBy("high", coalesce("least", "low").alias("low"))
            .agg(bool_or(col("moved") | col("least").isNotNull()).alias("moved"))
        )
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))
