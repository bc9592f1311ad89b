"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from stayscope.sources.workspace import Materializer


def find_connected_components(
    input_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to its ``root``, the minimum id in its component.

    Roots are omitted from the output. Each iteration takes a node's smallest neighbor as its parent
    and rewires edges toward the parents, halving long paths, until every component is a star.
    Edges of high-degree nodes are only aggregated or joined as materialized tables, where Spark
    can split skewed partitions.
    """
    ordered = input_edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    edges = materialize(ordered.filter("high != low").distinct())
    while True:
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        low_parents = parents.selectExpr("high AS low", "parent AS above")
        rewired = (
            edges.join(parents, "high")
            .join(low_parents, "low", "left")
            .selectExpr(
                "IF(low = parent, high, parent) AS a",
                "coalesce(above, low) AS b",
                "low != parent OR above IS NOT NULL AS moved",
            )
        )
        keys = greatest("a", "b").alias("high"), least("a", "b").alias("low")
        edges = materialize(
            rewired.filter("a != b").groupBy(*keys).agg(F.max("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS root")
