"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetry.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (columns ``a`` and ``b``, long).

    In each round every node joins its smallest neighbour, and the edges then
    link the nodes that were joined. The component is one of its nodes. Nodes
    with many edges cost no more than others, since smallest neighbours are
    found before the shuffle.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        parents = stored(links.groupBy("a").agg(F.min("b").alias("parent")), "parents")
        labels = stored(
            labels.join(parents, labels.component == parents.a, "left").select(
                "node", F.coalesce("parent", "component").alias("component")
            ),
            "labels",
        )
        of_a, of_b = (parents.select(F.col("a").alias(c), F.col("parent").alias(f"parent_{c}")) for c in "ab")
        moved = links.join(of_a, "a").join(of_b, "b", "left").select(
            F.col("parent_a").alias("a"), F.coalesce("parent_b", "b").alias("b")
        )
        links = stored(
            moved.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
        )
    return labels
