"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b): the smallest node
    that can be reached. In each round a node takes the smallest label among
    its neighbours and then its label's own label, so long chains shorten
    quickly; each round's labels are stored before the next begins."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(both.distinct(), "edges")
    labels = stored(
        edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
        .withColumn("changed", F.lit(True)),
        "labels",
    )
    while labels.where("changed").limit(1).count():
        near = edges.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node"))
        taken = labels.select("node", F.col("component").alias("old")).join(
            near.agg(F.min("component").alias("near")), "node"
        ).select("node", "old", F.least("old", "near").alias("component"))
        above = labels.select(F.col("node").alias("component"), F.col("component").alias("above"))
        labels = stored(
            taken.join(above, "component")
            .select("node", F.least("component", "above").alias("component"), "old")
            .select("node", "component", (F.col("component") != F.col("old")).alias("changed")),
            "labels",
        )
    return labels.drop("changed")
