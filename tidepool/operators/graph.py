"""Cutting lineage with tables in the shared folder, and connected components on top of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, so that lost executors cost no earlier work."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges(a, b)``: the smallest node it can reach.

    Each step takes the smallest label among the neighbours, then the label of
    that label, so long chains need few steps.  Hot nodes are pre-aggregated
    by ``min`` and their joins can be split by adaptive execution.
    """
    both = staged(edges.select("a", "b").union(edges.select("b", "a")).filter("a != b").distinct(), "edges")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                    .select("node", F.least("node", "m").alias("component")), "labels")
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("m")))
        step = labels.join(near, "node").select("node", "component", F.least("component", "m").alias("m"))
        up = labels.select(F.col("node").alias("m"), F.col("component").alias("mm"))
        step = staged(step.join(up, "m").select("node", F.least("m", "mm").alias("component"),
                                                (F.least("m", "mm") < F.col("component")).alias("moved")), "labels")
        labels = step.select("node", "component")
        if step.filter("moved").isEmpty():
            return labels
