"""Connected components by distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.files import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links`` (``a``, ``b``).

    Each round hooks every node to its smallest neighbour, follows the hooks to
    their roots by pointer jumping, and goes on with the links between different
    roots.  At least the nodes with a smaller neighbour drop out per round.  All
    state is in stored tables, and a node with very many links is only ever the key
    of an aggregate that combines before the shuffle or of a join that can be split.
    """
    links = stored(links.select("a", "b").where("a != b").distinct())
    labels = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
                            .withColumn("root", F.least("node", "root")))
        while True:
            above = roots.select(F.col("node").alias("root"), F.col("root").alias("top"))
            jumped = stored(roots.join(above, "root").select("node", F.col("top").alias("root"),
                                                                  (F.col("top") != F.col("root")).alias("moved")))
            roots = jumped.drop("moved")
            if jumped.where("moved").isEmpty():
                break
        if labels is None:
            labels = roots.withColumnRenamed("root", "component")
        else:
            step = roots.select(F.col("node").alias("component"), "root")
            labels = stored(labels.join(step, "component", "left")
                                 .select("node", F.coalesce("root", "component").alias("component")))
        at = {c: roots.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab"}
        links = stored(links.join(at["a"], "a").join(at["b"], "b")
                            .select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
                            .where("a != b").distinct())
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component"))
