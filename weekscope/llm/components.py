"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekscope.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for every node of ``links`` (``a``, ``b``).

    Each round points every node at its smallest neighbour, follows the pointers to their ends, and then joins
    whole groups as single nodes, so the number of nodes at least halves. Links stay in tables; a node with many
    links is summed up before it is shuffled.
    """
    links = materialize(links.where("a <> b").select("a", "b"))
    links = materialize(links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    roots = None
    while not links.isEmpty():
        pointers = materialize(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("root")))
        while True:
            ahead = pointers.select(F.col("node").alias("root"), F.col("root").alias("next"))
            moved = materialize(pointers.join(ahead, "root").select("node", F.col("next").alias("root"), (F.col("next") < F.col("root")).alias("moved")))
            pointers = moved.select("node", "root")
            if moved.where("moved").isEmpty():
                break
        if roots is None:
            roots = pointers
        else:
            later = pointers.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = materialize(roots.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
        near = pointers.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        far = pointers.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        joined = links.join(near, "a").join(far, "b").where("root_a <> root_b")
        links = materialize(joined.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct())
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
