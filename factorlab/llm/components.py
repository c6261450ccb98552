"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.llm.storage import Workspace, stored


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a``, ``b``, one type).

    Nodes of one component share a root, which is one of them. Each pass moves every node to the
    neighbour with the smallest hash (or leaves it in place) and rewrites the links between the
    nodes that remain. Hash order makes the number of nodes fall by a constant factor a pass, for
    chains as well as for stars, so passes grow with the logarithm of the largest component. Links
    from a node to itself and nulls are ignored; an empty table gives an empty result.
    """
    with Workspace(links.sparkSession) as work:
        edges = work.store(links.select("a", "b").where("a <> b").distinct())
        moves: list[DataFrame] = []
        while not edges.isEmpty():
            seed = F.lit(len(moves))
            both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            near = both.groupBy(F.col("a").alias("node")).agg(F.min(F.struct(F.xxhash64("b", seed).alias("h"), F.col("b").alias("id"))).alias("n"))
            own = F.struct(F.xxhash64("node", seed).alias("h"), F.col("node").alias("id"))
            move = work.store(near.select("node", F.least(own, "n")["id"].alias("root")))
            moves.append(move)
            to_a, to_b = (move.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in "ab")
            moved = edges.join(to_a, "a").join(to_b, "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
            edges = work.store(moved.where("a <> b").distinct())
        if not moves:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
        roots = moves.pop()
        while moves:
            later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
            roots = moves.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
        return stored(roots, "components")
