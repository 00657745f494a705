"""Transitive closure of a parent-pointer hierarchy, by path doubling.

Starting from the (child, parent) edges, each round joins the pair table to
itself, so paths of length up to 2^k are known after k rounds; the loop ends
when a round adds no pair, after about log2(depth) rounds.  Pairs are kept
once per (descendant, ancestor) with their shortest distance, so a cycle
yields a finite set.  Each round is checkpointed to the shared folder, which
cuts the lineage and lets a lost executor resume from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewise.session import ensure_checkpoint_dir


def ancestor_pairs(nodes: DataFrame, node_col: str, parent_col: str,
                   max_rounds: int = 64) -> DataFrame:
    """(node, ancestor, distance) for every ancestor reachable from every node.

    An ancestor may be an id that is not itself a node (a dangling pointer);
    nodes on a cycle are their own ancestors.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    pairs = (nodes.filter(F.col(parent_col).isNotNull())
             .select(F.col(node_col).alias("node"), F.col(parent_col).alias("ancestor"),
                     F.lit(1).alias("distance"))
             .checkpoint())
    size = pairs.count()
    for _ in range(max_rounds):
        x, y = pairs.alias("x"), pairs.alias("y")
        longer = x.join(y, F.col("x.ancestor") == F.col("y.node")).select(
            F.col("x.node").alias("node"), F.col("y.ancestor").alias("ancestor"),
            (F.col("x.distance") + F.col("y.distance")).alias("distance"))
        pairs = (pairs.unionByName(longer).groupBy("node", "ancestor")
                 .agg(F.min("distance").alias("distance"))
                 .checkpoint())
        new_size = pairs.count()
        if new_size == size:
            return pairs
        size = new_size
    raise RuntimeError(f"hierarchy closure did not converge in {max_rounds} rounds")
