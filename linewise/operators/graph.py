"""Iterative graph algorithms on edge DataFrames.

Every algorithm is a loop of joins and aggregations over an edge table and a
per-node table; nothing per node or per edge passes through the driver, only
one number per iteration for the stopping test.  Each iteration's node table
is checkpointed into the shared checkpoint folder, which cuts the lineage (so
plans stay small) and means a lost executor costs at most one iteration.
Hot nodes only lengthen a join key's row list on the edge side, where
adaptive execution splits skewed partitions; no node's edges are gathered in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.session import work_dir


def _materialize(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge between distinct nodes, each once, as ``src, dst``."""
    e = edges.where(F.col(src) != F.col(dst)).select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node of each node's connected component.

    ``nodes`` has a ``node`` column; ``edges`` holds ``src, dst`` in both
    directions.  Each round every node takes the smallest label among itself
    and its neighbours, then jumps to its label's label (pointer jumping),
    so the number of rounds grows with the logarithm of the component
    diameter rather than the diameter itself.
    """
    edges = _materialize(edges.select("src", "dst"))
    labels = _materialize(nodes.select("node", F.col("node").alias("label")).distinct())
    changed = True
    while changed:
        spread = edges.join(labels, edges.src == labels.node).select(
            F.col("dst").alias("node"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("_old")
        )
        own = labels.select("node", "label", F.col("label").alias("_old"))
        smallest = own.unionByName(spread).groupBy("node").agg(
            F.min("label").alias("label"), F.max("_old").alias("_old")
        )
        hop = smallest.select(F.col("node").alias("_via"), F.col("label").alias("_via_label"))
        jumped = smallest.join(hop, smallest.label == hop._via, "left").select(
            "node", F.least("label", F.coalesce("_via_label", "label")).alias("label"), "_old"
        )
        jumped = _materialize(jumped)
        changed = not jumped.where(F.col("label") != F.col("_old")).isEmpty()
        labels = jumped.drop("_old")
    return labels.select("node", F.col("label").alias("component"))


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """``node, rank`` for a weighted directed graph given as ``src, dst, weight``.

    rank(v) = (1 - d)/N + d * (sum over u->v of rank(u) * w(u,v)/W(u) + D/N),
    where W(u) is u's total out-weight and D the rank held by nodes without
    out-edges.  Iterates from the uniform vector until all ranks together,
    which sum to 1, move by no more than ``tolerance``; the remaining error is
    a few times that share, however many nodes there are.
    """
    edges = _materialize(edges.select("src", "dst", "weight"))
    nodes = _materialize(
        edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    share = _materialize(
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("_p"))
    )
    has_out = out_weight.select(F.col("src").alias("node"), F.lit(True).alias("_out"))
    ranks = _materialize(nodes.join(has_out, "node", "left").select(
        "node", F.lit(1.0 / n).alias("rank"), F.coalesce("_out", F.lit(False)).alias("_out")
    ))
    dangling = ranks.where(~F.col("_out")).agg(F.sum("rank")).first()[0] or 0.0
    moved = 1.0
    while moved > tolerance:
        # Broadcasts would send the ranks through the driver in every round, so tasks exchange them.
        flow = share.join(ranks.hint("shuffle_hash"), share.src == ranks.node).groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("_p")).alias("_in")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.join(flow.hint("shuffle_hash"), ranks.node == flow.dst, "left").select(
            "node",
            (F.lit(base) + damping * F.coalesce("_in", F.lit(0.0))).alias("rank"),
            "_out",
            F.col("rank").alias("_old"),
        )
        new = _materialize(new)
        step = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("moved"),
            F.sum(F.when(~F.col("_out"), F.col("rank"))).alias("dangling"),
        ).first()
        ranks = new.drop("_old")
        dangling = step.dangling or 0.0
        moved = step.moved
    return ranks.select("node", "rank")


def bfs_hops(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """``node, hops``: fewest directed hops from the ``node`` rows of ``sources``.

    Expands one frontier per round: the frontier's out-neighbours that were
    never reached before become the next frontier.  Ends when a round reaches
    nothing new.  Every frontier is stored once; reached nodes are their union.
    """
    edges = _materialize(edges.select("src", "dst"))
    frontier = _materialize(sources.select("node").distinct().withColumn("hops", F.lit(0)))
    reached, hops = frontier, 0
    while not frontier.isEmpty():
        hops += 1
        step = edges.join(frontier, edges.src == frontier.node).select(F.col("dst").alias("node")).distinct()
        frontier = _materialize(step.join(reached, "node", "left_anti").withColumn("hops", F.lit(hops)))
        reached = reached.unionByName(frontier)
        if hops % 50 == 0:
            reached = _materialize(reached)  # keeps the plan of a long chain small
    return reached
