"""Call-graph queries: components, importance and reachability of subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import graph
from linewise.plans.calls import _calls, call_pair_stats


def call_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's connected component (smallest member name) and its size, ignoring direction."""
    calls = _calls(spark, data_dir).select("caller", "callee").distinct()
    nodes = calls.select(F.col("caller").alias("node")).unionByName(calls.select(F.col("callee").alias("node")))
    edges = graph.undirected_edges(calls, "caller", "callee")
    labels = graph.connected_components(nodes.distinct(), edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")


def caller_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of subscribers over directed call edges weighted by number of calls."""
    stats = call_pair_stats(spark, data_dir).where(F.col("caller") != F.col("callee"))
    edges = stats.select(F.col("caller").alias("src"), F.col("callee").alias("dst"),
                         F.col("calls").cast("double").alias("weight"))
    return graph.pagerank(edges)


def call_reachability_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest call hops from the busiest caller (most records, then smallest name) to each reachable subscriber."""
    calls = _calls(spark, data_dir)
    busiest = (
        calls.groupBy("caller").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "caller")
        .limit(1)
        .select(F.col("caller").alias("node"))
    )
    edges = calls.where(F.col("caller") != F.col("callee")).select(
        F.col("caller").alias("src"), F.col("callee").alias("dst")
    ).distinct()
    return graph.bfs_hops(edges, busiest).select("node", F.col("hops").cast("int").alias("hops"))
