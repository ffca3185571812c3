"""Graph queries against brute-force versions computed in plain Python."""

from __future__ import annotations

import collections
import os

import pytest

from linewise.operators import graph as graph_ops
from linewise.plans import calls, graph

from table_folders import data_root


@pytest.fixture(scope="module")
def call_rows(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    rows = calls.parse_calls(spark, data_dir).select("caller", "callee").collect()
    return data_dir, [(r.caller, r.callee) for r in rows]


def test_components_match_union_find(spark, call_rows):
    data_dir, rows = call_rows
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in rows:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for group in members.values():
        smallest = min(group)
        for node in group:
            expected[node] = (smallest, len(group))
    actual = {r.node: (r.component, r.size) for r in graph.call_graph_components(spark, data_dir).collect()}
    assert actual == expected


def test_reachability_matches_bfs(spark, call_rows):
    data_dir, rows = call_rows
    counts = collections.Counter(a for a, _ in rows)
    source = min(counts, key=lambda c: (-counts[c], c))
    out = collections.defaultdict(set)
    for a, b in rows:
        if a != b:
            out[a].add(b)
    hops = {source: 0}
    frontier = [source]
    while frontier:
        nxt = []
        for u in frontier:
            for v in out[u]:
                if v not in hops:
                    hops[v] = hops[u] + 1
                    nxt.append(v)
        frontier = nxt
    actual = {r.node: r.hops for r in graph.call_reachability_hops(spark, data_dir).collect()}
    assert actual == hops


def test_rank_matches_power_iteration(spark, call_rows):
    data_dir, rows = call_rows
    weight = collections.Counter((a, b) for a, b in rows if a != b)
    nodes = sorted({x for pair in weight for x in pair})
    n = len(nodes)
    out_w = collections.Counter()
    for (a, _), w in weight.items():
        out_w[a] += w
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(1000):
        dangling = sum(rank[v] for v in nodes if out_w[v] == 0)
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for (a, b), w in weight.items():
            new[b] += 0.85 * rank[a] * w / out_w[a]
        done = max(abs(new[v] - rank[v]) for v in nodes) < 1e-14
        rank = new
        if done:
            break
    actual = {r.node: r.rank for r in graph.caller_rank(spark, data_dir).collect()}
    assert set(actual) == set(rank)
    assert abs(sum(actual.values()) - 1.0) < 1e-9
    for v in nodes:
        assert actual[v] == pytest.approx(rank[v], rel=1e-6, abs=1e-12)


def test_rounds_move_ranks_between_tasks_only(spark, monkeypatch):
    plans, materialize = [], graph_ops._materialize

    def watched(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(graph_ops, "_materialize", watched)
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 2.0), ("c", "a", 1.0), ("c", "d", 1.0)],
                                  "src string, dst string, weight double")
    graph_ops.pagerank(edges, tolerance=0.1)
    assert "Broadcast" not in plans[-1]
