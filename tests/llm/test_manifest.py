"""Manifest proofs against a plain-Python tree, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from linewise.llm import manifest
from linewise.llm.manifest import build_manifest, fold_proof, prove_documents, prove_rows


def _h(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(row):
    values = [None if v is None else str(v) for v in row]
    return _h(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def _climb(nodes):
    """Last node over ``nodes`` and, for each of them, the siblings on its way there."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, below = [], []
        for first in range(0, len(nodes), 16):
            run = nodes[first:first + 16]
            for i in range(len(run)):
                for leaf in under[first + i]:
                    paths[leaf] += run[:i] + run[i + 1:]
            above.append(_h(*run))
            below.append([leaf for group in under[first:first + 16] for leaf in group])
        nodes, under = above, below
    return nodes[0], paths


def _plain(rows):
    """``doc_id, leaf, subroot, root, proof_sha256`` of every row."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops, found = [], []
    for group in order:
        own = sorted(groups[group], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        top, paths = _climb([_leaf(r) for r in own])
        tops.append(top)
        found.append((own, top, paths))
    root, above = _climb(tops)
    return sorted(((r[0], _leaf(r), top, root, _h(*path, *higher)) for (own, top, paths), higher
                   in zip(found, above, strict=True) for r, path in zip(own, paths, strict=True)), key=str)


def _rows(n, sources):
    rng = random.Random(n)
    rows = [(i, rng.choice(sources), rng.choice(["en", None]), i, rng.choice(["Ab é", "", None, "x" * 3000]))
            for i in range(n)]
    return rows + [(None, "big", None, None, None), rows[0], rows[0]]


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def test_proofs_equal_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(manifest, "STRETCH_BITS", 6)
    one_each = [(i, f"s{i}", "en", 1, "T") for i in range(300)]
    for rows in (_rows(700, ["big", "big", "big", "é", "", None, "z"]), one_each, [(5, None, None, None, "Only")]):
        docs = spark.createDataFrame(rows, SCHEMA).withColumn("pos", F.lit("kept apart")).repartition(5)
        altered = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
        found = prove_documents(docs, altered).collect()
        assert sorted((tuple(r[:5]) for r in found), key=str) == _plain(rows)
        changed = {r[0] for r in rows if r[0] is not None and r[0] % 3 == 0 and r[4] and r[4] != r[4].lower()}
        assert {r.doc_id for r in found if not r.verified} == changed
        assert all((r.folded_root == r.root) == r.verified for r in found)


def test_rows_keep_their_columns_and_empty_tables_work(spark):
    rows = spark.range(40).select(F.col("id"), (F.col("id") % 2).alias("tree"), F.sha2(F.col("id").cast("string"), 256)
                                  .alias("leaf"), F.lit("own").alias("digest"))
    proved = prove_rows(build_manifest(rows, "tree", "id"))
    assert proved.select("row.*").columns == rows.columns
    assert proved.where(fold_proof(F.col("row.leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert prove_rows(build_manifest(rows.where("false"), "tree", "id")).count() == 0
    assert prove_documents(spark.createDataFrame([], SCHEMA)).count() == 0
