"""A Merkle tree over a dataset's rows, and short proofs that a row belongs to it.

Every row has a digest, a leaf.  The leaves of a group lie in order; runs of 16
neighbours are digested together, then runs of 16 of those digests, until one
node is left for the group.  The groups' nodes are joined in the same way into
one root.  Whoever knows the root can check any row from the row itself and its
proof: the other digests of each run on the way up.

Proofs are made for whole stretches of leaves at once.  A stretch needs only
the nodes beside its two ends, on every level; everything between them follows
from its own leaves.  Those few nodes are fetched in one join, the shared
interior is derived once, and each row's own proof is read off it.

All digests are lower-case hexadecimal SHA-256, and digests are joined as text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.session import new_work_path

#: Nodes digested together, as a power of two.
FAN_BITS = 4
FAN = 1 << FAN_BITS

#: Leaves proved together, as a power of two; a run is never split, so a stretch may hold up to 15 more.
STRETCH_BITS = 12

#: The tree over the groups' own nodes; groups are numbered from 0.
TOP = -1

DIGEST = 64

PROOF_TYPE = "array<struct<slot:int,siblings:string>>"


def field_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row's values: each as its UTF-8 length, ``:`` and the text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]).cast("binary"), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    def step(below: Column, level: Column) -> Column:
        before = level["slot"] * DIGEST
        run = F.concat(level["siblings"].substr(F.lit(1), before), below,
                       level["siblings"].substr(before + 1, F.length(level["siblings"])))
        return F.sha2(run.cast("binary"), 256)

    return F.aggregate(proof, leaf, step)


@dataclass(frozen=True)
class Manifest:
    """A stored tree: its ``leaves`` in order, its inner ``nodes`` and its ``root`` (None without leaves)."""

    leaves: DataFrame
    nodes: DataFrame
    groups: int
    root: str | None


def _numbered(rows: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """``rows`` stored in ``order``, nulls first, with ``part`` and ``at``, their place from 0.

    One count for each stored part reaches the driver, and goes back to the tasks.
    """
    columns = [F.col(c).asc_nulls_first() for c in order]
    (rows.repartitionByRange(*columns).sortWithinPartitions(*columns)
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(path))
    spark = rows.sparkSession
    part, own = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    stored = spark.read.parquet(path).select("*", part.alias("part"), own.alias("own")).drop("place")
    before, starts = 0, []
    for number, count in sorted(stored.groupBy("part").count().collect()):
        starts.append((number, before))
        before += count
    starts = F.broadcast(spark.createDataFrame(starts, "part long, before long"))
    return stored.join(starts, "part").withColumn("at", F.col("own") + F.col("before")).drop("own", "before")


def _grow(level: DataFrame, most: int, path: str) -> tuple[DataFrame, DataFrame]:
    """The ``nodes`` above a level of ``tree, pos, size, digest``, and each tree's last one.

    ``size`` counts the nodes of the same tree and level, at most ``most``.
    Every level is stored; a run has at most 16 nodes, whatever the data.
    """
    spark = level.sparkSession
    columns = "tree long, pos long, size long, digest string"
    tops = [level.where("size = 1")]
    height = 0
    while most > 1:
        height += 1
        most = (most + FAN - 1) >> FAN_BITS
        run = F.array_sort(F.collect_list(F.struct("pos", "digest")))
        (level.where("size > 1").groupBy("tree", F.shiftright("pos", FAN_BITS).alias("up"))
         .agg(F.first("size").alias("size"), run.alias("run"))
         .select("tree", F.col("up").alias("pos"), F.shiftright(F.col("size") + (FAN - 1), FAN_BITS).alias("size"),
                 F.sha2(F.array_join("run.digest", "").cast("binary"), 256).alias("digest"))
         .write.parquet(f"{path}/level={height}"))
        level = spark.read.schema(columns).parquet(f"{path}/level={height}")
        tops.append(level.where("size = 1"))
    last = tops[0]
    for top in tops[1:]:
        last = last.unionByName(top)
    if not height:
        return spark.createDataFrame([], f"{columns}, level int"), last
    return spark.read.schema(f"{columns}, level int").parquet(path), last


def build_manifest(rows: DataFrame, group: str, order: str, digest: str = "leaf",
                   path: str | None = None) -> Manifest:
    """The tree over ``rows``, which carry their leaves in column ``digest``.

    Leaves ascend by ``order`` within their ``group``; groups ascend too, by
    the bytes of their UTF-8 text, null first.  Rows equal in both are ordered
    by their leaf, so repeated rows are leaves of their own and how the table
    is stored changes nothing.  Other columns of ``rows`` go along under any
    name.  ``path`` is a new folder for the tree; by default one in the shared
    work folder.  A group may hold most of the rows: it is sorted and digested
    in parts like any other.
    """
    path = path or new_work_path(rows.sparkSession, "manifest")
    spark = rows.sparkSession
    rows.select(F.col(group).alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"),
                F.struct("*").alias("row")).write.parquet(f"{path}/rows")
    leaves = _numbered(spark.read.parquet(f"{path}/rows"), ["group", "order", "digest"], f"{path}/leaves")

    # One row for each part and group: their number follows the parts and the groups, not the rows.
    stretches = leaves.groupBy("part", "group").agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("n"))
    sizes = stretches.groupBy("group").agg(F.min("start").alias("start"), F.sum("n").alias("size"))
    trees = _numbered(sizes, ["group"], f"{path}/groups").select(
        F.col("group").alias("_group"), F.col("at").alias("tree"), F.col("start").alias("first"), "size")
    count, most = trees.agg(F.count(F.lit(1)), F.max("size")).first()
    if not count:
        return Manifest(leaves, spark.createDataFrame([], "tree long, level int, pos long, digest string"), 0, None)
    known = stretches.join(trees, F.col("group").eqNullSafe(F.col("_group"))).select(
        F.col("part").alias("_part"), "_group", "tree", "first", "size")
    leaves = leaves.join(
        known, (F.col("part") == F.col("_part")) & F.col("group").eqNullSafe(F.col("_group"))
    ).select("tree", (F.col("at") - F.col("first")).alias("pos"), "size", "digest", "at", "row")

    inner, tops = _grow(leaves.select("tree", "pos", "size", "digest"), most, f"{path}/inner")
    tops.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("pos"), F.lit(count).alias("size"),
                "digest").write.parquet(f"{path}/tops")
    tops = spark.read.parquet(f"{path}/tops")
    above, root = _grow(tops, count, f"{path}/above")
    columns = ["tree", "level", "pos", "digest"]
    nodes = inner.select(columns).unionByName(above.select(columns)).unionByName(
        tops.withColumn("level", F.lit(0)).select(columns))
    return Manifest(leaves, nodes, count, root.first()["digest"])


def _missing(stretches: DataFrame) -> DataFrame:
    """``stretch, tree, level, pos`` of the nodes that stretches of leaves ``low`` to ``high`` can't derive."""
    level = F.explode(F.sequence(F.lit(0), F.lit(60 // FAN_BITS))).alias("level")
    at = {c: F.expr(f"shiftright({c}, {FAN_BITS} * level)") for c in ("low", "high", "last")}
    rows = stretches.select("*", (F.col("size") - 1).alias("last"), level).where(at["last"] > 0)
    rows = rows.select("stretch", "tree", "level", *[c.alias(name) for name, c in at.items()])
    run = F.sequence(F.lit(0), F.lit(FAN - 1))
    low_run, high_run = F.col("low") - F.col("low") % FAN, F.col("high") - F.col("high") % FAN
    beside = F.concat(
        F.filter(F.transform(run, lambda i: low_run + i), lambda pos: pos < F.col("low")),
        F.filter(F.transform(run, lambda i: high_run + i), lambda pos: (pos > F.col("high")) & (pos <= F.col("last"))),
    )
    return rows.select("stretch", "tree", "level", F.explode(beside).alias("pos"))


class _Stretch:
    """The known nodes of a stretch of leaves, and the proofs that follow from them."""

    def __init__(self) -> None:
        self.known: dict[tuple[int, int], dict[int, str]] = {}
        self.runs: dict[tuple[int, int, int], str] = {}

    def add(self, tree: int, level: int, pos: int, digest: str) -> None:
        self.known.setdefault((tree, level), {})[pos] = digest

    def derive(self, tree: int, size: int) -> str:
        """Digest all runs of ``tree`` whose nodes are known, level by level, and return its last node."""
        level = 0
        while size > 1:
            nodes = self.known[tree, level]
            for run in {pos >> FAN_BITS for pos in nodes}:
                first = run << FAN_BITS
                text = "".join([nodes[pos] for pos in range(first, min(first + FAN, size))])
                self.runs[tree, level, run] = text
                self.add(tree, level + 1, run, hashlib.sha256(text.encode()).hexdigest())
            size = (size + FAN - 1) >> FAN_BITS
            level += 1
        return self.known[tree, level][0]

    def steps(self, tree: int, pos: int, size: int, level: int = 0) -> list[tuple[int, str]]:
        """Slot and siblings of a node and of those above it in ``tree``."""
        found = []
        while size > 1:
            text, slot = self.runs[tree, level, pos >> FAN_BITS], pos % FAN
            found.append((slot, text[:slot * DIGEST] + text[(slot + 1) * DIGEST:]))
            pos, size, level = pos >> FAN_BITS, (size + FAN - 1) >> FAN_BITS, level + 1
        return found


def prove_rows(manifest: Manifest) -> DataFrame:
    """Every leaf's ``row``, with its ``subroot`` (its group's node), the ``root`` and its ``proof``.

    A proof lists, from the leaf upwards, the ``slot`` of the node in its run
    and the run's other digests, joined as ``siblings``; the last node of a
    level may be alone in its run and then has none.  ``fold_proof`` turns leaf
    and proof into the root.  Tasks hold one stretch of about 4,096 leaves at
    a time.
    """
    groups = manifest.groups
    row_type = manifest.leaves.schema["row"].dataType.simpleString()
    if not groups:
        return manifest.leaves.select("row", F.lit("").alias("subroot"), F.lit("").alias("root"),
                                      F.lit(None).cast(PROOF_TYPE).alias("proof"))
    stretch = F.shiftright(F.col("at") - F.col("pos") % FAN, STRETCH_BITS).alias("stretch")
    leaves = manifest.leaves.select(stretch, "tree", "pos", "size", "digest", "row")
    own = leaves.groupBy("stretch", "tree").agg(
        F.first("size").alias("size"), F.min("pos").alias("low"), F.max("pos").alias("high"))
    top = own.groupBy("stretch").agg(F.min("tree").alias("low"), F.max("tree").alias("high")).select(
        "stretch", F.lit(TOP).cast("long").alias("tree"), F.lit(groups).cast("long").alias("size"), "low", "high")
    fetched = _missing(own.unionByName(top)).join(manifest.nodes, ["tree", "level", "pos"]).select(
        F.col("stretch").alias("beside"), F.col("tree").alias("of"), "level", F.col("pos").alias("at"),
        F.col("digest").alias("found"))

    def expand(rows: pa.Table, beside: pa.Table) -> pa.Table:
        stretch = _Stretch()
        for node in zip(*[beside.column(c).to_pylist() for c in ("of", "level", "at", "found")], strict=True):
            stretch.add(*node)
        trees, places, sizes, digests = [rows.column(c).to_pylist() for c in ("tree", "pos", "size", "digest")]
        for tree, pos, digest in zip(trees, places, digests, strict=True):
            stretch.add(tree, 0, pos, digest)
        subroots = {tree: stretch.derive(tree, size) for tree, size in set(zip(trees, sizes, strict=True))}
        for tree, digest in subroots.items():
            stretch.add(TOP, 0, tree, digest)
        root = stretch.derive(TOP, groups)

        above: dict[tuple[int, int], list[tuple[int, str]]] = {}
        lengths, slots, siblings = [0], [], []
        for tree, pos, size in zip(trees, places, sizes, strict=True):
            run = (tree, pos >> FAN_BITS)
            if run not in above:
                higher = (size + FAN - 1) >> FAN_BITS
                above[run] = stretch.steps(tree, run[1], higher, 1) + stretch.steps(TOP, tree, groups)
            own = []
            if size > 1:
                text, slot = stretch.runs[tree, 0, run[1]], pos % FAN
                own = [(slot, text[:slot * DIGEST] + text[(slot + 1) * DIGEST:])]
            for slot, others in own + above[run]:
                slots.append(slot)
                siblings.append(others)
            lengths.append(len(slots))
        steps = pa.StructArray.from_arrays([pa.array(slots, pa.int32()), pa.array(siblings, pa.string())],
                                           ["slot", "siblings"])
        return pa.table({
            "row": rows.column("row"), "subroot": pa.array([subroots[tree] for tree in trees], pa.string()),
            "root": pa.array([root] * len(trees), pa.string()),
            "proof": pa.ListArray.from_arrays(pa.array(np.array(lengths, "i4")), steps),
        })

    return leaves.groupBy("stretch").cogroup(fetched.groupBy("beside")).applyInArrow(
        expand, f"row {row_type}, subroot string, root string, proof {PROOF_TYPE}")


def prove_documents(docs: DataFrame, altered: Column | None = None) -> DataFrame:
    """A manifest of ``doc_id, source, lang, n_chars, text`` by source, and each document checked against it.

    Returns per row ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``
    (digest of all siblings in the proof), ``folded_root`` (the root that
    follows from the document as it is now) and ``verified`` (whether it is the
    manifest's).  ``altered`` gives the documents' present texts; by default
    they are unchanged.  Nulls in any column are values of their own; repeated
    rows are leaves each, and an empty table gives no rows.  Other columns are
    not read.
    """
    fixed = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    text = F.col("text")
    rows = docs.select("doc_id", "source", field_digest([*fixed, text]).alias("leaf"),
                       field_digest([*fixed, text if altered is None else altered]).alias("present"))
    proved = prove_rows(build_manifest(rows, "source", "doc_id"))
    folded = proved.select(
        "row.doc_id", "row.leaf", "subroot", "root",
        F.sha2(F.array_join("proof.siblings", "").cast("binary"), 256).alias("proof_sha256"),
        fold_proof(F.col("row.present"), F.col("proof")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
