"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

1. Each text becomes a set of word shingles, its minima under many hash
   functions, and from those: band keys, and a signature that keeps only the
   lowest two bits of each minimum, packed into words.  Equal sets are one
   class from here on, so copies cost nothing further.
2. Classes that share a band key are candidates.  In each such bucket every
   class is first compared with the smallest one only.  Links found this way
   join classes into components; after that, only pairs of one bucket that
   still lie in different components need comparing.  No link between
   components is missed, and a bucket full of near copies costs as many
   comparisons as it has members, not their square.
3. A comparison counts equal signature bits, corrects for those equal by
   chance, and drops pairs whose estimate is far below the threshold.  It also
   drops pairs that provably cannot reach it: those with too many shingles
   that occur in no other candidate, and those whose parity bitmaps differ in
   too many bits, as each such bit takes a shingle that only one of them has.
   So edited copies just below the threshold are told apart without their
   sets.  The rest are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from linewise.operators.graph import connected_components
from linewise.session import new_work_path

#: 38 bands of 5 minima: a pair at similarity 0.8 shares no band once in four million times.
BANDS, BAND_ROWS = 38, 5
MINIMA = BANDS * BAND_ROWS
BITS = 2
PLANE_WORDS = -(-MINIMA // 64)

#: The estimate's standard error is below 0.036, so a true link falls below this margin about three times in a million.
MARGIN = 0.16

#: Size of a parity bitmap in 64-bit words.
PARITY_WORDS = 16

_random = np.random.default_rng(20_11)
_FACTORS = (_random.integers(0, 1 << 32, MINIMA, np.uint32) | np.uint32(1))[:, None]
_OFFSETS = _random.integers(0, 1 << 32, MINIMA, np.uint32)[:, None]
_ORDER = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct ``words``-word shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A shorter text is one shingle; a text without words has none.
    """
    hashes = np.array(list(map(xxh3_64_intdigest, text.encode().lower().split())), np.uint64)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    found = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        found = found * _ORDER + hashes[i:len(hashes) - size + 1 + i]
    return np.unique(found)


def minima(found: np.ndarray, block: int = 4096) -> np.ndarray:
    """The smallest value of each hash function over the set."""
    smallest = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), block):
        np.minimum(smallest, (short[at:at + block] * _FACTORS + _OFFSETS).min(axis=1), out=smallest)
    return smallest


def signature(smallest: np.ndarray) -> list[int]:
    """The lowest bits of all minima, first every lowest bit, then every second one."""
    mixed = smallest ^ (smallest >> np.uint32(16))
    packed = np.zeros((BITS, PLANE_WORDS * 8), np.uint8)
    for bit in range(BITS):
        plane = np.packbits((mixed >> np.uint32(bit)) & np.uint32(1))
        packed[bit, :len(plane)] = plane
    return packed.reshape(-1).view("<i8").tolist()


def parity(found: np.ndarray) -> list[int]:
    """A bitmap in which every shingle of the set flips one bit."""
    hits = np.bincount((found >> np.uint64(20)).astype(np.int64) % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS)
    return np.packbits((hits & 1).astype(np.uint8)).view("<i8").tolist()


def least_difference(a: Column, b: Column) -> Column:
    """From two parity bitmaps, a number of shingles that at least are in one set only."""
    differing = F.lit(0)
    for word in range(PARITY_WORDS):
        differing = differing + F.bit_count(a[word].bitwiseXOR(b[word]))
    return differing


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity from two signatures, corrected for bits that are equal by chance."""
    differing = F.lit(0)
    for word in range(PLANE_WORDS):
        planes = [a[p * PLANE_WORDS + word].bitwiseXOR(b[p * PLANE_WORDS + word]) for p in range(BITS)]
        differing = differing + F.bit_count(planes[0].bitwiseOR(planes[1]))
    by_chance = 1 / (1 << BITS)
    return ((1 - differing / MINIMA) - by_chance) / (1 - by_chance)


def _sketch(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands, signatures = [], [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py() or "", words)
                sizes.append(len(found))
                if not len(found):
                    digests.append(None), bands.append(None), signatures.append(None)
                    continue
                smallest = minima(found)
                digests.append(xxh3_128_digest(found.tobytes()))
                bands.append([xxh3_64_intdigest(band.tobytes(), seed) - (1 << 63)
                              for seed, band in enumerate(smallest.reshape(BANDS, BAND_ROWS))])
                signatures.append(signature(smallest))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.list_(pa.int64())),
            ], names=["id", "n_shingles", "digest", "bands", "signature"])
    return run


def may_link(a: Column, b: Column, percent: int) -> Column:
    """False for pairs that surely, or but for a few in a million, are less similar than ``percent`` / 100."""
    both, shared = a.size + b.size, F.least(a.common, b.common)
    return ((100 * shared >= percent * (both - shared))
            & ((100 + percent) * least_difference(a.parity, b.parity) <= (100 - percent) * both)
            & (estimated_similarity(a.signature, b.signature) >= percent / 100 - MARGIN))


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text.as_py() or "", words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([x.tobytes() for x in found], pa.binary()),
                pa.array([parity(x) for x in found], pa.list_(pa.int64())),
            ], names=["id", "found", "parity"])
    return run


def _short_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shingle, by the upper half of its hash; halves that meet only make a shingle seem less rare."""
    for batch in batches:
        for id_, found in zip(batch.column(0), batch.column(1), strict=True):
            short = np.frombuffer(found.as_buffer(), "<u4")[1::2].view(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array([id_.as_py()] * len(short), batch.column(0).type),
                                              pa.array(short)], names=["id", "shingle"])


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                a, b = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                similar.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))
    return run


def find_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                     percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per input row: ``id_col``, ``n_shingles``, ``component_id``
    (smallest id reachable over links, its own included) and ``kept`` (whether
    the row has that id).  Null, empty and wordless texts have no shingles and
    are linked with nothing; so are rows without an id, which have no
    component and are kept.  Rows that share an id count as one document.
    Other columns are not read.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "near-dedup")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = stored(texts.mapInArrow(_sketch(words), f"id {id_type}, n_shingles long, digest binary, "
                                                   "bands array<long>, signature array<long>"), "rows")
    usable = rows.where("id IS NOT NULL AND digest IS NOT NULL")
    classes = stored(usable.groupBy("digest").agg(F.min(F.struct("id", "bands", "signature")).alias("c"))
                     .select("digest", "c.id", "c.bands", "c.signature"), "classes")

    members = classes.select("id", F.explode("bands").alias("bucket"))
    leaders = stored(members.groupBy("bucket").agg(F.min("id").alias("leader"), F.max("id").alias("_last"))
                     .where("leader < _last").drop("_last"), "leaders")
    members = stored(members.join(leaders, "bucket"), "members")
    wanted = members.select("id").distinct()
    sets = stored(texts.join(wanted, "id", "left_semi").mapInArrow(
        _sets(words), f"id {id_type}, found binary, parity array<long>").dropDuplicates(["id"]), "sets")
    own = (sets.select("id", "found").mapInArrow(_short_shingles, f"id {id_type}, shingle int").groupBy("shingle")
           .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")).where("n = 1").groupBy("id").agg(
               F.count(F.lit(1)).alias("own")))
    size = (F.octet_length("found") / 8).cast("long")
    sizes = sets.select("id", "parity", size.alias("size")).join(own, "id", "left")
    common = F.col("size") - F.coalesce("own", F.lit(0))
    signatures = stored(classes.select("id", "bands", "signature").join(sizes, "id").select(
        "id", F.struct("signature", "bands", "parity", "size", common.alias("common")).alias("s")), "signatures")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("found").alias("left")), "a")
                .join(sets.select(F.col("id").alias("b"), F.col("found").alias("right")), "b"))
        return stored(both.select("a", "b", "left", "right").mapInArrow(
            _confirm(percent), f"a {id_type}, b {id_type}"), f"{name}-links")

    def components(links: DataFrame) -> DataFrame:
        edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
        edges = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        return connected_components(edges.select(F.col("src").alias("node")).distinct(), edges)

    with_leader = members.where("leader < id").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    with_leader = (with_leader.join(signatures.select(F.col("id").alias("a"), F.col("s").alias("sa")), "a")
                   .join(signatures.select(F.col("id").alias("b"), F.col("s").alias("sb")), "b")
                   .where(may_link(F.col("sa"), F.col("sb"), percent)).select("a", "b"))
    links = confirmed(with_leader, "leader")
    labels = components(links)

    # What is left: pairs of one bucket, neither its leader, in different components.
    # A pair that shares several buckets is taken from the first of them only.
    label = labels.select(F.col("node").alias("id"), "component")
    leader_label = labels.select(F.col("node").alias("leader"), F.col("component").alias("home"))
    placed = stored(
        members.where("leader < id").join(label, "id", "left").join(leader_label, "leader", "left")
        .join(signatures, "id")
        .select("bucket", "id", "s", F.coalesce("component", "id").alias("component"),
                F.coalesce("home", "leader").alias("home")), "placed")
    outside = placed.where("component != home").select(
        "bucket", F.col("id").alias("a"), F.col("component").alias("ca"), F.col("s").alias("sa"))
    others = placed.select("bucket", F.col("id").alias("b"), F.col("component").alias("cb"), "home",
                           F.col("s").alias("sb"))
    across = outside.join(others, (outside.bucket == others.bucket) & (F.col("ca") != F.col("cb"))
                          & ((F.col("cb") == F.col("home")) | (F.col("a") < F.col("b")))
                          & may_link(F.col("sa"), F.col("sb"), percent)
                          & (outside.bucket == F.array_min(F.array_intersect("sa.bands", "sb.bands")))).select("a", "b").distinct()
    more = confirmed(across, "across")
    if not more.isEmpty():
        labels = components(links.unionByName(more))

    classed = classes.select("digest", F.col("id").alias("node")).join(labels, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component"))
    classed = stored(classed, "components")
    return rows.join(classed, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        (F.col("id").isNull() | (F.col("id") == F.coalesce("component", "id"))).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                     percent: int = 80) -> DataFrame:
    """``docs`` without those linked to a document of smaller id, with all columns."""
    dropped = find_near_copies(docs, id_col, text_col, words, percent).where("NOT kept").select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
