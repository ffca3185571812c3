"""Exact deduplication of texts with an extendible-hash index on shared files.

Every text has a 64-bit key.  The leading bits of the keys lead through a
directory to buckets; an overfull bucket is split by one more bit, and the
directory doubles whenever a bucket needs more bits than it has.  The index
lists one entry per distinct text, laid out by bucket and key in the shared
work folder.  The directory only lays out the index: copies are found by
grouping on key and text.  Texts whose keys collide stay apart, because the tasks that own
their keys compare the texts' bytes, not just their keys.

Everything is DataFrame operations.  Copies are combined before any shuffle,
so a text that makes up much of the table costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.session import new_work_path

#: Most leading key bits the directory uses; it has at most 65,536 slots.
DIRECTORY_BITS = 16


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def grow_directory(keys_at: dict[int, int], bucket_keys: int, most_bits: int = DIRECTORY_BITS) -> list[tuple[int, int]]:
    """The directory, as each slot's ``(bucket's first slot value, bucket's bits)``.

    ``keys_at`` counts keys by their leading ``most_bits`` bits.  Starts with
    one slot and one bucket and splits until no bucket holds more than
    ``bucket_keys`` keys or is out of bits.
    """
    def held(first: int, bits: int) -> int:
        low = first << (most_bits - bits)
        return totals[low + (1 << (most_bits - bits))] - totals[low]

    totals = [0]
    for value in range(1 << most_bits):
        totals.append(totals[-1] + keys_at.get(value, 0))
    slots, depth, at = [(0, 0)], 0, 0
    while at < len(slots):
        first, bits = slots[at]
        if bits == most_bits or held(first, bits) <= bucket_keys:
            at += 1 << (depth - bits)
            continue
        if bits == depth:
            slots = [slot for slot in slots for _ in range(2)]
            depth, at = depth + 1, at * 2
        half = 1 << (depth - bits - 1)
        slots[at:at + 2 * half] = [(2 * first, bits + 1)] * half + [(2 * first + 1, bits + 1)] * half
    return slots


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                bucket_keys: int = 20_000) -> DataFrame:
    """The group of equal texts that each row belongs to.

    Texts are equal when identical after ``normalised``.  Returns one row per
    input row: ``id_col``, ``keep_id`` (smallest id among equal texts),
    ``group_size``, ``kept`` (whether the row has that id) and ``text_sha256``
    of the normalised text.  Rows without an id never displace others: they
    are kept only if their whole group has none.  Rows repeated with the same
    id count each and are kept alike.  Other columns are not read.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "exact-dedup")
    texts = docs.select(F.col(id_col).alias("_id"), normalised(F.col(text_col)).alias("_body"))
    texts = texts.withColumn("_key", F.xxhash64("_body"))

    texts.select("_id", "_key", F.unhex(F.sha2(F.col("_body").cast("binary"), 256)).alias("_digest")) \
        .write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")

    leading = F.shiftrightunsigned("_key", 64 - DIRECTORY_BITS)
    counts = rows.select("_key").distinct().groupBy(leading.cast("int").alias("at")).count().collect()
    slots = grow_directory({row["at"]: row["count"] for row in counts}, bucket_keys)
    depth = len(slots).bit_length() - 1
    directory = spark.createDataFrame(
        [(slot, first << (DIRECTORY_BITS - bits)) for slot, (first, bits) in enumerate(slots)], "_slot int, _bucket int")
    slot = F.shiftrightunsigned("_key", 64 - depth).cast("int") if depth else F.lit(0)

    # Grouping by the text itself compares bytes; colliding keys become separate entries.
    entries = texts.groupBy("_key", "_body").agg(F.min("_id").alias("_keep"), F.count(F.lit(1)).alias("_size"))
    entries = (entries.select("_key", F.unhex(F.sha2(F.col("_body").cast("binary"), 256)).alias("_digest"),
                              "_keep", "_size", slot.alias("_slot"))
               .join(F.broadcast(directory), "_slot").drop("_slot"))
    (entries.repartitionByRange("_bucket", "_key").sortWithinPartitions("_bucket", "_key", "_digest")
     .write.parquet(f"{path}/index"))
    index = spark.read.parquet(f"{path}/index")

    found = rows.join(index, ["_key", "_digest"])
    return found.select(
        F.col("_id").alias(id_col), F.col("_keep").alias("keep_id"), F.col("_size").alias("group_size"),
        F.col("_id").eqNullSafe(F.col("_keep")).alias("kept"), F.lower(F.hex("_digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, that of the smallest id, with all its columns."""
    def row(id_: Column, sha256: Column) -> Column:
        return F.concat(F.coalesce(id_.cast("string"), F.lit("")), F.lit("|"), sha256)

    key = "_row"
    while key in docs.columns:
        key += "_"
    kept = find_copies(docs, id_col, text_col).where("kept")
    kept = kept.select(row(F.col(id_col), F.col("text_sha256")).alias(key))
    sha256 = F.sha2(normalised(F.col(text_col)).cast("binary"), 256)
    return (docs.withColumn(key, row(F.col(id_col), sha256)).join(kept, key, "left_semi")
            .dropDuplicates([key]).select(*docs.columns))
