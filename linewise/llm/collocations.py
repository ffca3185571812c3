"""Phrases whose words belong together, mined per language.

Stripes: every prefix has a stripe, a table of how often each continuation
comes next.  Tasks build stripes from stretches of text; merged element by
element they give how often each longer phrase occurs.

A phrase can't be frequent unless the phrases inside it are.  So texts are read
three times: for words, for pairs of frequent words, and for what follows
frequent pairs, which is one word or two.  There too each pair inside the
phrase has to be frequent.  Tasks know frequent words
and pairs from a bitmap of hashes of limited size.  A collision there only lets
a phrase be counted in vain; counts are exact and keyed by the words
themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.session import new_work_path

#: Characters between which phrases lie, besides the ends of a text.
PIECE_MARKS = b".,;:!?\n\v\f\r"

#: Stands for such a mark; the byte doesn't occur in UTF-8.
BREAK = b"\xff"
_MARKS_TO_BREAK = bytes(BREAK[0] if byte in PIECE_MARKS else byte for byte in range(256))

#: Words whose stripes are counted together by one task.
CHUNK_WORDS = 3_000_000

#: A bitmap has 16 bits for each phrase in it, but no more than 2 to this power (128 MB).
MOST_BITMAP_BITS = 30

#: Prefixes that occur more often than this share of all words have stripes in several segments.
HEAVY_SHARE, SEGMENTS = 1 / 4096, 64

#: A stripe's continuations are joined by commas, which takes half the room of an array; no word has a comma.
STRIPE_TYPE = "lang string, prefix string, segment int, nexts string, counts array<int>"


def split_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text, A to Z in lower case, with ``BREAK`` where a piece ends."""
    return text.lower().translate(_MARKS_TO_BREAK).replace(BREAK, b" \xff ").split()


def _pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first ^ (first >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + second
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class PhraseFilter:
    """Hashes of frequent words or pairs, as a bitmap of 2 to the power of ``bits`` bits."""

    bits: int
    bitmap: bytes

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes >> np.uint64(64 - self.bits)
        found = np.frombuffer(self.bitmap, np.uint8)[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)
        return (found & 1).astype(bool)


class Chunk:
    """Texts of one language as numbers: 0 for a break, others for the words in ``words``.

    All texts are added before the properties are read.
    """

    def __init__(self, lang: str):
        self.lang, self.size = lang, 0
        self._ids: defaultdict[bytes, int] = defaultdict()
        self._ids.default_factory = self._ids.__len__
        self._ids[BREAK]
        self._texts: list[np.ndarray] = []

    def add(self, text: bytes) -> None:
        words = split_words(text)
        words.append(BREAK)
        self._texts.append(np.fromiter(map(self._ids.__getitem__, words), np.int64, len(words)))
        self.size += len(words)

    @cached_property
    def words(self) -> pa.Array:
        return pa.array([b"", *list(self._ids)[1:]], pa.binary()).cast(pa.string())

    @property
    def tokens(self) -> np.ndarray:
        return np.concatenate([*self._texts, np.zeros(4, np.int64)])

    @cached_property
    def hashes(self) -> np.ndarray:
        return word_hashes(self.lang, self._ids)


def word_hashes(lang: str, words) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(lang)
    return np.array([xxhash.xxh64_intdigest(word, seed) for word in words], np.uint64)


def _count_words(chunk: Chunk) -> pa.RecordBatch:
    counts = np.bincount(chunk.tokens, minlength=len(chunk.words))[1:]
    words = chunk.words[1:]
    return pa.RecordBatch.from_arrays(
        [pa.array([chunk.lang] * len(words), pa.string()), words, pa.array(counts, pa.int64())],
        names=["lang", "word", "n"])


def _stripes(lang: str, prefixes: pa.Array, nexts: pa.Array, hashes: np.ndarray, keys: np.ndarray,
             counts: np.ndarray, heavy: set[tuple[str, str]]) -> pa.RecordBatch:
    """Stripes of one language.

    Each of ``keys`` is a place in ``prefixes``, shifted by 32 bits, and one in ``nexts``, whose ``hashes``
    deal the stripes of ``heavy`` prefixes out to segments.
    """
    spread = np.array([(lang, prefix) in heavy for prefix in prefixes.to_pylist()], bool)
    owners, entries = keys >> 32, keys & 0xFFFFFFFF
    segments = np.where(spread[owners], hashes[entries] % np.uint64(SEGMENTS), 0).astype(np.int64)
    order = np.lexsort((segments, owners))
    owners, entries, counts, segments = owners[order], entries[order], counts[order], segments[order]
    new = np.ones(len(owners), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (segments[1:] != segments[:-1])
    starts = np.flatnonzero(new)
    ends = pa.array(np.append(starts, len(owners)), pa.int32())
    return pa.RecordBatch.from_arrays([
        pa.array([lang] * len(starts), pa.string()), prefixes.take(pa.array(owners[starts])),
        pa.array(segments[starts], pa.int32()),
        pc.binary_join(pa.ListArray.from_arrays(ends, nexts.take(pa.array(entries))), ","),
        pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32())),
    ], names=["lang", "prefix", "segment", "nexts", "counts"])


def _pair_stripes(frequent: PhraseFilter, heavy: set[tuple[str, str]]) -> Callable[[Chunk], pa.RecordBatch]:
    """Which frequent words follow each frequent word."""
    def count(chunk: Chunk) -> pa.RecordBatch:
        tokens = chunk.tokens
        known = frequent.has(chunk.hashes)
        known[0] = False
        known = known[tokens]
        at = np.flatnonzero(known[:-1] & known[1:])
        keys, counts = np.unique(tokens[at] << 32 | tokens[at + 1], return_counts=True)
        return _stripes(chunk.lang, chunk.words, chunk.words, chunk.hashes, keys, counts, heavy)
    return count


def _phrase_stripes(frequent: PhraseFilter, heavy: set[tuple[str, str]]) -> Callable[[Chunk], pa.RecordBatch]:
    """Which word, and which two words, follow each frequent pair, if all pairs on the way are frequent."""
    def count(chunk: Chunk) -> pa.RecordBatch:
        tokens, words, hashes = chunk.tokens, chunk.words, chunk.hashes
        pair = (tokens[:-1] > 0) & (tokens[1:] > 0)
        at = np.flatnonzero(pair)
        pair[at] = frequent.has(_pair_hash(hashes[tokens[at]], hashes[tokens[at + 1]]))
        at = np.flatnonzero(pair[:-2] & pair[1:-1])
        pairs, pair_ids = np.unique(tokens[at] << 32 | tokens[at + 1], return_inverse=True)
        nexts, next_ids = np.unique(tokens[at + 2] << 32 | np.where(pair[at + 2], tokens[at + 3], 0), return_inverse=True)
        keys, counts = np.unique(pair_ids << 32 | next_ids, return_counts=True)

        # What follows a pair is in the order of its first word, so a sum over each such word counts three words.
        owners, thirds, fourths = keys >> 32, nexts[keys & 0xFFFFFFFF] >> 32, nexts[keys & 0xFFFFFFFF] & 0xFFFFFFFF
        new = np.ones(len(keys), bool)
        new[1:] = (owners[1:] != owners[:-1]) | (thirds[1:] != thirds[:-1])
        starts, longer = np.flatnonzero(new), fourths > 0
        sums = np.add.reduceat(counts, starts) if len(starts) else counts
        keys = np.concatenate([owners[starts] << 32 | thirds[starts], keys[longer] + len(words)])
        counts = np.concatenate([sums, counts[longer]])

        next_hashes = np.concatenate([hashes, _pair_hash(hashes[nexts >> 32], hashes[nexts & 0xFFFFFFFF])])
        return _stripes(chunk.lang, _joined(words, pairs), pa.concat_arrays([words, _joined(words, nexts)]),
                        next_hashes, keys, counts, heavy)
    return count


def _joined(words: pa.Array, pairs: np.ndarray) -> pa.Array:
    return pc.binary_join_element_wise(words.take(pa.array(pairs >> 32)), words.take(pa.array(pairs & 0xFFFFFFFF)), " ")


def _read_chunks(texts: DataFrame, count: Callable[[Chunk], pa.RecordBatch], schema: str) -> DataFrame:
    """``count`` applied to stretches of all ``lang, text`` rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks: dict[str, Chunk] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                chunk = chunks.get(lang) or chunks.setdefault(lang, Chunk(lang))
                before = chunk.size
                chunk.add(text.as_py())
                size += chunk.size - before
                if size >= CHUNK_WORDS:
                    yield from map(count, chunks.values())
                    chunks, size = {}, 0
        yield from map(count, chunks.values())

    return texts.mapInArrow(run, schema)


def _merged(stripes: DataFrame, least: int) -> DataFrame:
    """Stripes merged element by element: ``lang, phrase, size, a`` of phrases that occur ``least`` times.

    Stripes travel whole, by prefix and segment; their elements are added where they arrive.
    """
    keys = ["lang", "prefix", "segment"]
    elements = stripes.repartition(*keys).select(
        *keys, F.inline(F.arrays_zip(F.split("nexts", ","), "counts")).alias("next", "n"))
    phrases = elements.groupBy(*keys, "next").agg(F.sum("n").alias("a")).where(F.col("a") >= least).select(
        "lang", F.concat_ws(" ", "prefix", "next").alias("phrase"), "a")
    return phrases.select("lang", "phrase", F.size(F.split("phrase", " ")).alias("size"), "a")


def _filter_of(phrases: DataFrame) -> PhraseFilter:
    """The filter that has all ``lang, phrase`` rows of one or two words."""
    bits = min(max((16 * phrases.count()).bit_length(), 15), MOST_BITMAP_BITS)

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lang, phrase in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                hashes = word_hashes(lang, phrase.split(" "))
                found.append(_pair_hash(hashes[:1], hashes[1:])[0] if len(hashes) > 1 else hashes[0])
            slots = np.array(found, np.uint64) >> np.uint64(64 - bits)
            # Spark numbers a bitmap's bits from 1.
            yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int64) + 1)], names=["slot"])

    parts = (phrases.select("lang", "phrase").mapInArrow(slots, "slot long")
             .groupBy(F.bitmap_bucket_number("slot").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap")).collect())
    bitmap = bytearray(1 << (bits - 3))
    for part, piece in parts:
        bitmap[(part - 1) * len(piece):part * len(piece)] = piece
    return PhraseFilter(bits, bytes(bitmap))


def _frequent_phrases(spark: SparkSession, texts: DataFrame, least: int, path: str) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, size, a`` of all phrases of one to four words, and ``lang, total`` words."""
    words = _read_chunks(texts, _count_words, "lang string, word string, n long")
    words.groupBy("lang", "word").agg(F.sum("n").alias("n")).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    everything = words.agg(F.sum("n")).first()[0] or 0
    ones = words.where(F.col("n") >= least).select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"),
                                                   F.col("n").alias("a"))

    def heavy(phrases: DataFrame) -> set[tuple[str, str]]:
        # By their share there can't be more than 4,096 of them.
        return {(row.lang, row.phrase) for row in phrases.where(F.col("a") > everything * HEAVY_SHARE).collect()}

    _merged(_read_chunks(texts, _pair_stripes(_filter_of(ones), heavy(ones)), STRIPE_TYPE), least).write.parquet(
        f"{path}/pairs")
    twos = spark.read.parquet(f"{path}/pairs")
    _merged(_read_chunks(texts, _phrase_stripes(_filter_of(twos), heavy(twos)), STRIPE_TYPE), least).write.parquet(
        f"{path}/longer")
    return ones.unionByName(twos).unionByName(spark.read.parquet(f"{path}/longer")), totals


def mine_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30,
                      most_covered: int = 80, per_lang: int = 2000) -> DataFrame:
    """The best phrases of two to four words of every language.

    Texts are lower-cased (A to Z), cut into pieces at ``.,;:!?`` and line
    breaks, and these into words at spaces and tabs.  A phrase that occurs
    ``a`` times, at least ``least``, is cut in two where its score
    ``floor(2000000 * a / (l + r))`` is lowest, the first such place counting;
    ``l`` and ``r`` are how often the parts occur.  Phrases inside a longer one
    that makes up ``most_covered`` percent of their occurrences are left out.

    Returns each language's first ``per_lang`` phrases as ``lang, rank, phrase,
    a, l, r, n, score``, where ``n`` counts the language's words; ties go to the
    more frequent phrase, then to the first by its bytes.  A null text has no
    words and a null language is ``und``.  Repeated rows count each; other
    columns are not read.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "collocations")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    phrases, totals = _frequent_phrases(spark, texts, least, path)

    # A phrase inside a much longer one is also inside one that is longer by a word and at least as frequent.
    longer = phrases.where(F.col("size") > 2)
    inner = F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))
    inner = F.when(F.col("size") == 3, inner).otherwise(
        F.array(F.substring_index("phrase", " ", 3), F.substring_index("phrase", " ", -3)))
    none = F.lit(None).cast("long")
    cover = longer.select("lang", F.explode(inner).alias("phrase"), F.lit(None).cast("int").alias("size"),
                          none.alias("a"), F.col("a").alias("cover"))
    (phrases.withColumn("cover", none).unionByName(cover).groupBy("lang", "phrase")
     .agg(F.max("size").alias("size"), F.max("a").alias("a"), F.max("cover").alias("cover"))
     .write.parquet(f"{path}/phrases"))
    phrases = spark.read.parquet(f"{path}/phrases")

    kept = phrases.where((F.col("size") > 1) & (F.col("cover").isNull() | (
        F.lit(100).cast("decimal(20,0)") * F.col("cover") < F.lit(most_covered).cast("decimal(20,0)") * F.col("a"))))
    cuts = kept.select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("first"),
                       F.expr("substring_index(phrase, ' ', k - size)").alias("rest"))
    first = phrases.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    rest = phrases.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    score = F.expr("(cast(a as decimal(20,0)) * 2000000) div (l + r)").alias("score")
    scored = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).select(
        "lang", "phrase", "a", F.struct(score, "k", "l", "r").alias("cut"))
    scored = scored.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min("cut").alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    rank = F.expr("row_number() over (partition by lang order by score desc, a desc, phrase)").cast("long")
    best = scored.withColumn("rank", rank).where(F.col("rank") <= per_lang)
    return best.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
