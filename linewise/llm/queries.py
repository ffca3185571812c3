"""The operators applied to a folder of tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds
``documents``, ``labels`` and ``pages`` as parquet tables, and works on every
row and on whole texts.  Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names, unless one is given.
"""

from __future__ import annotations

import os
import string
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.byte_bpe import encode_texts
from linewise.llm.collocations import mine_collocations
from linewise.llm.exact_dedup import find_copies
from linewise.llm.html_text import extract_pages
from linewise.llm.labelled import HoldOut
from linewise.llm.manifest import prove_documents
from linewise.llm.near_dedup import find_near_copies
from linewise.llm.packing import pack_documents
from linewise.llm.quality import fit_quality, score_quality
from linewise.llm.quality_rules import measure_documents
from linewise.llm.recurrent_lm import score_documents
from linewise.llm.toxicity import score_toxicity
from linewise.llm.url_filter import UrlRule, judge_urls
from linewise.llm.warc import archive_pages
from linewise.sources.tables import read_table

#: Documents that the models never learn from, so that they can be judged on them.
TOXICITY_HELD_OUT = HoldOut(parts=5, rest=0)
QUALITY_HELD_OUT = HoldOut(parts=4, rest=2)
LANGUAGE_HELD_OUT = HoldOut(parts=7, rest=2)

#: Which parts of which hosts to crawl.
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir).read_bytes()
    return encode_texts(read_table(spark, data_dir, "documents"), ranks, keep_ids=False)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document's words, symbols and repetitions, and whether the rules keep it."""
    return measure_documents(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document and its offending sentences."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"),
                          TOXICITY_HELD_OUT)


def page_archive(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every page written to WARC archives, with equal payloads stored once, and read back.

    Records hold at most 4 KB of a page, so ordinary pages are split into segments.
    """
    return archive_pages(read_table(spark, data_dir, "pages"), path=path, segment=1 << 12)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl every page's URL, by rule or by a model learned from the rules' verdicts."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to."""
    return find_copies(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality of every document."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"), QUALITY_HELD_OUT)
    rows = docs.select("doc_id", QUALITY_HELD_OUT.of("doc_id").alias("held_out"), "text")
    return score_quality(rows, model).drop("text")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.8 or more of their word pairs."""
    return find_near_copies(read_table(spark, data_dir, "documents"), words=2)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens packed into training sequences of at most 2,048."""
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizer_dir).read_text()
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer, window=2048)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read_table(spark, data_dir, "pages"))


def document_manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document checked against a manifest of the table, after a fifth of the texts lost their capitals.

    Shows that the manifest tells exactly the altered documents from the others.
    """
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return prove_documents(read_table(spark, data_dir, "documents"), F.when(altered, lowered).otherwise(F.col("text")))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of every language among the documents."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a recurrent language model and under word frequencies alone."""
    return score_documents(read_table(spark, data_dir, "documents"), LANGUAGE_HELD_OUT)
