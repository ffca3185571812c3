"""Allowing and blocking URLs by rules and, where none fits, by a learned model.

Rules name a host and a path prefix; the longest that fits decides.  Their
verdicts also label URLs, from which gradient-boosted trees learn what blocked
URLs look like: length, depth, digits, character entropy, parameters and how
the URLs under the same host suffix were judged.

Everything is column expressions and Spark's own learning library.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.session import new_work_path

FEATURES = ("chars", "host_chars", "host_parts", "depth", "digit_ratio", "hyphen_ratio", "entropy", "parameters",
            "suffix_share", "suffix_blocked")


class UrlRule(NamedTuple):
    """``verdict`` (allow or block) for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for a null url or one without ``://``."""
    def part(n: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, or null."""
    found = F.when(F.lit(False), F.struct(F.lit("").alias("rule"), F.lit("").alias("verdict")))
    for rule in sorted(rules, key=lambda r: (-len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = found.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                          F.lit(rule.verdict).alias("verdict")))
    return found


def entropy(text: Column) -> Column:
    """Bits per character."""
    def share(char: Column) -> Column:
        return (F.length(text) - F.length(F.replace(text, char, F.lit("")))) / F.length(text)
    chars = F.array_remove(F.array_distinct(F.split(text, "")), "")
    return F.aggregate(chars, F.lit(0.0), lambda total, char: total - share(char) * F.log2(share(char)))


def host_suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -2)


def _lexical(urls: DataFrame) -> DataFrame:
    url, host, path = F.coalesce("_url", F.lit("")), F.col("host"), F.col("path")

    def count(pattern: str) -> Column:
        return (F.length(url) - F.length(F.regexp_replace(url, pattern, ""))).cast("double")

    size = F.greatest(F.length(url), F.lit(1))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return urls.withColumns({
        "chars": F.length(url).cast("double"), "host_chars": F.length(host).cast("double"),
        "host_parts": F.size(F.split(host, r"\.")).cast("double"),
        "depth": F.size(F.array_remove(F.split(path, "/"), "")).cast("double"),
        "digit_ratio": count("[0-9]+") / size, "hyphen_ratio": count("[-_]+") / size, "entropy": entropy(url),
        "parameters": F.size(F.array_remove(F.split(query, "&"), "")).cast("double"),
        "suffix": host_suffix(host),
    })


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], id_col: str = "page_id", url_col: str = "url",
               most_examples: int = 20_000, trees: int = 20) -> DataFrame:
    """Allow or block every row's URL.

    Returns ``id_col``, ``host``, ``path``, ``rule`` (host and path of the
    longest rule that fits, else null), ``verdict`` and ``block_score`` (the
    model's probability, null where a rule decided).  The model learns from
    at most ``most_examples`` distinct URLs that rules judge, taken in the
    order of their hash; how URLs under a host suffix were judged is counted
    over all of them.  Without examples of both verdicts there is nothing
    to learn, and URLs outside the rules get the verdict that all examples
    have, or are allowed.  Null urls have an empty host and path.  Other
    columns are not read; repeated rows are judged alike.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col), F.col(url_col).alias("_url"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))

    spark, work = pages.sparkSession, new_work_path(pages.sparkSession, "url-filter")
    (urls.where("_rule IS NOT NULL").groupBy("_url")
     .agg(F.first("host").alias("host"), F.first("path").alias("path"),
          F.max((F.col("_rule.verdict") == "block").cast("double")).alias("label"))
     .write.parquet(f"{work}/judged"))
    judged = spark.read.parquet(f"{work}/judged")
    (judged.groupBy(host_suffix(F.col("host")).alias("suffix"))
     .agg(F.count(F.lit(1)).alias("urls"), F.sum("label").alias("blocked")).write.parquet(f"{work}/suffixes"))
    suffixes = spark.read.parquet(f"{work}/suffixes")
    n_judged = suffixes.agg(F.coalesce(F.sum("urls"), F.lit(0))).first()[0]
    suffixes = suffixes.select("suffix", (F.col("urls") / max(n_judged, 1)).alias("suffix_share"),
                               ((F.col("blocked") + 0.5) / (F.col("urls") + 1)).alias("suffix_blocked"))

    examples = _lexical(judged.orderBy(F.xxhash64("_url"), "_url").limit(most_examples)).persist()
    try:
        total = examples.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("blocked")).first()
        usual = total.blocked / max(total.n, 1)
        # Both verdicts weigh the same, whichever the rules happen to give more often.
        weight = F.when(F.col("label") == 1, 0.5 / max(usual, 1e-9)).otherwise(0.5 / max(1 - usual, 1e-9))
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

        def vectors(df: DataFrame) -> DataFrame:
            df = df.join(suffixes, "suffix", "left").fillna({"suffix_share": 0.0, "suffix_blocked": 0.5})
            return assembler.transform(df)

        result = [F.col(id_col), "host", "path", F.col("_rule.rule").alias("rule")]
        if 0 < total.blocked < total.n:
            model = GBTClassifier(maxIter=trees, maxDepth=4, seed=7, subsamplingRate=0.8, weightCol="weight").fit(
                vectors(examples).select("features", "label", weight.alias("weight")))
            urls = model.transform(vectors(_lexical(urls)))
            score = F.when(F.col("_rule").isNull(), vector_to_array("probability")[1])
        else:
            score = F.when(F.col("_rule").isNull(), F.lit(usual))
        learned = F.when(score >= 0.5, "block").otherwise("allow")
        return urls.select(*result, F.coalesce("_rule.verdict", learned).alias("verdict"), score.alias("block_score"))
    finally:
        examples.unpersist()
