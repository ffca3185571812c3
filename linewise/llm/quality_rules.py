"""Quality rules for documents, applied as a short-circuit cascade.

Each rule is a condition on the text under which a document is rejected.  A
sample tells what each rule costs and how many documents it rejects; rules
then run in order of rejections per cost, and a document that one rule rejects
is not looked at by the next.  The order only saves time: which documents are
kept never depends on it.

Everything is built-in column expressions.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.session import new_work_path

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"

#: A rule gets the text (never null) and is true where the document is to be rejected.
Rule = Callable[[Column], Column]


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def count_matching(text: Column, pattern: str) -> Column:
    """Characters inside matches of ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def word_chars(words: Column) -> Column:
    return F.length(F.array_join(words, ""))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def repeated_words(words: Column, window: int = 3) -> Column:
    """Words inside some ``window``-word stretch that occurs at least twice, the first time included.

    Stretches are told apart by 64-bit hashes.  Where all of them differ, the
    search for the places of repeated ones is skipped.
    """
    def places(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bind(ordered, lambda o: F.transform(
            F.filter(o, lambda x, i: F.coalesce(x.h == F.get(o, i - 1).h, F.lit(False))
                     | F.coalesce(x.h == F.get(o, i + 1).h, F.lit(False))),
            lambda x: x.i))

    def covered(starts: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.transform(
            starts, lambda i: F.array(*[i + k for k in range(window)])))))

    def count(found: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(found) - window)
        hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(window)]))
        return F.when(F.size(found) < window, 0).otherwise(bind(hashes, lambda h: F.when(
            F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(bind(places(h), covered))))

    return bind(words, count)


def too_short(least_words: int = 50) -> Rule:
    return lambda text: F.size(words_of(text)) < least_words


def too_repetitive(percent: int = 50) -> Rule:
    return lambda text: bind(words_of(text), lambda words: 100 * repeated_words(words) > percent * F.size(words))


def _share_above(pattern: str, of: str, percent: int) -> Rule:
    return lambda text: 100 * count_matching(text, pattern) > percent * count_matching(text, of)


#: Rules that a text of any language and size should pass.
TEXT_RULES: Mapping[str, Rule] = {
    # More than one symbol in ten characters: tables, markup and decorated spam.
    "symbols": _share_above(SYMBOLS, r"[^\x20\x09-\x0D]+", 10),
    # Separators between most words.
    "separators": lambda text: 5 * count_matching(text, r"\|+") > F.size(F.split(text, SPACE)),
    # Mostly capital letters.
    "capitals": _share_above(r"\p{Lu}+", r"\p{L}+", 50),
    # Hardly any letters.
    "few_letters": lambda text: 2 * count_matching(text, r"\p{L}+") < count_matching(text, r"[^\x20\x09-\x0D]+"),
    # More than three lines in ten repeat an earlier one, and not just once or twice.
    "repeated_lines": lambda text: bind(duplicate_lines(text), lambda repeated: (
        (repeated > 2) & (10 * repeated > 3 * F.size(F.split(text, "\n"))))),
}


def order_rules(docs: DataFrame, rules: Mapping[str, Rule], text_col: str = "text",
                id_col: str = "doc_id", sample_rows: int = 500) -> list[str]:
    """Rule names by documents rejected per second, the best first.

    Measures each rule on at most ``sample_rows`` documents, chosen from the
    whole table by a hash of their ids; one that rejects none of them comes
    last, the cheapest of those first.
    """
    one_in = max(docs.count() // sample_rows, 1)
    path = new_work_path(docs.sparkSession, "rule-sample")
    (docs.where(F.pmod(F.xxhash64(id_col), F.lit(one_in)) == 0)
     .select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).limit(sample_rows).write.parquet(path))
    sample = docs.sparkSession.read.parquet(path).persist()
    try:
        rows = sample.count()
        gains = {}
        for name, rule in rules.items():
            began = time.perf_counter()
            rejected = sample.where(rule(F.col("text"))).count() if rows else 0
            seconds = time.perf_counter() - began
            gains[name] = (rejected / seconds, -seconds)
        return sorted(rules, key=gains.__getitem__, reverse=True)
    finally:
        sample.unpersist()


def rejected_by(text: Column, rules: Mapping[str, Rule], order: list[str]) -> Column:
    """The first rule in ``order`` that rejects the text, or null; later rules are not evaluated."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    cascade = F.when(F.lit(False), F.lit(None).cast("string"))
    for name in order:
        cascade = cascade.when(rules[name](text), name)
    return cascade


def keep_good(docs: DataFrame, rules: Mapping[str, Rule] | None = None, text_col: str = "text",
              id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns.

    By default texts must also have at least 50 words and not repeat
    themselves over half their length.  A null text counts as empty.
    """
    rules = rules or {"short": too_short(), **TEXT_RULES, "repetitive": too_repetitive()}
    return docs.where(rejected_by(F.col(text_col), rules, order_rules(docs, rules, text_col, id_col)).isNull())


def measure_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      rules: Mapping[str, Rule] = TEXT_RULES) -> DataFrame:
    """Each row's measures and whether it is kept.

    Returns ``id_col``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 50 words, or
    more than half of them repeated) and ``kept``: neither that nor rejected
    by a rule.  A null text has no words and fails.  Other columns are not
    read; repeated rows are judged alike.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    measured = docs.select(F.col(id_col), bind(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        word_chars(words).cast("long").alias("word_chars"),
        count_matching(text, SYMBOLS).cast("long").alias("n_symbols"),
        duplicate_lines(text).cast("long").alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words"),
    )).alias("_m"), text.alias("_text"))
    failed = (F.col("_m.n_words") < 50) | (100 * F.col("_m.n_repeat_words") > 50 * F.col("_m.n_words"))
    verdict = rejected_by(F.col("_text"), rules, order_rules(docs, rules, text_col, id_col))
    return measured.select(id_col, "_m.*", failed.alias("base_failed"),
                           F.when(failed, False).otherwise(verdict.isNull()).alias("kept"))
