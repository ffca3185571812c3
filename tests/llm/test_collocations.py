"""Collocations against a plain-Python count, on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from linewise.llm import collocations
from linewise.llm.collocations import mine_collocations


def _plain(rows, least, per_lang):
    counts, totals = {}, Counter()
    for _, lang, text in rows:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            own.update(tuple(words[i:i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    found = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in frequent.items():
            inside = [f for q, f in frequent.items() if len(q) > len(p) and any(
                q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if all(100 * f < 80 * a for f in inside):
                score, _, left, right = min(
                    (2000000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:per_lang], 1):
            found.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def _rows(seed):
    rng = random.Random(seed)
    words = ["the", "The", "of", "new", "york", "city", "é", "É", "a b", "x\x1cy", "中", "long-word"]
    rows = [(i, rng.choice(["en", "fr", None, "und"]), "".join(
        rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", " ?"])
        for _ in range(rng.randrange(60)))) for i in range(150)]
    return rows + [(1, "en", None), (2, "en", ""), (3, None, " \t"), (4, "en", "go go go go go go " * 40),
                   (5, "de", "New York City " * 9), (5, "de", "New York City " * 9)]


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    schema = "doc_id long, lang string, text string"
    for seed, chunk in ((1, 3_000_000), (2, 500)):
        monkeypatch.setattr(collocations, "CHUNK_WORDS", chunk)
        rows = _rows(seed)
        docs = spark.createDataFrame(rows, schema).selectExpr("*", "1 as phrase", "2 as n").repartition(5)
        found = mine_collocations(docs, least=5, per_lang=40)
        assert sorted(map(tuple, found.collect())) == _plain(rows, 5, 40)
    assert mine_collocations(spark.createDataFrame([], schema)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    row = spark.range(1).selectExpr(
        "(cast(9000000000000000 as decimal(20,0)) * 2000000) div (9000000000000001L + 9000000000000003L) as s").first()
    assert row.s == 2000000 * 9000000000000000 // (9000000000000001 + 9000000000000003)


def test_only_frequent_phrases_are_stored(spark, monkeypatch, scratch):
    monkeypatch.setattr(collocations, "new_work_path", lambda *_: f"{scratch}/work")
    rng = random.Random(3)
    rows = [(i, "en", " ".join(rng.choice("abcd") for _ in range(40))) for i in range(60)]
    mine_collocations(spark.createDataFrame(rows, "doc_id long, lang string, text string"), least=6).collect()
    stored = {name: spark.read.parquet(f"{scratch}/work/{name}").collect() for name in ("pairs", "longer")}
    expected = Counter(" ".join(words[i:i + n]) for words in (text.split() for _, _, text in rows)
                       for n in (2, 3, 4) for i in range(len(words) - n + 1))
    expected = {phrase: a for phrase, a in expected.items() if a >= 6}
    assert {r.phrase: r.a for name in stored for r in stored[name]} == expected
    assert {r.size for r in stored["pairs"]} == {2} and {r.size for r in stored["longer"]} == {3, 4}


def test_phrases_of_three_words_travel_in_the_stripe_of_their_pair():
    chunk = collocations.Chunk("en")
    chunk.add(b"new york city hall, new york city, new york state")
    everything = collocations.PhraseFilter(15, b"\xff" * 4096)
    stripes = {r["prefix"]: dict(zip(r["nexts"].split(","), r["counts"], strict=True))
               for r in collocations._phrase_stripes(everything, set())(chunk).to_pylist()}
    assert stripes == {"new york": {"city": 2, "city hall": 1, "state": 1}, "york city": {"hall": 1}}
    split = collocations._phrase_stripes(everything, {("en", "new york")})(chunk).to_pylist()
    assert len({r["segment"] for r in split if r["prefix"] == "new york"}) > 1
