"""The recurrent language model: slopes, counts against plain Python, and held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from linewise.llm import recurrent_lm
from linewise.llm.labelled import HoldOut
from linewise.llm.recurrent_lm import CLASS_WORDS, CLASSES, Lanes, RecurrentModel, score_documents
from linewise.sources.tables import read_table

HELD_OUT = HoldOut(parts=7, rest=2)


def test_slopes_equal_differences():
    random = np.random.default_rng(3)
    docs = [random.integers(0, 300, n).astype(np.int32) for n in (5, 9, 3, 1)]
    model = RecurrentModel(np.ones(300))
    model.w = {name: w.astype("f8") for name, w in model.w.items()}
    before, words, owners, first = next(Lanes.of(docs, 2).stretches(20))
    state = np.zeros((2, recurrent_lm.STATE))
    slopes, _ = model._slopes(before, words, owners >= 0, first, state)
    total = sum(map(len, docs))
    for name, at in (("state", (3, 40)), ("input", (int(before[1, 0]), 70)), ("class", (2, 1)),
                     ("word", (1, 5, 7)), ("word_bias", (2, 9))):
        losses = []
        for shift in (1e-3, -1e-3):
            model.w[name][at] += shift
            losses.append(-model.log10_of(docs).sum() * math.log(10) / total)
            model.w[name][at] -= shift
        assert abs((losses[0] - losses[1]) / 2e-3 - slopes[name][at]) < 1e-4


def test_probabilities_add_up_and_ignore_company():
    model = RecurrentModel(np.arange(1, CLASSES * CLASS_WORDS + 1))
    every = [np.array([7, word], np.int32) for word in range(CLASSES * CLASS_WORDS)]
    start = model.log10_of([np.array([7], np.int32)])[0]
    assert abs((10 ** (model.log10_of(every) - start)).sum() - 1) < 1e-3
    docs = [np.arange(n, dtype=np.int32) for n in (400, 1, 90, 3)]
    alone = [model.log10_of([doc])[0] for doc in docs]
    assert np.allclose(model.log10_of(docs, lanes=2), alone, rtol=1e-4)


def test_counts_equal_plain_python(spark, monkeypatch):
    monkeypatch.setattr(recurrent_lm, "SCORE_WORDS", 50)
    texts = [None, "", " \n", "The the THE é É", "x\x1cy a b", "one two three " * 30, "never before", "z" * 5000]
    rows = [(i, texts[i % len(texts)], "own") for i in range(60)] + [(None, "the", "own"), (3, "twice", "own"),
                                                                     (3, "twice", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string").repartition(4)
    monkeypatch.setattr(recurrent_lm.count_words, "__defaults__", (4,))
    found = score_documents(docs, HELD_OUT).collect()

    def words(text):
        return (text or "").encode().lower().split() + [b""]

    def out(doc):
        return doc is not None and zlib.crc32(str(doc).encode()) % 7 == 2

    counts = Counter(word for doc, text, _ in rows if not out(doc) for word in words(text))
    n, v = sum(counts.values()), len(counts)
    expected = sorted((str(doc), out(doc), len(words(text)), sum(w in counts for w in words(text)), n, round(sum(
        math.log10((counts[w] + 1) / (n + v + 1)) for w in words(text)), 6)) for doc, text, _ in rows)
    assert sorted((str(r.doc_id), *r[1:5], round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 for r in found)
    assert score_documents(docs.where("false"), HELD_OUT).count() == 0


def test_model_beats_frequencies_on_held_out_documents(spark, sf01):
    rows = score_documents(read_table(spark, sf01, "documents"), HELD_OUT).where("held_out").toPandas()
    assert rows.score.sum() > 0.97 * rows.base_score.sum()
    assert (rows.score > rows.base_score).mean() > 0.9


def test_network_learns_from_every_text(spark, scratch):
    # Made-up words; with no texts to start from, only the pass over all texts can teach their order.
    texts = spark.createDataFrame([("left right " * 2000,)] * 60, "text string").select(F.col("text").cast("binary"))
    counts = recurrent_lm.count_words(texts.repartition(3), f"{scratch}/words")
    model = recurrent_lm.fit_model(texts.repartition(3), counts, 0)
    untrained = RecurrentModel(np.bincount([0] + [2, 3] * 40).astype("f4"))
    doc = [np.array([counts.network[word] for word in [b"left", b"right"] * 40 + [b""]], np.int32)]
    assert model.log10_of(doc)[0] > untrained.log10_of(doc)[0] + 5
