"""Toxicity of documents and of their sentences, learned from document labels only.

Multiple-instance learning: a document is a bag of sentences and is toxic if
at least one of them is.  Each sentence gets a logistic score over its words
and the beginnings of its words; a noisy-or joins them into the document's
score, ``1 - prod(1 - p(sentence))``.  Training fits that joint score to the
documents' labels, which teaches the sentence scores where the offence lies.

Harmless sentences carry a little evidence too, and thousands of them would
add up.  So evidence counts in full only as far as it exceeds what sentences of
clean documents reach; below that, a document is judged by its average sentence,
however long it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.labelled import HoldOut, labelled_sample, read_examples
from linewise.llm.memo import Memo

BUCKETS = 1 << 18
SENTENCE = re.compile(r"[^.!?\n]+")
EDGES = ".,;:!?\"'()[]*$%&#|-"

#: Evidence below the level of clean sentences counts as if a document had this many of them,
#: and no more than so many times that level, which itself is at most this.
AVERAGE_SENTENCES, MOST_LEVELS, MOST_LEVEL = 20, 3, 0.15

#: Sentence scores from here on are reported as offending.
OFFENDING = 0.5


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-case word: itself and its first two to six letters."""
    word = word.strip(EDGES)
    if not word:
        return []
    beginnings = {f"^{word[:n]}" for n in range(2, min(6, len(word)) + 1)}
    return sorted(crc32(f.encode()) % BUCKETS for f in {word, *beginnings})


def sentence_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of all sentences one after another, and the number of features of each."""
    features = Memo(word_features)
    found, sizes = [], []
    for sentence in SENTENCE.findall(text.lower()):
        ids = [f for word in sorted(set(sentence.split())) for f in features[word]]
        if ids:
            found += ids
            sizes.append(len(ids))
    return np.array(found, "<i4"), np.array(sizes, "<f4")


def train(examples: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = 12, batch: int = 64,
          rate: float = 0.3, seed: int = 7) -> np.ndarray:
    """Feature weights, with the sentence bias last, by stochastic gradient descent.

    For a document with sentence logits z, A = sum(log(1 + exp(z))) gives the
    noisy-or score 1 - exp(-A).  Without examples all weights are zero.
    """
    weights = np.zeros(BUCKETS + 1, np.float64)
    weights[-1] = -5.0
    squares = np.full(BUCKETS + 1, 1e-3)
    examples = [e for e in examples if len(e[1])]
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        shuffled = order.permutation(len(examples))
        for at in range(0, len(shuffled), batch):
            chosen = [examples[i] for i in shuffled[at:at + batch]]
            ids = np.concatenate([e[1] for e in chosen])
            sizes = np.concatenate([e[2] for e in chosen]).astype(int)
            sentences = np.array([len(e[2]) for e in chosen])
            labels = np.array([e[0] for e in chosen])
            z = np.add.reduceat(weights[ids], np.cumsum(sizes) - sizes) + weights[-1]
            evidence = np.add.reduceat(np.logaddexp(0, z), np.cumsum(sentences) - sentences)
            # Derivative of the log loss by A, then by each sentence's logit.
            by_document = np.where(labels == 1, -1 / np.expm1(np.clip(evidence, 1e-6, 500)), 1.0)
            by_sentence = np.repeat(by_document, sentences) / (1 + np.exp(-z)) / len(chosen)
            slope = np.bincount(ids, np.repeat(by_sentence, sizes), BUCKETS + 1)
            slope[-1] = by_sentence.sum()
            squares += slope * slope
            weights -= rate * slope / np.sqrt(squares)
    return weights


def clean_level(examples: list[tuple[int, np.ndarray, np.ndarray]], weights: np.ndarray) -> float:
    """The highest evidence of any sentence in a clean document, up to ``MOST_LEVEL``."""
    level = 0.0
    for label, ids, sizes in examples:
        if label == 0 and len(sizes):
            starts = np.cumsum(sizes.astype(int)) - sizes.astype(int)
            level = max(level, np.logaddexp(0, np.add.reduceat(weights[ids], starts) + weights[-1]).max())
    return min(float(level), MOST_LEVEL)


def joint_evidence(evidence: np.ndarray, level: float) -> float:
    """A document's evidence from that of its sentences, where ``level`` is normal for clean ones."""
    if not len(evidence):
        return 0.0
    usual = np.minimum(evidence, level).mean() * AVERAGE_SENTENCES
    return float(np.maximum(evidence - level, 0).sum() + min(usual, MOST_LEVELS * level))


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: HoldOut, label: str = "toxic",
                   id_col: str = "doc_id", text_col: str = "text", most_of_each: int = 2500) -> DataFrame:
    """Score every document's whole text and point out its offending sentences.

    Learns from at most ``most_of_each`` documents of either label outside
    ``held_out``.  Returns one row per input row: ``id_col``, ``held_out``,
    ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``offending``, the
    character ranges and scores of sentences that are toxic by themselves.
    Null, empty and wordless texts score 0, and a text doesn't become toxic by
    its length.  Only the text is scored: other
    columns are not read, and repeated rows get the same score.
    """
    examples = read_examples(docs, labelled_sample(labels, label, held_out, most_of_each, id_col),
                             sentence_features, id_col, text_col)
    learned = train(examples)
    shared = docs.sparkSession.sparkContext.broadcast((learned.astype(np.float32), clean_level(examples, learned)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, level = shared.value
        weights = weights.astype(float)
        bias = float(weights[-1])
        value = Memo(lambda word: float(weights[word_features(word)].sum()))
        weigh = value.__getitem__
        for batch in batches:
            scores, places = [], []
            for item in batch.column(2):
                text = item.as_py() or ""
                sentences = [s for s in SENTENCE.findall(text.lower()) if s.strip()]
                logits = np.array([sum(map(weigh, set(s.split()))) for s in sentences]) + bias
                scores.append(float(-np.expm1(-joint_evidence(np.logaddexp(0, logits), level))))
                places.append([
                    {"start": m.start(), "end": m.end(), "score": p}
                    for m in SENTENCE.finditer(text)
                    if (p := 1 / (1 + np.exp(-bias - sum(map(weigh, set(m[0].lower().split())))))) >= OFFENDING
                ] if scores[-1] >= OFFENDING else [])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(scores, pa.float64()),
                pa.array([int(s >= 0.5) for s in scores], pa.int32()), pa.array(places, spans),
            ], names=[id_col, "held_out", "score", "predicted", "offending"])

    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), held_out.of(id_col).alias("held_out"), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, f"`{id_col}` {id_type}, held_out boolean, score double, predicted int, "
                                "offending array<struct<start: int, end: int, score: double>>")
