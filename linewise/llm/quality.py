"""Document quality by supervised subword embeddings.

Every word is the sum of learned vectors for itself and its character n-grams,
hashed into a fixed table.  A document is the average of its words' vectors,
and a softmax layer turns it into a probability per class.  Two words that
every text shares carry what single words cannot: one stands wherever a word
repeats the one before, another for the text's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linewise.llm.labelled import HoldOut, labelled_sample, read_examples
from linewise.llm.memo import Memo

BUCKETS = 1 << 17
REPEATED = "\x00again"
NGRAMS = (3, 4)


def word_features(word: str) -> list[int]:
    """Hashed features of a word: itself and its character n-grams, with marks for its ends."""
    marked = f"<{word}>"
    grams = [marked[i:i + n] for n in NGRAMS for i in range(len(marked) - n + 1)]
    return [crc32(f.encode()) % BUCKETS for f in (word, *grams)]


def size_word(words: int) -> str:
    return f"\x00size{words.bit_length()}"


def document_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of a text and each one's share per word."""
    words = text.split()
    features = Memo(word_features)
    again = sum(map(eq, words, words[1:]))
    ids = [f for word in [*words, size_word(len(words))] for f in features[word]]
    ids += features[REPEATED] * again
    found, counts = np.unique(np.array(ids, np.int64), return_counts=True)
    return found, counts / (len(words) + 1 + again)


def train(examples: list[tuple[int, np.ndarray, np.ndarray]], size: int = 8, epochs: int = 8, batch: int = 32,
          rate: float = 0.2, seed: int = 7) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word-part vectors, class vectors and class biases by stochastic gradient descent.

    Steps are scaled by each parameter's past slopes.  Both labels weigh the
    same however often each occurs.  Without examples both classes stay even.
    """
    random = np.random.default_rng(seed)
    parts = random.uniform(-1 / size, 1 / size, (BUCKETS, size))
    classes, biases = random.uniform(-1, 1, (2, size)), np.zeros(2)
    past_parts, past_classes, past_biases = np.full(BUCKETS, 1e-4), np.full((2, size), 1e-4), np.full(2, 1e-4)
    share = np.bincount([e[0] for e in examples], minlength=2) / max(1, len(examples))
    for _ in range(epochs):
        order = random.permutation(len(examples))
        for at in range(0, len(order), batch):
            chosen = [examples[i] for i in order[at:at + batch]]
            ids = np.concatenate([e[1] for e in chosen])
            weights = np.concatenate([e[2] for e in chosen]).astype(float)
            lengths = np.array([len(e[1]) for e in chosen])
            labels = np.array([e[0] for e in chosen])
            averages = np.add.reduceat(parts[ids] * weights[:, None], np.cumsum(lengths) - lengths)
            logits = averages @ classes.T + biases
            wrong = np.exp(logits - logits.max(1, keepdims=True))
            wrong /= wrong.sum(1, keepdims=True)
            wrong[np.arange(len(labels)), labels] -= 1
            wrong *= (0.5 / share[labels] / len(labels))[:, None]
            slope = np.repeat(wrong @ classes, lengths, axis=0) * weights[:, None]
            touched, place = np.unique(ids, return_inverse=True)
            by_part = np.stack([np.bincount(place, slope[:, k]) for k in range(size)], axis=1)
            past_parts[touched] += (by_part ** 2).mean(1)
            parts[touched] -= rate * by_part / np.sqrt(past_parts[touched])[:, None]
            by_class, by_bias = wrong.T @ averages, wrong.sum(0)
            past_classes += by_class ** 2
            past_biases += by_bias ** 2
            classes -= rate * by_class / np.sqrt(past_classes)
            biases -= rate * by_bias / np.sqrt(past_biases)
    return parts, classes, biases


def fit_quality(docs: DataFrame, labels: DataFrame, held_out: HoldOut, label: str = "quality",
                id_col: str = "doc_id", text_col: str = "text", most_of_each: int = 1500) -> np.ndarray:
    """Learn from at most ``most_of_each`` documents of either label outside ``held_out``.

    Returns what scoring needs: how far each word part moves the softmax
    between the two classes, and the bias last.
    """
    examples = read_examples(docs, labelled_sample(labels, label, held_out, most_of_each, id_col),
                             document_features, id_col, text_col)
    parts, classes, biases = train(examples)
    return np.append(parts @ (classes[1] - classes[0]), biases[1] - biases[0]).astype(np.float32)


def score_quality(docs: DataFrame, model: np.ndarray, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    A null text counts as empty; empty texts are scored by their size alone.
    All columns of ``docs`` are kept, except that columns already named
    ``score`` or ``predicted`` are replaced; repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score", "predicted")
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value.astype(float)
        value = Memo(lambda word: float(weights[word_features(word)].sum()))
        weigh = value.__getitem__
        for batch in batches:
            logits = []
            for item in batch.column(at):
                words = (item.as_py() or "").split()
                again = sum(map(eq, words, words[1:]))
                total = sum(map(weigh, words)) + weigh(size_word(len(words))) + again * weigh(REPEATED)
                logits.append(total / (len(words) + 1 + again) + weights[-1])
            scores = 1 / (1 + np.exp(-np.clip(np.array(logits, float), -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()),
                 pa.array((scores >= threshold).astype(np.int32), pa.int32())],
                names=[*batch.schema.names, "score", "predicted"],
            )

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{kept}, score double, predicted int")


def keep_predicted(docs: DataFrame, model: np.ndarray, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with all their columns under any name."""
    renamed = docs.toDF(*[f"own_{i}" for i in range(len(docs.columns))])
    scored = score_quality(renamed, model, threshold, renamed.columns[docs.columns.index(text_col)])
    return scored.where("predicted = 1").select(*renamed.columns).toDF(*docs.columns)
