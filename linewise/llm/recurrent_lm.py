"""Log-probabilities of whole documents under a gated recurrent language model.

The network reads one word after another and carries its state through the
whole document.  It predicts the next word in two steps, first a class of
words, then the word in that class, so a word costs two small softmaxes instead
of one over the vocabulary.  It is trained by backpropagation through stretches
of words, whose state comes from the stretch before.

The network knows the most frequent words; all others are one word to it, whose
probability is shared out by how often they occur.  So every word of the corpus
counts, and probabilities of all possible texts add up to one.
"""

from __future__ import annotations

import copy
import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.labelled import HoldOut
from linewise.session import new_work_path

#: Words are ranked by frequency and cut into so many classes of so many words.
CLASSES, CLASS_WORDS = 64, 64

#: The end of a text and all words that the network doesn't know.
END, RARE = 0, 1

#: The network's state, documents trained in parallel (at the start and by each task) and words per stretch.
STATE, START_LANES, TRAIN_LANES, TRAIN_STEPS = 32, 64, 512, 32

#: Weights of networks trained by different tasks are averaged in so many pieces.
PIECES = 32

#: Documents scored in parallel and words that a task scores at a time.
SCORE_LANES, SCORE_WORDS = 256, 2_000_000


def split_words(text: bytes) -> list[bytes]:
    """Runs of characters other than ASCII white space, A to Z in lower case."""
    return text.lower().split()


@dataclass(frozen=True)
class Lanes:
    """Documents dealt over lanes and read side by side, longest lane first.

    ``words`` and ``docs`` have a row for each step and a column for each lane;
    steps after a lane's end have document -1.  ``first`` marks first words.
    """

    words: np.ndarray
    docs: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, docs: list[np.ndarray], most: int) -> Lanes:
        loads = [(0, lane) for lane in range(min(most, len(docs)))]
        dealt: list[list[int]] = [[] for _ in loads]
        for doc in sorted(range(len(docs)), key=lambda d: -len(docs[d])):
            load, lane = loads[0]
            heapq.heapreplace(loads, (load + len(docs[doc]), lane))
            dealt[lane].append(doc)
        lengths = {lane: load for load, lane in loads}
        order = sorted(lengths, key=lambda lane: -lengths[lane])
        shape = (max(lengths.values(), default=0), len(order))
        words, owners, first = np.zeros(shape, np.int32), np.full(shape, -1, np.int32), np.zeros(shape, bool)
        for column, lane in enumerate(order):
            at = 0
            for doc in dealt[lane]:
                end = at + len(docs[doc])
                words[at:end, column], owners[at:end, column], first[at, column] = docs[doc], doc, True
                at = end
        return cls(words, owners, first)

    def stretches(self, steps: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """The words before, the words, their documents and first marks of each stretch, without ended lanes."""
        before = np.vstack([np.zeros_like(self.words[:1]), self.words[:-1]])
        before[self.first] = END
        for at in range(0, len(self.words), steps):
            part = slice(at, at + steps), slice(0, int((self.docs[at] >= 0).sum()))
            yield before[part], self.words[part], self.docs[part], self.first[part]


class RecurrentModel:
    """A gated recurrent network over numbered words; its weights are in ``w``."""

    def __init__(self, counts: np.ndarray, seed: int = 7):
        """``counts`` tells how often each word occurs, to start from; there are CLASSES * CLASS_WORDS at most."""
        random = np.random.default_rng(seed)
        share = np.zeros(CLASSES * CLASS_WORDS)
        share[:len(counts)] = counts
        share = share.reshape(CLASSES, CLASS_WORDS)

        def draw(*shape: int) -> np.ndarray:
            return random.normal(0, 0.1, shape).astype("f4")

        self.w = {
            "input": draw(share.size, 3 * STATE), "state": draw(STATE, 3 * STATE),
            "class": draw(STATE, CLASSES), "class_bias": np.log(share.sum(1) + 1e-3).astype("f4"),
            "word": draw(CLASSES, STATE, CLASS_WORDS), "word_bias": np.log(share + 1e-3).astype("f4"),
        }
        self.moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in self.w.items()}
        self.trained = 0

    def _read(self, before: np.ndarray, first: np.ndarray, state: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The state after each step; ``keep`` takes what training needs."""
        own, states, begins = self.w["input"][before], np.empty((*before.shape, STATE), state.dtype), first.any(axis=1)
        if keep is not None:
            keep += [np.empty_like(states), np.empty_like(states), np.empty_like(states)]
        for step in range(len(before)):
            if begins[step]:
                state = state * ~first[step][:, None]
            old, gates = state @ self.w["state"], own[step, :, :2 * STATE]
            gates += old[:, :2 * STATE]
            np.exp(np.negative(gates, out=gates), out=gates)
            gates += 1
            np.reciprocal(gates, out=gates)
            new = gates[:, STATE:] * old[:, 2 * STATE:]
            new += own[step, :, 2 * STATE:]
            np.tanh(new, out=new)
            if keep is not None:
                keep[0][step], keep[1][step], keep[2][step] = state, old[:, 2 * STATE:], new
            state = np.subtract(state, new, out=states[step])
            state *= gates[:, :STATE]
            state += new
        if keep is not None:
            keep.append(own[:, :, :2 * STATE])
        return states

    def _classes(self, states: np.ndarray) -> np.ndarray:
        """Each class's weight after each state; their shares are its probabilities."""
        weights = states @ self.w["class"]
        weights += self.w["class_bias"]
        return np.exp(weights, out=weights)

    def _words(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
        """The weights of all words in the class of each of the sorted ``words``, and where each class lies."""
        ends = np.searchsorted(words, np.arange(CLASSES + 1) * CLASS_WORDS)
        parts = [(number, slice(ends[number], ends[number + 1])) for number in np.flatnonzero(np.diff(ends))]
        weights = np.empty((len(words), CLASS_WORDS), states.dtype)
        for number, at in parts:
            np.matmul(states[at], self.w["word"][number], out=weights[at])
            weights[at] += self.w["word_bias"][number]
        return np.exp(weights, out=weights), parts

    def log10_of(self, docs: list[np.ndarray], lanes: int = SCORE_LANES, steps: int = 32) -> np.ndarray:
        """Each document's log10 probability; a document is the numbers of its words."""
        total, state = np.zeros(len(docs)), np.zeros((lanes, STATE), self.w["state"].dtype)
        for before, words, owners, first in Lanes.of(docs, lanes).stretches(steps):
            states = self._read(before, first, state[:before.shape[1]])
            state, at = states[-1], _sorted_places(words, owners >= 0)
            words, owners, states = words.ravel()[at], owners.ravel()[at], states.reshape(-1, STATE)[at]
            row, classes, inner = np.arange(len(at)), self._classes(states), self._words(states, words)[0]
            found = classes[row, words // CLASS_WORDS] / classes.sum(1) * inner[row, words % CLASS_WORDS] / inner.sum(1)
            total += np.bincount(owners, np.log10(np.maximum(found, 1e-30), dtype="f8"), len(docs))
        return total

    def fit(self, docs: list[np.ndarray], epochs: int = 2, rate: float = 4e-3, most_lanes: int = START_LANES) -> None:
        """Learn from documents by Adam, one step for each stretch; a later call goes on with the same moments."""
        # With too few documents for each lane, long ones would be left to teach alone.
        lanes = Lanes.of(docs, min(most_lanes, max(START_LANES, len(docs) // 8)))
        last, done = epochs * -(-len(lanes.words) // TRAIN_STEPS), 0
        for _ in range(epochs):
            state = np.zeros((most_lanes, STATE), "f4")
            for before, words, owners, first in lanes.stretches(TRAIN_STEPS):
                slopes, state = self._slopes(before, words, owners >= 0, first, state[:before.shape[1]])
                done += 1
                self.trained += 1
                # Stretches at the end have few lanes left, so they count for less.
                pace = rate * (1 - 0.9 * done / last) * words.shape[1] / lanes.words.shape[1]
                pace *= np.sqrt(1 - 0.999 ** self.trained) / (1 - 0.9 ** self.trained)
                for name, slope in slopes.items():
                    mean, square = self.moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope * slope - square)
                    self.w[name] -= (pace * mean / (np.sqrt(square) + 1e-8)).astype("f4")

    def _slopes(self, before: np.ndarray, words: np.ndarray, real: np.ndarray, first: np.ndarray,
                state: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Slopes of a stretch's mean loss by every weight, and the state at its end."""
        kept: list = []
        states = self._read(before, first, state, kept)
        w, slopes = self.w, {name: np.zeros_like(weights) for name, weights in self.w.items()}
        at = _sorted_places(words, real)
        flat, wanted, row, count = states.reshape(-1, STATE)[at], words.ravel()[at], np.arange(len(at)), np.float32(len(at))

        off = self._classes(flat)
        off /= off.sum(1, keepdims=True) * count
        off[row, wanted // CLASS_WORDS] -= 1 / count
        slopes["class"], slopes["class_bias"] = flat.T @ off, off.sum(0)
        by_state = off @ w["class"].T
        off, parts = self._words(flat, wanted)
        off /= off.sum(1, keepdims=True) * count
        off[row, wanted % CLASS_WORDS] -= 1 / count
        for number, part in parts:
            slopes["word"][number], slopes["word_bias"][number] = flat[part].T @ off[part], off[part].sum(0)
            by_state[part] += off[part] @ w["word"][number].T

        by_step = np.zeros_like(states)
        by_step.reshape(-1, STATE)[at] = by_state
        old, recalled, new, gates = kept
        stay, use = gates[:, :, :STATE], gates[:, :, STATE:]
        # How the two gates and the new state follow from the state's slope, for all steps at once.
        to_new, to_stay, to_use = (1 - stay) * (1 - new * new), (old - new) * stay * (1 - stay), recalled * use * (1 - use)
        by_new, by_old = np.empty_like(states), np.empty((*before.shape, 3 * STATE), state.dtype)
        later, back, begins = np.zeros_like(state), np.ascontiguousarray(w["state"].T), first.any(axis=1)
        for step in range(len(before) - 1, -1, -1):
            now = by_step[step] + later
            np.multiply(now, to_new[step], out=by_new[step])
            np.multiply(now, to_stay[step], out=by_old[step, :, :STATE])
            np.multiply(by_new[step], to_use[step], out=by_old[step, :, STATE:2 * STATE])
            np.multiply(by_new[step], use[step], out=by_old[step, :, 2 * STATE:])
            later = now * stay[step] + by_old[step] @ back
            if begins[step]:
                later *= ~first[step][:, None]
        slopes["state"] = old.reshape(-1, STATE).T @ by_old.reshape(-1, 3 * STATE)
        by_old[:, :, 2 * STATE:] = by_new
        places = before.reshape(-1, 1) * (3 * STATE) + np.arange(3 * STATE)
        np.add.at(slopes["input"].reshape(-1), places.ravel(), by_old.ravel())
        return slopes, states[-1]


def _sorted_places(words: np.ndarray, real: np.ndarray) -> np.ndarray:
    """Places of the real words in the flattened stretch, in the order of their numbers."""
    at = np.flatnonzero(real)
    return at[np.argsort(words.ravel()[at].astype(np.int16), kind="stable")]


@dataclass(frozen=True)
class WordCounts:
    """How often words occur in the corpus: all as a table, the most frequent ones also by name.

    The end of a text is the empty word.  ``network`` numbers the words that the network knows.
    """

    table: DataFrame
    total: int
    distinct: int
    frequent: dict[bytes, int]
    network: dict[bytes, int]


class _Chunk:
    """Documents as arrays of word numbers, counted from 0 in the order of ``words``; 0 is the end of a text."""

    def __init__(self) -> None:
        self.words: defaultdict[bytes, int] = defaultdict()
        self.words.default_factory = self.words.__len__
        self.words[b""]
        self.docs: list[np.ndarray] = []
        self.size = 0

    def add(self, text: bytes) -> None:
        words = split_words(text)
        words.append(b"")
        self.docs.append(np.fromiter(map(self.words.__getitem__, words), np.int32, len(words)))
        self.size += len(words)


def count_words(texts: DataFrame, path: str, most_frequent: int = 1 << 18) -> WordCounts:
    """Counts of all words in the binary column ``text``; at most ``most_frequent`` of them by name."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            counts = np.bincount(np.concatenate(chunk.docs), minlength=len(chunk.words))
            return pa.RecordBatch.from_arrays([pa.array(list(chunk.words), pa.binary()),
                                               pa.array(counts, pa.int64())], names=["word", "n"])

        chunk = _Chunk()
        for batch in batches:
            for text in batch.column(0):
                chunk.add(text.as_py())
                if chunk.size >= SCORE_WORDS:
                    yield counted()
                    chunk = _Chunk()
        if chunk.docs:
            yield counted()

    texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)
    table = texts.sparkSession.read.parquet(path)
    # Frequencies in a few hundred steps show from which one on the words are few enough.
    step = F.floor(F.log2("n") * 16).cast("int")
    steps = sorted(table.groupBy(step.alias("step")).agg(F.count(F.lit(1)), F.sum("n")).collect(), reverse=True)
    least, held = None, 0
    for at, words, _ in steps:
        held += words
        if held > most_frequent:
            break
        least = at
    rows = table.where(step >= least).toArrow().to_pylist() if least is not None else []
    frequent = {row["word"]: row["n"] for row in sorted(rows, key=lambda row: (-row["n"], row["word"]))}
    known = [word for word in frequent if word][:CLASSES * CLASS_WORDS - 2]
    return WordCounts(table, sum(s[2] for s in steps), sum(s[1] for s in steps), frequent,
                      {b"": END} | {word: at for at, word in enumerate(known, 2)})


def fit_model(texts: DataFrame, counts: WordCounts, start_documents: int = 2000) -> RecurrentModel:
    """A network that learned from every text.

    It starts in the driver with about ``start_documents`` texts, chosen by a
    hash over the whole table.  From there each task trains a copy on all of
    its texts, and the mean of the copies, weighted by their words, is the model.
    """
    network, spark = counts.network, texts.sparkSession

    def numbers(text: pa.BinaryScalar) -> np.ndarray:
        return np.array([*[network.get(word, RARE) for word in split_words(text.as_py())], END], np.int16)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [numbers(text).tobytes() for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["ids"])

    share = min(1.0, start_documents / max(counts.frequent.get(b"", 0), 1))
    chosen = texts.where(F.pmod(F.xxhash64("text", F.lit("fit")), F.lit(1_000_000)) < int(share * 1_000_000))
    docs = sorted(chosen.mapInArrow(run, "ids binary").toArrow().column(0).to_pylist())
    start = np.zeros(CLASSES * CLASS_WORDS)
    for word, at in network.items():
        start[at] = counts.frequent.get(word, 0)
    start[RARE] = counts.total - start.sum()
    model = RecurrentModel(start)
    if docs:
        np.random.default_rng(7).shuffle(docs)
        model.fit([np.frombuffer(doc, np.int16) for doc in docs])
    shared = spark.sparkContext.broadcast(model)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, docs, size, learned = None, [], 0, 0
        for text in (text for batch in batches for text in batch.column(0)):
            model = model or copy.deepcopy(shared.value)
            docs.append(numbers(text))
            size += len(docs[-1])
            if size >= SCORE_WORDS:
                model.fit(docs, 1, 1e-3, TRAIN_LANES)
                docs, size, learned = [], 0, learned + size
        if docs:
            model.fit(docs, 1, 1e-3, TRAIN_LANES)
        if model is not None:
            pieces = np.array_split(np.concatenate([w.ravel() for w in model.w.values()]), PIECES)
            yield pa.RecordBatch.from_arrays([
                pa.array(range(PIECES), pa.int32()), pa.array([learned + size] * PIECES, pa.int64()),
                pa.array([piece.tobytes() for piece in pieces], pa.binary())], names=["piece", "words", "weights"])

    def mean(copies: pa.Table) -> pa.Table:
        total, words = 0.0, 0
        for row in sorted(copies.to_pylist(), key=lambda row: (row["words"], row["weights"])):
            total = total + np.frombuffer(row["weights"], "f4").astype("f8") * row["words"]
            words += row["words"]
        return pa.table({"piece": copies["piece"][:1], "weights": pa.array([(total / words).astype("f4").tobytes()])})

    trained = (texts.mapInArrow(train, "piece int, words long, weights binary")
               .groupBy("piece").applyInArrow(mean, "piece int, weights binary").toArrow().sort_by("piece"))
    learned = RecurrentModel(start)
    if len(trained):
        flat, at = np.frombuffer(b"".join(trained["weights"].to_pylist()), "f4"), 0
        for name, w in learned.w.items():
            learned.w[name] = flat[at:at + w.size].reshape(w.shape)
            at += w.size
    return learned


def score_documents(docs: DataFrame, held_out: HoldOut, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every whole document's log10 probability under a model learned from those not held out.

    A text is its words, A to Z in lower case, and one end, which counts as a
    word.  Returns per row ``id_col``, ``held_out``, ``n_tokens``, ``n_known``
    (words that occur in the training texts), ``train_tokens`` (words there),
    ``base_score`` (by the words' frequencies alone, with one added to each
    count) and ``score`` (by the network).  Null and empty texts are an end
    alone; repeated rows are scored each, and other columns are not read.

    Tasks know the counts of the 262,144 most frequent words; those of all
    others are joined.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "recurrent-lm")
    rows = docs.select(F.col(id_col).alias("id"), held_out.of(id_col).alias("held_out"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    training = rows.where(~F.col("held_out")).select("text")
    counts = count_words(training, f"{path}/words")
    model = fit_model(training, counts)
    shared = spark.sparkContext.broadcast((model, counts.frequent, counts.network))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, frequent, network = shared.value

        def scored() -> pa.RecordBatch:
            numbers = np.array([network.get(word, RARE) for word in chunk.words], np.int32)
            seen = np.array([frequent.get(word, 0) for word in chunk.words])
            weight, rare, listed = np.log10(seen + 1.0), numbers == RARE, seen > 0
            words = pa.array(list(chunk.words), pa.binary())
            others = [np.unique(doc[~listed[doc]], return_counts=True) for doc in chunk.docs]
            ends = pa.array(np.cumsum([0, *[len(found) for found, _ in others]]), pa.int32())
            return pa.RecordBatch.from_arrays([
                pa.array(keys, pa.int64()), pa.array(ids, id_type), pa.array(held, pa.bool_()),
                pa.array([len(doc) for doc in chunk.docs], pa.int64()),
                pa.array([int(listed[doc].sum()) for doc in chunk.docs], pa.int64()),
                pa.array([int(rare[doc].sum()) for doc in chunk.docs], pa.int64()),
                pa.array([weight[doc].sum() for doc in chunk.docs], pa.float64()),
                pa.array([weight[doc][rare[doc]].sum() for doc in chunk.docs], pa.float64()),
                pa.array(model.log10_of([numbers[doc] for doc in chunk.docs]), pa.float64()),
                pa.ListArray.from_arrays(ends, words.take(pa.array(np.concatenate([found for found, _ in others])))),
                pa.ListArray.from_arrays(ends, pa.array(np.concatenate([n for _, n in others]), pa.int64())),
            ], names=[name.split()[0] for name in columns])

        chunk, keys, ids, held = _Chunk(), [], [], []
        for batch in batches:
            id_type = batch.column(1).type
            for key, id_, out, text in zip(*[batch.column(c).to_pylist() for c in range(3)], batch.column(3), strict=True):
                chunk.add(text.as_py())
                keys.append(key)
                ids.append(id_)
                held.append(out)
                if chunk.size >= SCORE_WORDS:
                    yield scored()
                    chunk, keys, ids, held = _Chunk(), [], [], []
        if keys:
            yield scored()

    columns = ["key long", f"id {rows.schema['id'].dataType.simpleString()}", "held_out boolean", "n_tokens long",
               "listed long", "n_rare long", "weight double", "rare_weight double", "network double",
               "others array<binary>", "times array<long>"]
    (rows.select(F.monotonically_increasing_id().alias("key"), "id", "held_out", "text")
     .mapInArrow(run, ", ".join(columns)).write.parquet(f"{path}/scored"))
    scored = spark.read.parquet(f"{path}/scored")

    # Words outside the network share the probability that it gives to rare ones, and one part is for unseen words.
    inside = [word for word in counts.network if word in counts.frequent]
    outside = counts.total - sum(counts.frequent[word] for word in inside) + counts.distinct - len(inside) + 1
    others = (scored.select("key", F.inline(F.arrays_zip("others", "times")).alias("word", "times"))
              .join(counts.table, "word").groupBy("key")
              .agg(F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("others_weight"), F.sum("times").alias("found")))
    more = F.coalesce("others_weight", F.lit(0.0))
    return scored.drop("others", "times").join(others, "key", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("listed") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(counts.total).cast("long").alias("train_tokens"),
        (F.col("weight") + more - F.col("n_tokens") * math.log10(counts.total + counts.distinct + 1)).alias("base_score"),
        (F.col("network") + F.col("rare_weight") + more - F.col("n_rare") * math.log10(outside)).alias("score"))
