"""Choosing labelled documents to learn from, and reading what a model needs of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HoldOut:
    """Documents never learned from: those whose id's CRC-32, as text, leaves ``rest`` modulo ``parts``."""

    parts: int
    rest: int

    def of(self, id_col: str) -> Column:
        return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % self.parts == self.rest, F.lit(False))


def labelled_sample(labels: DataFrame, label: str, held_out: HoldOut, most_of_each: int,
                    id_col: str = "doc_id") -> DataFrame:
    """At most ``most_of_each`` documents of either label, as ``id_col, label``.

    Documents are taken in the order of a hash of their id, so the choice is
    repeatable and independent of how the table is stored.  Rows without an id
    or label are left out; of repeated ids the highest label counts.
    """
    known = (labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull() & ~held_out.of(id_col))
             .groupBy(id_col).agg(F.max(label).cast("int").alias("label")))
    order = (F.xxhash64(id_col), F.col(id_col))
    chosen = [known.where(F.col("label") == y).orderBy(*order).limit(most_of_each) for y in (0, 1)]
    return chosen[0].unionByName(chosen[1])


def read_examples(docs: DataFrame, sample: DataFrame, featurize: Callable[[str], tuple[np.ndarray, np.ndarray]],
                  id_col: str = "doc_id", text_col: str = "text") -> list[tuple[int, np.ndarray, np.ndarray]]:
    """``(label, features, weights)`` of each sampled document, in id order.

    ``sample`` has a fixed largest size, so it is broadcast and the documents
    are scanned once without a shuffle; ``featurize`` runs on the executors
    and only feature numbers reach the driver.  Of repeated ids each row counts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [featurize(text.as_py() or "") for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).cast(pa.string()), batch.column(1),
                pa.array([ids.astype("<i4").tobytes() for ids, _ in found], pa.binary()),
                pa.array([weights.astype("<f4").tobytes() for _, weights in found], pa.binary()),
            ], names=["id", "label", "ids", "weights"])

    picked = docs.select(id_col, F.col(text_col).cast("string").alias("_text")).join(F.broadcast(sample), id_col)
    rows = picked.select(id_col, "label", "_text").mapInArrow(
        run, "id string, label int, ids binary, weights binary").toArrow().to_pylist()
    rows.sort(key=lambda row: (row["id"], row["ids"]))
    return [(r["label"], np.frombuffer(r["ids"], "<i4"), np.frombuffer(r["weights"], "<f4")) for r in rows]
