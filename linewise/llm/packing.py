"""Packing tokenized documents into fixed-length training sequences.

Bounded-space online packing: each task keeps a fixed number of open windows.
A document's last, partial stretch goes into the open window it fills best;
when it fits none, the fullest window is topped up with its head and emitted.
So memory does not grow with the input, every emitted sequence is full, and
only a few open windows per task remain.  Those leftovers are merged the same
way by groups of tasks until one group is left, whose last tokens are cut at
powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.word_tokens import WordTokens
from linewise.session import new_work_path

#: Tasks whose open windows are merged by one task of the next round.
MERGE_FAN_IN = 64

#: Sequence ids are round, group and running number, so they never meet.
GROUP_UNIT, ROUND_UNIT = 1 << 28, 1 << 58


class Windows:
    """Open windows of one task; finished pieces gather in ``rows``."""

    def __init__(self, size: int, most: int, first_id: int, keep_ids: bool):
        self.size, self.most, self.next_id, self.keep_ids = size, most, first_id, keep_ids
        self.open: list[list] = []  # each holds its used length, then its pieces
        self.rows: list[tuple] = []

    def _emit(self, pieces: list[tuple]) -> None:
        at = 0
        for doc, start, ids, total in pieces:
            kept = ids.tobytes() if self.keep_ids else None
            self.rows.append((doc, start, len(ids), zlib.crc32(ids), total, self.next_id, at, False, kept))
            at += len(ids)
        self.next_id += 1

    def add(self, doc, start: int, ids: np.ndarray, total: int) -> None:
        """Place one stretch of a document's ids, cutting it where a window ends."""
        while len(ids) >= self.size:
            self._emit([(doc, start, ids[:self.size], total)])
            start, ids = start + self.size, ids[self.size:]
        if not len(ids):
            return
        fitting = [w for w in self.open if w[0] + len(ids) <= self.size]
        if fitting:
            window = max(fitting, key=lambda w: w[0])
        elif len(self.open) < self.most:
            window = [0]
            self.open.append(window)
        else:
            fullest = max(self.open, key=lambda w: w[0])
            head = self.size - fullest[0]
            self._emit([*fullest[1:], (doc, start, ids[:head], total)])
            start, ids = start + head, ids[head:]
            fullest[:] = [0]
            window = fullest
        window[0] += len(ids)
        window.append((doc, start, ids, total))
        if window[0] == self.size:
            self._emit(window[1:])
            self.open.remove(window)

    def leave(self) -> None:
        """Hand the open windows' pieces on to the next round, with their ids."""
        for window in self.open:
            for doc, start, ids, total in window[1:]:
                self.rows.append((doc, start, len(ids), 0, total, self.next_id, 0, True, ids.tobytes()))
        self.open = []

    def close(self) -> None:
        """Fill windows from one another; cut the last one at powers of two, which need no padding."""
        rest, self.open = [piece for window in self.open for piece in window[1:]], []
        left = sum(len(piece[2]) for piece in rest)
        while left:
            room = min(self.size, 1 << (left.bit_length() - 1))
            left -= room
            pieces = []
            while room:
                doc, start, ids, total = rest.pop(0)
                if len(ids) > room:
                    rest.insert(0, (doc, start + room, ids[room:], total))
                    ids = ids[:room]
                pieces.append((doc, start, ids, total))
                room -= len(ids)
            self._emit(pieces)

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [[] for _ in schema]
        self.rows = []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
        )


def _schema(id_type: pa.DataType) -> pa.Schema:
    long = pa.int64()
    return pa.schema([("doc_id", id_type), ("start", long), ("length", long), ("ids_crc32", long),
                      ("doc_tokens", long), ("sequence_id", long), ("offset", long), ("left", pa.bool_()),
                      ("ids", pa.binary())])


def pack_documents(df: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 2048, open_windows: int = 16, end_id: int = 1,
                   keep_ids: bool = False) -> DataFrame:
    """Pack every document's tokens into sequences of at most ``window`` tokens.

    A document is its text's ids, then ``end_id``; a null or empty text is
    ``end_id`` alone.  Returns one row per piece: ``doc_id``, ``start`` (the
    document's ids before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence; with ``keep_ids`` also ``ids`` in that
    binary form.  Every id lies in exactly one piece.  All sequences are full
    except at most a handful at the very end, whose lengths are powers of two.

    Other columns of ``df`` are not read.  Repeated rows are packed each; an
    empty table gives no sequences.  The first round is written to the shared
    work folder, so a lost executor cannot deal pieces differently later.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(shared.value)
        windows = Windows(window, open_windows, TaskContext.get().partitionId() * GROUP_UNIT, keep_ids)
        schema = None
        for batch in batches:
            schema = schema or _schema(batch.column(0).type)
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(tokens.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                windows.add(doc, 0, ids, len(ids))
            yield windows.take(schema)
        if schema:
            windows.leave()
            yield windows.take(schema)

    def merge(rounds: int, last: bool):
        def run(key: tuple, rows: pa.Table) -> pa.Table:
            group = key[0].as_py()
            windows = Windows(window, open_windows, rounds * ROUND_UNIT + group * GROUP_UNIT, keep_ids)
            rows = rows.sort_by([("sequence_id", "ascending"), ("doc_id", "ascending"), ("start", "ascending")])
            for row in rows.select(["doc_id", "start", "ids", "doc_tokens"]).to_pylist():
                windows.add(row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4"), row["doc_tokens"])
            if last:
                windows.close()
            else:
                windows.leave()
            return pa.Table.from_batches([windows.take(_schema(rows.schema.field("doc_id").type))])
        return run

    id_type = df.schema[id_col].dataType.simpleString()
    columns = (f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
               "offset long, left boolean, ids binary")
    path = new_work_path(spark, "packing")
    texts = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    texts.mapInArrow(first, columns).write.parquet(f"{path}/0")
    packed = spark.read.schema(columns).parquet(f"{path}/0")
    done = packed.where(~F.col("left"))
    rounds = 0
    while True:
        rounds += 1
        rest = packed.where("left")
        task = F.shiftright("sequence_id", 28) % (1 << 30)
        highest = rest.agg(F.max(task)).first()[0]
        if highest is None:
            break
        last = highest < MERGE_FAN_IN
        grouped = rest.groupBy(F.floor(task / MERGE_FAN_IN).alias("group"))
        grouped.applyInArrow(merge(rounds, last), columns).write.parquet(f"{path}/{rounds}")
        packed = spark.read.schema(columns).parquet(f"{path}/{rounds}")
        done = done.unionByName(packed.where(~F.col("left")))
        if last:
            break
    return done.drop("left") if keep_ids else done.drop("left", "ids")
