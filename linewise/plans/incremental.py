"""Keeping a stored day-and-path hit table current from new deliveries, with its history.

Merging a batch counts only the batch's lines, adds them to the current counts
of the same days and writes those days anew; other days keep their files.  The
store is a folder with two parts:

* ``data/v=<folder>/day=<d>``: the counts of each day that one merge touched.
* ``log/<n>.json``: the state after batch ``n``: the batches merged so far, the
  folder each of them wrote, and the folder that holds each day's counts.

A batch is merged at the moment its log entry gets its name, which fails if
another writer has taken it.  The loser merges again on top of the winner's
counts, so none are lost.  Readers need the latest entry only, however many
batches there are, and earlier entries still name the counts as they stood.

When several batches wait, their lines are counted together in one pass over
all of them; then each batch's counts are merged as if it had come alone.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Collection

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import access_log as ops
from linewise.session import new_work_path
from linewise.sources.tables import write_table

KEYS = ["day", "seg1", "seg2", "seg3"]
STORED = "seg1 string, seg2 string, seg3 string, added bigint, hits bigint, v string, day date"
WAITING = "day date, seg1 string, seg2 string, seg3 string, hits bigint, batch string"
NOTHING = {"batches": [], "folders": [], "days": {}}


class MergeLog:
    """The numbered states of a store, as small files in any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, store: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._io = spark._jvm.org.apache.commons.io.IOUtils
        conf = spark._jsc.hadoopConfiguration()
        self._files = self._hadoop.Path(store).getFileSystem(conf)
        self._folder = self._files.makeQualified(self._hadoop.Path(f"{store}/log"))
        self._context = self._hadoop.FileContext.getFileContext(self._folder.toUri(), conf)
        self._no_options = spark._sc._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)

    def _path(self, name: str):
        return self._hadoop.Path(self._folder, name)

    def latest(self) -> int:
        """The number of batches merged so far."""
        if not self._files.exists(self._folder):
            return 0
        names = [status.getPath().getName() for status in self._files.listStatus(self._folder)]
        return max([int(name.removesuffix(".json")) for name in names if name[0].isdigit()], default=0)

    def state(self, number: int) -> dict:
        if number == 0:
            return NOTHING
        stream = self._files.open(self._path(f"{number}.json"))
        try:
            return json.loads(self._io.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def add(self, number: int, state: dict) -> bool:
        """Make ``state`` the one after batch ``number``; False if there is one already."""
        staged = self._path(f".{uuid.uuid4().hex}")
        stream = self._files.create(staged)
        stream.write(bytearray(json.dumps(state).encode()))
        stream.close()
        try:
            self._context.rename(staged, self._path(f"{number}.json"), self._no_options)
        except Py4JJavaError as error:
            self._files.delete(staged, False)
            if "FileAlreadyExistsException" in error.java_exception.toString():
                return False
            raise
        return True


def merged_batches(spark: SparkSession, store: str) -> list[str]:
    """Ids of the batches merged so far, in that order."""
    log = MergeLog(spark, store)
    return log.state(log.latest())["batches"]


def _stored(spark: SparkSession, store: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).option("basePath", f"{store}/data").parquet(*folders)


def read_counts(spark: SparkSession, store: str, days: Collection[dt.date] | None = None,
                after: int | None = None) -> DataFrame:
    """The hit table as it is now, or as it stood ``after`` so many batches.

    With ``days`` only their rows; other days' files are not read.
    """
    log = MergeLog(spark, store)
    return _counts(spark, store, log.state(log.latest() if after is None else after), days)


def _counts(spark: SparkSession, store: str, state: dict, days: Collection[dt.date] | None) -> DataFrame:
    wanted = None if days is None else {str(day) for day in days}
    folders = [f"{store}/data/v={v}/day={day}" for day, v in state["days"].items() if wanted is None or day in wanted]
    return _stored(spark, store, folders).select(*KEYS, "hits")


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """``batch``, key, ``added`` and ``hits`` of every count that a batch changed; batches count from 1."""
    log = MergeLog(spark, store)
    folders = log.state(log.latest())["folders"]
    numbers = [(v, number) for number, v in enumerate(folders, 1) if v]
    # One row for each batch.
    batches = spark.createDataFrame(numbers, "v string, batch bigint")
    changed = _stored(spark, store, [f"{store}/data/v={v}" for v, _ in numbers]).where("added > 0")
    return changed.join(F.broadcast(batches), "v").select("batch", *KEYS, "added", "hits")


def merge_batch(spark: SparkSession, store: str, batch_id: str, lines: DataFrame) -> bool:
    """Upsert the path counts of one batch of raw access lines; False if already merged."""
    if batch_id in merged_batches(spark, store):
        return False
    counts = ops.access_log_counts(lines, on_error="drop").persist()
    try:
        days = [row.day for row in counts.select("day").distinct().collect()]
        return _merge_counts(spark, store, batch_id, counts, days)
    finally:
        counts.unpersist()


def merge_batches(spark: SparkSession, store: str, lines: DataFrame, batch_col: str = "batch") -> list[str]:
    """Upsert each batch of raw access lines that isn't merged yet, in the order of the ids in ``batch_col``.

    Returns the ids of the batches merged.  Their counts are staged in the
    session's work folder.
    """
    lines = lines.select(F.col(batch_col).cast("string").alias("batch"), "line")
    found = {row.batch for row in lines.select("batch").distinct().collect()}
    if found & {None, ""}:
        raise ValueError(f"lines without a batch id in {batch_col}")
    waiting = sorted(found - set(merged_batches(spark, store)))
    if not waiting:
        return []
    path = new_work_path(spark, "path-counts")
    fresh = lines.where(F.col("batch").isin(waiting))
    write_table(ops.access_log_counts(fresh, on_error="drop", by=["batch"]), path, ["batch"])
    counts = spark.read.schema(WAITING).parquet(path)
    days = {row.batch: row.days for row in counts.groupBy("batch").agg(F.collect_set("day").alias("days")).collect()}
    return [batch_id for batch_id in waiting
            if _merge_counts(spark, store, batch_id, counts.where(F.col("batch") == batch_id), days.get(batch_id, []))]


def _merge_counts(spark: SparkSession, store: str, batch_id: str, counts: DataFrame, days: list[dt.date]) -> bool:
    """Add a batch's ``counts``, which are of these ``days``, to the store; False if already merged."""
    log = MergeLog(spark, store)
    new = counts.select(*KEYS, F.col("hits").alias("added"), "hits")
    while True:
        number = log.latest()
        state = log.state(number)
        if batch_id in state["batches"]:
            return False
        folder = uuid.uuid4().hex if days else ""
        if days:
            old = _counts(spark, store, state, days).select(*KEYS, F.lit(0).cast("bigint").alias("added"), "hits")
            merged = old.unionByName(new).groupBy(*KEYS).agg(F.sum("added").alias("added"), F.sum("hits").alias("hits"))
            write_table(merged, f"{store}/data/v={folder}", ["day"])
        after = {"batches": [*state["batches"], batch_id], "folders": [*state["folders"], folder],
                 "days": state["days"] | {str(day): folder for day in days}}
        if log.add(number + 1, after):
            return True
