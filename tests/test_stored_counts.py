"""The stored hit table: its history, and writers that merge at the same time."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from linewise.plans import incremental

LINE = '1.1.1.1 - - [{}/Mar/2017:00:33:14 +0800] "GET /a/b/c/{} HTTP/1.1" 200 5'


def _lines(spark, *hits):
    return spark.createDataFrame([(LINE.format(day, page),) for day, page in hits], "line string")


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.selectExpr(*columns).collect())


def test_counts_can_be_read_as_they_stood(spark, scratch):
    batches = [[(1, "x"), (1, "x"), (2, "y")], [], [(1, "x"), (3, "z")], [(2, "w")]]
    for number, hits in enumerate(batches):
        assert incremental.merge_batch(spark, scratch, str(number), _lines(spark, *hits, (9, "no/four/segments")))
        assert not incremental.merge_batch(spark, scratch, str(number), _lines(spark, *hits))
    columns = "day(day)", "seg3"
    assert _rows(incremental.read_history(spark, scratch), "batch", *columns, "added", "hits") == [
        (1, 1, "x", 2, 2), (1, 2, "y", 1, 1), (3, 1, "x", 1, 3), (3, 3, "z", 1, 1), (4, 2, "w", 1, 1)]
    stood = [_rows(incremental.read_counts(spark, scratch, after=n), *columns, "hits") for n in range(5)]
    assert stood == [[], [(1, "x", 2), (2, "y", 1)], [(1, "x", 2), (2, "y", 1)],
                     [(1, "x", 3), (2, "y", 1), (3, "z", 1)], [(1, "x", 3), (2, "w", 1), (2, "y", 1), (3, "z", 1)]]
    # Current counts lie in one folder for each day, whatever the number of batches.
    assert len(incremental.read_counts(spark, scratch).inputFiles()) == 3


def test_waiting_batches_are_counted_in_one_pass(spark, scratch, monkeypatch):
    hits = [("007", 1, "x"), ("007", 1, "x"), ("1e3", 1, "x"), ("1e3", 2, "y"), ("2017-03-09", 1, "x")]
    rows = [(batch, LINE.format(day, page)) for batch, day, page in hits] + [("08", "unreadable")]
    lines = spark.createDataFrame(rows, "delivery string, line string")
    count, passes = incremental.ops.access_log_counts, []
    monkeypatch.setattr(incremental.ops, "access_log_counts", lambda *a, **b: passes.append(1) or count(*a, **b))
    assert incremental.merge_batch(spark, scratch, "1e3", lines.where("delivery = '1e3'"))
    assert incremental.merge_batches(spark, scratch, lines, "delivery") == ["007", "08", "2017-03-09"]
    assert incremental.merge_batches(spark, scratch, lines, "delivery") == []
    assert len(passes) == 2
    assert incremental.merged_batches(spark, scratch) == ["1e3", "007", "08", "2017-03-09"]
    assert _rows(incremental.read_history(spark, scratch), "batch", "day(day)", "seg3", "added", "hits") == [
        (1, 1, "x", 1, 1), (1, 2, "y", 1, 1), (2, 1, "x", 2, 3), (4, 1, "x", 1, 4)]
    with pytest.raises(ValueError, match="without a batch id"):
        incremental.merge_batches(spark, scratch, spark.createDataFrame([(None, "x")], "batch string, line string"))


def test_writers_at_the_same_time_lose_nothing(spark, scratch):
    def merge(number):
        return incremental.merge_batch(spark, scratch, str(number), _lines(spark, (1, "x"), (number + 1, "y")))

    with ThreadPoolExecutor(4) as writers:
        assert all(writers.map(merge, range(8)))
    found = _rows(incremental.read_counts(spark, scratch), "day(day)", "seg3", "hits")
    assert found == sorted([(1, "x", 8)] + [(day, "y", 1) for day in range(1, 9)])
    assert sorted(incremental.merged_batches(spark, scratch)) == [str(n) for n in range(8)]
