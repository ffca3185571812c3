"""Streaming jobs that keep running, on small made-up call lines."""

from __future__ import annotations

import random
import time
from datetime import datetime

from linewise.streaming import jobs

SCHEMA = "file_name string, line_no long, line string, loaded_at timestamp"


def _land(spark, folder, rows, files=1):
    spark.createDataFrame(rows, SCHEMA).repartition(files).write.mode("append").parquet(folder)


def test_running_query_counts_files_that_land_later(spark, scratch):
    landing = f"{scratch}/in"
    _land(spark, landing, [("f", 1, "a b 2", None)])
    schema = spark.read.parquet(landing).schema
    queries = jobs.stream_call_pair_stats(spark, landing, schema, f"{scratch}/out", f"{scratch}/state", every="1 second")
    try:
        _land(spark, landing, [("f", 2, "a b 4", None), ("f", 3, "a c 1", None)])
        found, until = set(), time.time() + 60
        while time.time() < until and ("a", "b", 2, 3.0) not in found:
            queries[0].processAllAvailable()
            found = {tuple(r) for r in jobs.read_call_pair_stats(spark, f"{scratch}/out").collect()}
        assert found == {("a", "b", 2, 3.0), ("a", "c", 1, 1.0)}
    finally:
        for query in queries:
            query.stop()


def test_many_small_files_are_one_micro_batch(spark, scratch):
    # Made-up lines of all kinds, each kind readable to one of the jobs.
    lines = ["a b 2", "a,b", '1.1.1.1 - - [01/Mar/2017:00:33:14 +0800] "GET /a/b/c/d HTTP/1.1" 200 5']
    _land(spark, f"{scratch}/in", [("f", i, lines[i % 3], None) for i in range(60)], files=6)
    schema = spark.read.parquet(f"{scratch}/in").schema
    started = [*jobs.stream_access_log_counts(spark, f"{scratch}/in", schema, f"{scratch}/hits", f"{scratch}/s1"),
               *jobs.stream_call_pair_stats(spark, f"{scratch}/in", schema, f"{scratch}/calls", f"{scratch}/s2"),
               *jobs.stream_access_rejects(spark, f"{scratch}/in", schema, f"{scratch}/bad", f"{scratch}/s3")]
    assert [query.lastProgress["batchId"] for query in started] == [0] * 4
    assert [r.hits for r in jobs.read_access_log_counts(spark, f"{scratch}/hits").collect()] == [20]


def test_totals_and_their_rejects_take_many_small_files_together(spark, scratch):
    # Made-up lines, of which the ledger parser can read none.
    _land(spark, f"{scratch}/in", [("f", i, f"no, date {i}", None) for i in range(30)], files=6)
    schema = spark.read.parquet(f"{scratch}/in").schema
    started = jobs.stream_monthly_totals(spark, f"{scratch}/in", schema, f"{scratch}/out", f"{scratch}/state")
    assert [query.lastProgress["batchId"] for query in started] == [0, 0]
    assert jobs.read_appended(spark, f"{scratch}/out/rejects").count() == 30


def test_first_delivery_wins_whatever_the_order(spark, scratch):
    def at(day):
        return datetime(2017, 3, day)
    _land(spark, f"{scratch}/in", [("f", i, f"day {d}", at(d)) for i in range(20) for d in (3, 1, 2)], files=4)
    schema = spark.read.parquet(f"{scratch}/in").schema
    jobs.stream_dedup_access_lines(spark, f"{scratch}/in", schema, f"{scratch}/out", f"{scratch}/state")
    first = jobs.read_first_deliveries(spark, f"{scratch}/out").collect()
    assert sorted((r.line_no, r.line) for r in first) == [(i, "day 1") for i in range(20)]


def test_lines_delivered_again_are_not_appended_again(spark, scratch):
    landing, kept = f"{scratch}/in", {}
    for day, numbers in [(1, range(5)), (2, range(3, 9)), (3, range(9)), (4, range(12))]:
        rows = [("f", i, f"day {day}", datetime(2017, 3, day)) for i in numbers]
        _land(spark, landing, rows * 2, files=2)
        jobs.stream_dedup_access_lines(spark, landing, spark.read.parquet(landing).schema, f"{scratch}/out", f"{scratch}/state")
        before = kept
        found = [(r.line_no, r.line) for r in jobs.read_first_deliveries(spark, f"{scratch}/out").collect()]
        kept = dict(found)
        assert len(found) == len(kept) and before.items() <= kept.items()
    assert kept == {i: f"day {1 if i < 5 else 2 if i < 9 else 4}" for i in range(12)}
