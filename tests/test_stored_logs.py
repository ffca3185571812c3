"""Peak rates, the searchable log and the shareable copy against plain-Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import os
from bisect import bisect_left
from glob import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linewise.operators import access_log as ops
from linewise.plans import access_log, log_search, shared_log
from linewise.sources.tables import read_table
from table_folders import data_root


@pytest.fixture(params=["odd", "sf0.001"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def _first_deliveries(spark, data_dir):
    first = {}
    for r in read_table(spark, data_dir, "access_log").orderBy(F.col("loaded_at").asc_nulls_first()).collect():
        first.setdefault((r.file_name, r.line_no), r.line)
    return spark.createDataFrame([(*key, line) for key, line in first.items()], "file_name string, line_no long, line string")


def _read(lines):
    """Readable lines as the searchable log should hold them."""
    return [(r.file_name, r.line_no, r.line.removeprefix("﻿").split(" ")[0], r.time, r.status, r.request)
            for r in ops.parse_access_log(lines, "drop", "combined").collect()]


def _peaks(times_of):
    expected = {}
    for client, times in times_of.items():
        times.sort()
        within = [bisect_left(times, t + dt.timedelta(seconds=60)) - bisect_left(times, t) for t in times]
        expected[client] = len(times), max(within), times[within.index(max(within))]
    return expected


def test_peak_rates(spark, data_dir):
    times_of = collections.defaultdict(list)
    for row in _read(_first_deliveries(spark, data_dir)):
        times_of[row[2]].append(row[3])
    found = access_log.client_peak_rates(spark, data_dir).collect()
    assert {r.client: tuple(r[1:]) for r in found} == _peaks(times_of)


def test_peaks_across_hours_and_days(spark, scratch):
    start = dt.datetime(2017, 3, 31, 23, 59, 1)
    times = {"a": [0, 30, 59, 60, 61, 61, 118, 119], "b": [0, 60], "c": [58, 58, 59, 117, 118]}
    times = {client: [start + dt.timedelta(seconds=s) for s in seconds] for client, seconds in times.items()}
    rows = [("f", n, f'{client} - - [{t:%d/%b/%Y:%H:%M:%S} +0800] "GET /a HTTP/1.1" 200 5', None)
            for n, (client, t) in enumerate((client, t) for client, own in times.items() for t in own)]
    spark.createDataFrame(rows * 2, "file_name string, line_no long, line string, loaded_at timestamp").write.parquet(
        f"{scratch}/access_log.parquet")
    found = access_log.client_peak_rates(spark, scratch).collect()
    assert {r.client: tuple(r[1:]) for r in found} == _peaks(times)


def test_searches_find_what_the_whole_log_holds(spark, data_dir, scratch):
    lines = read_table(spark, data_dir, "access_log")
    log_search.store_log(lines.unionByName(lines), scratch)
    first = _first_deliveries(spark, data_dir)
    expected = _read(first)
    assert sorted(map(tuple, log_search.search_log(spark, scratch).collect())) == sorted(expected)
    bad = {(r.file_name, r.line_no): r.line for r in spark.read.parquet(f"{scratch}/bad_lines").collect()}
    good = {row[:2] for row in expected}
    assert bad == {(r.file_name, r.line_no): r.line for r in first.collect() if (r.file_name, r.line_no) not in good}

    hot = collections.Counter(row[2] for row in expected).most_common(1)[0][0]
    start = sorted(row[3] for row in expected)[len(expected) // 2]
    end = start + dt.timedelta(hours=1)
    for client, low, high in [(hot, None, None), (None, start, end), (hot, start, None), ("nobody", None, end), ("", None, None)]:
        found = log_search.search_log(spark, scratch, client, low, high).collect()
        assert sorted(map(tuple, found)) == sorted(
            row for row in expected if client in (None, row[2]) and (low is None or row[3] >= low) and (high is None or row[3] < high))


def test_searches_skip_most_of_the_table(spark, sf01, scratch):
    log_search.store_log(read_table(spark, sf01, "access_log"), scratch)
    footers = [pq.read_metadata(path) for path in glob(f"{scratch}/lines/*.parquet")]
    rows = sum(footer.num_rows for footer in footers)

    def read_for(column, value):
        number = footers[0].schema.names.index(column)
        groups = [footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)]
        ranges = [(group.column(number).statistics, group.num_rows) for group in groups]
        return sum(n for stats, n in ranges if stats.min <= value <= stats.max)

    stored = spark.read.parquet(f"{scratch}/lines").orderBy("file_name", "line_no").select("client_hash", "log_time").take(40)
    clients = [read_for("client_hash", r.client_hash) for r in stored]
    times = [read_for("log_time", r.log_time) for r in stored]
    assert max(clients) < rows / 3 and max(times) < rows / 3


def test_shareable_copy(spark, data_dir, scratch):
    lines = read_table(spark, data_dir, "access_log")
    key = b"made up for this test"
    withheld = shared_log.write_shareable_log(lines, key, f"{scratch}/a")
    copy = spark.read.parquet(f"{scratch}/a").collect()
    expected, names = collections.Counter(), collections.defaultdict(set)
    for file_name, line_no, client, time, status, request in _read(lines):
        parts = request.split(" ")
        page = (" ".join(parts[1:-1]) if len(parts) > 2 else request).split("?")[0]
        expected[file_name, line_no, time, page, status] += 1
        names[file_name, line_no].add(client)
    assert collections.Counter((r.file_name, r.line_no, r.log_time, r.page, r.status) for r in copy) == expected
    assert withheld == lines.count() - len(copy) > 0

    pairs = {(r.client, *names[r.file_name, r.line_no]) for r in copy}
    assert len(pairs) == len({p[0] for p in pairs}) == len({p[1] for p in pairs})
    again = shared_log.shareable_access_log(spark, data_dir, key).select("client").distinct().collect()
    other = shared_log.shareable_access_log(spark, data_dir).select("client").distinct().collect()
    assert {r.client for r in again} == {p[0] for p in pairs} and not {r.client for r in other} & {p[0] for p in pairs}


def test_short_keys_are_refused():
    with pytest.raises(ValueError, match="16 bytes"):
        shared_log.pseudonym(b"short")
