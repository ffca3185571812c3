"""Links, page flows, the search index and the stored hit table, worked out by hand on made-up lines."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from linewise.plans import access_log, incremental, search_index

DAY = dt.date(2017, 3, 9)
SCHEMA = "file_name string, line_no bigint, line string, loaded_at timestamp"


def _request(path, time="00:33:14", status="200", more="", client="10.0.0.1", day="9"):
    return f'{client} - - [{day}/Mar/2017:{time} +0800] "GET {path} HTTP/1.1" {status} 5{more}'


def _save(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/access_log.parquet")


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_broken_links(spark, scratch):
    lines = [
        _request("/a b?q=1", status="404", more=' "http://x/" "agent"'),
        _request("/a b?q=1", status="404", more=' "http://x/" "agent"', day="8") + "\r",
        _request("/a", status="404", more=' "-" "agent"'), _request("/a", status="404", more=' "" "agent"'),
        _request("/a", status="404"), _request("/a", more=' "http://x/" "agent"'),
        _request("/a", status="404", more=' "http://X/"'), "bad", "",
        '1 - - [9/Mar/2017:00:33:14 +0800] "GET /only" 404 5 "http://x/" "agent"',
    ]
    _save(spark, scratch, [("f", i, line, None) for i, line in enumerate(lines)])
    assert _rows(access_log.broken_links(spark, scratch), "referrer", "path") == [
        ("http://X/", "/a", 1, DAY, DAY), ("http://x/", "/a b?q=1", 2, dt.date(2017, 3, 8), DAY),
        ("http://x/", "GET /only", 1, DAY, DAY)]


def test_page_flows(spark, scratch):
    early, late = dt.datetime(2017, 3, 9), dt.datetime(2017, 3, 10)
    _save(spark, scratch, [
        ("f", 1, _request("/a?x=1", "00:50:00"), None), ("f", 1, _request("/a?x=1", "00:50:00"), late),
        ("f", 2, _request("/b", "01:20:00"), early),  # exactly 30 minutes later, in the next hour
        ("f", 3, _request("/b", "01:20:00", "404"), early),  # a reload at the same time
        ("f", 4, _request("/c", "01:50:01"), early),  # too late to follow
        ("f", 5, "unreadable", early), ("f", 5, _request("/d", "01:51:00"), late),  # the first delivery counts
        ("g", 1, _request("/a", "23:59:59", client="other"), None),
        ("g", 2, _request("/b", "00:00:01", client="other", day="10"), None),
    ])
    assert _rows(access_log.page_flows(spark, scratch), "from_page") == [("/a", "/b", 2, 2), ("/b", "/b", 1, 1)]


def test_search_index_finds_words_without_the_texts(spark, scratch):
    lines = [("f", 2, "b a a"), ("f", 1, "﻿a"), ("g", 1, "A\ta"), ("g", 2, "")]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(
        f"{scratch}/text_lines.parquet")
    index = search_index.text_search_index(spark, scratch, f"{scratch}/index")
    assert _rows(index, "word", "file_name") == [
        ("A", "g", 1, [1]), ("a", "f", 3, [1, 2]), ("a", "g", 1, [1]), ("b", "f", 1, [2])]
    found = search_index.find_word(spark, f"{scratch}/index", "b")
    assert _rows(found, "file_name") == [("b", "f", 1, [2])]
    assert "EqualTo(word,b)" in found._jdf.queryExecution().toString()


def test_merging_rewrites_only_the_days_of_the_batch(spark, scratch):
    def merge(batch, *lines):
        return incremental.merge_batch(spark, scratch, batch, spark.createDataFrame([(x,) for x in lines], "line string"))

    assert incremental.read_counts(spark, scratch).count() == 0
    assert merge("one", _request("/a/b/c/d", day="8"), _request("/a/b/c/d"))
    assert merge("two", _request("/a/b/c/d"), _request("/a/b/c/e"), "unreadable")
    assert merge("three", "unreadable")
    assert not merge("two", _request("/a/b/c/d"))
    assert incremental.merged_batches(spark, scratch) == ["one", "two", "three"]
    assert _rows(incremental.read_counts(spark, scratch), "day", "seg3") == [
        (dt.date(2017, 3, 8), "b", "c", "d", 1), (DAY, "b", "c", "d", 2), (DAY, "b", "c", "e", 1)]
    written = sorted(sorted(p.name for p in folder.glob("day=*")) for folder in Path(scratch, "data").glob("v=*"))
    assert written == [["day=2017-03-08", "day=2017-03-09"], ["day=2017-03-09"]]
