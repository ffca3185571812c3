"""Daily log files, rejects over several loads, and caller segments."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linewise.operators.clusters import best_centres, standardized, with_segments
from linewise.plans import archive, calls, loads
from linewise.sources.tables import read_table
from table_folders import data_root


@pytest.fixture(params=["odd", "sf0.001"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def _stored(target):
    """Text of every host's and day's file; more than one file for a day fails."""
    found = {}
    for folder, _, names in os.walk(f"{target}/days"):
        parts = [name for name in names if name.startswith("part-")]
        if parts:
            assert len(parts) == 1
            with open(f"{folder}/{parts[0]}", newline="", encoding="utf-8") as file:
                found[folder.removeprefix(f"{target}/days/")] = file.read()
    return found


def test_daily_files_hold_every_line_once_in_order(spark, data_dir, scratch):
    found = archive.daily_log_archive(spark, data_dir, scratch).toPandas()
    lines = read_table(spark, data_dir, "access_log")
    good = F.col("file_name").rlike(r"^[^/]+/access-\d{10}\.log\z")
    assert len(found) == lines.where(good).select("file_name", "line_no").distinct().count()
    assert spark.read.parquet(f"{scratch}/other_names").count() == lines.where(~good).count()
    stored = _stored(scratch)
    days = found.sort_values("position").groupby(["host", "day"])
    assert len(stored) == len(days)
    for (host, day), rows in days:
        assert rows.position.tolist() == list(range(1, len(rows) + 1))
        assert stored[f"host={host}/day={day}"] == "".join(line + "\n" for line in rows.line)
        assert list(zip(rows.file_name, rows.line_no)) == sorted(zip(rows.file_name, rows.line_no))
    archive.daily_log_archive(spark, data_dir, scratch)
    assert _stored(scratch) == stored


def test_first_delivery_is_archived(spark, scratch):
    rows = [("h/access-2017030100.log", 1, "late", "2017-03-02"), ("h/access-2017030100.log", 1, "unstamped", None),
            ("h/access-2017030100.log", 2, "second", "2017-03-03"), ("h/access-2017030199.log", 1, "no hour", None),
            ("h/access-2017030100.log", 2, "first", "2017-03-02")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string, at string").selectExpr(
        "file_name", "line_no", "line", "cast(at as timestamp) as loaded_at")
    assert [r.line for r in archive.archive_daily_logs(lines, scratch).orderBy("position").collect()] == ["unstamped", "first"]
    assert [r.line for r in spark.read.parquet(f"{scratch}/other_names").collect()] == ["no hour"]


def test_two_loads_keep_both_days_rejects(spark, scratch):
    def day(number, *lines):
        rows = [(f"h/access-2017030{number}00.log", i, line) for i, line in enumerate(lines)]
        return spark.createDataFrame(rows, "file_name string, line_no long, line string").selectExpr(
            "*", "timestamp '2017-03-05' as loaded_at")

    def rejects():
        return sorted(r.line for r in spark.read.parquet(f"{scratch}/rejects").collect())

    good = '1.1.1.1 - - [1/Mar/2017:00:33:14 +0800] "GET /a/b/c/d HTTP/1.1" 200 5'
    loads.load_access_log(day(1, good, "bad one"), scratch)
    loads.load_access_log(day(2, good, "bad two", "bad three"), scratch)
    assert rejects() == ["bad one", "bad three", "bad two"]
    loads.load_access_log(day(2, good, "bad two"), scratch)
    assert rejects() == ["bad one", "bad two"]
    loads.load_access_log(day(1, good), scratch)
    assert rejects() == ["bad two"]


def test_caller_segments_are_close_and_near_the_best(spark, data_dir):
    found = calls.caller_segments(spark, data_dir).toPandas()
    features = np.log1p(found[["calls", "callees", "mean_duration"]].to_numpy(float))
    features = (features - features.mean(0)) / features.std(0)
    means = np.array([features[found.segment == s].mean(0) for s in range(1, 6)])
    away = np.sqrt(((features[:, None] - means[None]) ** 2).sum(2))
    own = away[np.arange(len(found)), found.segment - 1]
    assert (own <= 1.01 * away.min(1) + 1e-12).all()
    best = best_centres(features, 5, starts=200, seed=99)
    least = ((features[:, None] - best[None]) ** 2).sum(2).min(1).sum()
    assert (own ** 2).sum() <= 1.1 * least


def test_segments_of_samples_ties_and_few_rows(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([0, 0, 0, 10, 20, 30]) + rng.random(), 5.0) for i in range(3000)]
    rows = standardized(spark.createDataFrame(rows, "id long, a double, b double"), ["a", "b"])
    found = with_segments(rows, ["a", "b"], 4, sample=60).collect()
    assert len({r.segment for r in found}) == 4 and all(r.b == 0 for r in found)
    few = with_segments(rows.where("id < 3").unionByName(rows.where("id < 3")), ["a", "b"], 5).collect()
    assert len({r.segment for r in few}) == 3 and len({(r.id, r.segment) for r in few}) == 3
    assert with_segments(rows.where("false"), ["a", "b"], 5).count() == 0
