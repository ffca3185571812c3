"""End-to-end jobs, text sources and sinks, and plan properties."""

from __future__ import annotations

import gzip
import os
import random

import pytest
from pyspark.errors import PySparkException

from linewise.operators import aggregates, calls, ordering
from linewise.plans import jobs
from linewise.sources.text import read_lines, write_key_value_text

from lines_df import line_table
from test_parsers import CALL_EXAMPLE, LOG_CASES, LOG_PREFIX, SORT_EXAMPLE


def part_lines(folder):
    names = sorted(n for n in os.listdir(folder) if not n.startswith(("_", ".")))
    out = []
    for n in names:
        with open(os.path.join(folder, n), encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return names, out


def save(spark, lines, folder):
    line_table(spark, lines).write.parquet(folder)
    return folder


def test_call_stats_job_writes_sorted_report_and_refuses_existing_folder(spark, scratch):
    source = save(spark, CALL_EXAMPLE + ["a b x", "a  b 1"], f"{scratch}/in")
    out = f"{scratch}/out"
    stats = jobs.run_call_stats_job(spark, source, out)
    assert stats.count() == 5
    _, written = part_lines(out)
    assert [w.split("\t")[0] for w in written] == sorted(w.split("\t")[0] for w in written)
    assert written[0] == "oHuCS oHuCS\t1 333.962"
    assert os.path.exists(f"{out}/_SUCCESS")
    with pytest.raises(PySparkException):
        jobs.run_call_stats_job(spark, source, out)
    assert part_lines(out)[1] == written


def test_access_log_job_fails_on_bad_line_by_default(spark, scratch):
    lines = [LOG_PREFIX + text for _, text, _ in LOG_CASES]
    source = save(spark, lines, f"{scratch}/in")
    with pytest.raises(PySparkException, match="bad access log line"):
        jobs.run_access_log_job(spark, source, f"{scratch}/fail")
    jobs.run_access_log_job(spark, source, f"{scratch}/out", on_error="drop", rejects_path=f"{scratch}/rej")
    _, written = part_lines(f"{scratch}/out")
    assert len(written) == 4
    rejected = spark.read.parquet(f"{scratch}/rej").select("line_no").orderBy("line_no").collect()
    assert [r.line_no for r in rejected] == [9, 10, 11]


def test_quarantine_is_written_when_a_bad_line_stops_the_job(spark, scratch):
    source = save(spark, ["2017-01-02,5", "2017-01-02,five"], f"{scratch}/in")
    with pytest.raises(PySparkException, match="bad ledger line"):
        jobs.run_monthly_totals_job(spark, source, f"{scratch}/out", rejects_path=f"{scratch}/rej")
    assert [r.line_no for r in spark.read.parquet(f"{scratch}/rej").collect()] == [2]


def test_call_vectors_job_stores_vectors_and_quarantines_bad_durations(spark, scratch):
    source = save(spark, ["a$b é 1.125", "a$b é 1.125", "a b NaN", "a b x", "a b"], f"{scratch}/in")
    with pytest.raises(PySparkException, match="bad call line"):
        jobs.run_call_vectors_job(spark, source, f"{scratch}/fail", rejects_path=f"{scratch}/rej")
    assert [r.line_no for r in spark.read.parquet(f"{scratch}/rej").collect()] == [4]
    jobs.run_call_vectors_job(spark, source, f"{scratch}/out", on_error="drop")
    stored = sorted(map(str, (tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect())))
    assert stored == ["('a$b', 'é', [1.0, 1.125])"] * 2 + ["('a', 'b', [1.0, nan])"]
    with pytest.raises(PySparkException):
        jobs.run_call_vectors_job(spark, source, f"{scratch}/out", on_error="drop")


def test_access_log_job_report_lines(spark, scratch):
    lines = [LOG_PREFIX + text for _, text, expected in LOG_CASES if expected != "error"]
    source = save(spark, lines, f"{scratch}/in")
    jobs.run_access_log_job(spark, source, f"{scratch}/out")
    _, written = part_lines(f"{scratch}/out")
    assert written == [
        "2017-03-09\ta\tb\tc\t1",
        "2017-03-09\tb\tc\td\t2",
        "2017-03-09\tb\tc\td?x=1\t1",
        "2017-03-09\tb\tc HTTP\t1.0\t1",
    ]


def test_secondary_sort_job_part_files_are_globally_sorted(spark, scratch):
    rng = random.Random(5)
    lines = [f"{rng.randint(-50, 50)} {rng.randint(-5, 5)}" for _ in range(2000)] + SORT_EXAMPLE
    source = save(spark, lines, f"{scratch}/in")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        jobs.run_secondary_sort_job(spark, source, f"{scratch}/out")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    names, written = part_lines(f"{scratch}/out")
    got = [tuple(int(x) for x in w.split("\t")) for w in written]
    assert len(names) > 1
    assert got == sorted(got) and len(got) == len(lines)


def test_cluster_sorted_keeps_each_key_in_one_sorted_file(spark, scratch):
    rng = random.Random(9)
    rows = [(rng.choice([7] * 20 + list(range(40))), rng.randint(-9, 9)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "first int, second int")
    laid = ordering.cluster_sorted(df, ["first"], ["second"], 4)
    write_key_value_text(laid, f"{scratch}/out", ["first"], ["second"])
    names, _ = part_lines(f"{scratch}/out")
    seen = {}
    for n in names:
        with open(f"{scratch}/out/{n}") as fh:
            got = [tuple(int(x) for x in line.split("\t")) for line in fh.read().splitlines()]
        assert got == sorted(got)
        for first, _ in got:
            assert seen.setdefault(first, n) == n
    assert sum(1 for _ in rows) == sum(len(open(f"{scratch}/out/{n}").read().splitlines()) for n in names)


def test_write_key_value_text_is_unquoted_and_ordered(spark, scratch):
    rows = [(f'k"{i:03d}', f"v\t{i}", i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, v string, n int").orderBy("k").repartition(5).orderBy("k")
    write_key_value_text(df, f"{scratch}/out", ["k"], ["v", "n"])
    _, written = part_lines(f"{scratch}/out")
    assert written == [f'k"{i:03d}\tv\t{i}\t{i}' for i in range(300)]


def test_read_lines_handles_terminators_gzip_bom_and_hidden_files(spark, scratch):
    folder = f"{scratch}/text"
    os.makedirs(folder)
    with open(f"{folder}/a.txt", "wb") as fh:
        fh.write("﻿first\r\nsecond\r\n\r\nlast".encode())
    with open(f"{folder}/b.txt", "wb") as fh:
        # Made-up bytes for the test: a CR-only break and an invalid UTF-8 byte.
        fh.write(b"one\rtwo\n\xff bad\n")
    with gzip.open(f"{folder}/c.txt.gz", "wb") as fh:
        fh.write(b"zipped\n")
    for hidden in ("_SUCCESS", ".hidden"):
        with open(f"{folder}/{hidden}", "w") as fh:
            fh.write("never read\n")
    values = sorted(r.value for r in read_lines(spark, folder).collect())
    assert values == sorted(["first", "second", "", "last", "one", "two", "� bad", "zipped"])
    assert read_lines(spark, [f"{folder}/a.txt"]).count() == 4


def test_results_do_not_depend_on_partitioning(spark):
    rng = random.Random(3)
    names = ["a", "b", "c", "é", "a$b"]
    lines = [f"{rng.choice(names)} {rng.choice(names)} {rng.randint(0, 999)}.{rng.randint(0, 999):03d}"
             for _ in range(3000)]
    results = []
    for parts in (1, 7):
        df = line_table(spark, lines).repartition(parts)
        stats = calls.call_pair_stats(calls.parse_calls(df))
        results.append({(r.caller, r.callee): (r.calls, r.avg_duration) for r in stats.collect()})
    assert results[0].keys() == results[1].keys()
    for key, (n, mean) in results[0].items():
        assert results[1][key][0] == n and results[1][key][1] == pytest.approx(mean, rel=1e-12)
    assert sum(n for n, _ in results[0].values()) == len(lines)


def test_merged_summaries_equal_direct_means_for_any_split(spark):
    rng = random.Random(4)
    rows = [(rng.choice("xyz"), rng.randint(0, 3), float(rng.randint(0, 10_000)) / 8) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k string, part int, v double")
    direct = {r.k: (r.n, r.mean) for r in aggregates.count_mean_by(df, ["k"], "v").collect()}
    summaries = aggregates.count_sum_by(df, ["k", "part"], "v")
    merged = {r.k: (r.n, r.mean) for r in aggregates.merge_count_sum(summaries, ["k"]).collect()}
    assert merged.keys() == direct.keys()
    for k in direct:
        assert merged[k][0] == direct[k][0] and merged[k][1] == pytest.approx(direct[k][1], rel=1e-12)


def test_ordered_values_keep_duplicates_in_order(spark):
    rows = [(1, 5), (1, -3), (1, 5), (2, 0), (1, 10)]
    df = spark.createDataFrame(rows, "first int, second int")
    got = {r.first: r.values for r in ordering.ordered_values_by(df, ["first"], "second").collect()}
    assert got == {1: [-3, 5, 5, 10], 2: [0]}


def test_plans_have_no_python_udfs(spark, sf01):
    from linewise.plans import access_log, calls as call_plans, ledger, lines, pairs

    for query in (access_log.access_log_counts, access_log.client_request_sessions, call_plans.call_pair_stats,
                  ledger.monthly_totals, lines.regex_rule_matches, pairs.secondary_sort, lines.word_counts):
        plan = query(spark, sf01)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_aggregation_shuffles_once(spark):
    df = line_table(spark, [LOG_PREFIX + LOG_CASES[0][1]] * 30, partitions=3)
    from linewise.operators import access_log as ops

    plan = ops.access_log_counts(df, on_error="drop")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan


def test_report_means_of_very_large_durations(spark):
    from linewise.operators.calls import call_pair_report

    calls = spark.createDataFrame([("a", "b", 1e30), ("a", "c", 1e30), ("a", "c", 2.0)], "caller string, callee string, duration double")
    values = {r.key: r.value.split(" ") for r in call_pair_report(calls).collect()}
    assert [float(values[k][1].replace(",", "")) for k in ("a b", "a c")] == [1e30, 5e29]
