"""Parser cases: each line with its typed result, skip, or error."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linewise.operators import access_log, calls, ledger, pairs
from linewise.plans.calls import format_call_report

from lines_df import line_table

LOG_PREFIX = "192.0.2.1 - - "

LOG_CASES = [
    ("log-1", '[09/Mar/2017:00:33:14 +0800] "GET /a/b/c/d HTTP/1.1" 200 5', ("2017-03-09", "b", "c", "d")),
    ("log-2", '[9/Mar/2017:23:59:59 +0800] "POST /z/b/c/d/ HTTP/1.1" 500 5', ("2017-03-09", "b", "c", "d")),
    ("log-3", '[09/Mar/2017:09:33:14 +0800] "GET /a/b/c/d HTTP/1.1" 404 5', "skip"),
    ("log-4", '[09/Mar/2017:09:33:14 +0800] "GET /a/b/c HTTP/1.1" 200 5', "skip"),
    ("log-5", '[09/Mar/2017:09:33:14 +0800] "GET /a/b/c/d?x=1 HTTP/1.1" 200 5', ("2017-03-09", "b", "c", "d?x=1")),
    ("log-6", '[09/Mar/2017:09:33:14 +0800] "HEAD /a/b/c HTTP/1.1" 200 5', ("2017-03-09", "a", "b", "c")),
    ("log-7", '[09/Mar/2017:09:33:14 +0800] "GET /a/b/c HTTP/1.0" 200 5', ("2017-03-09", "b", "c HTTP", "1.0")),
    ("log-8", '[09/Mar/2017:09:33:14 +0800] "GET /a/b/c/d HTTP/1.1" 200 5 "http://example.com/" "UA/1"', "skip"),
    ("log-9", '[09/Mar/2017:09:33:14 +0000] "GET /a/b/c/d HTTP/1.1" 200 5', "error"),
    ("log-10", '[not a date +0800] "GET /a/b/c/d HTTP/1.1" 404 5', "error"),
    ("log-11", "[09/Mar/2017:09:33:14 +0800] GET /a/b/c/d 200 5", "error"),
]


def _counts(spark, lines, **kw):
    df = access_log.access_log_counts(line_table(spark, lines), **kw)
    return {(str(r.day), r.seg1, r.seg2, r.seg3): r.hits for r in df.collect()}


@pytest.mark.parametrize("case, text, expected", LOG_CASES, ids=[c[0] for c in LOG_CASES])
def test_access_log_cases(spark, case, text, expected):
    line = LOG_PREFIX + text
    if expected == "error":
        with pytest.raises(PySparkException, match="bad access log line"):
            _counts(spark, [line], on_error="fail")
        assert _counts(spark, [line], on_error="drop") == {}
        assert access_log.access_log_rejects(line_table(spark, [line])).count() == 1
    elif expected == "skip":
        assert _counts(spark, [line], on_error="fail") == {}
    else:
        assert _counts(spark, [line], on_error="fail") == {expected: 1}


def test_log_1_and_2_share_a_group(spark):
    lines = [LOG_PREFIX + LOG_CASES[0][1], LOG_PREFIX + LOG_CASES[1][1]]
    assert _counts(spark, lines) == {("2017-03-09", "b", "c", "d"): 2}


def test_empty_line_skipped_blank_line_bad(spark):
    assert _counts(spark, [""], on_error="fail") == {}
    with pytest.raises(PySparkException):
        _counts(spark, ["   "], on_error="fail")


def test_combined_format_counts_referrer_lines(spark):
    assert _counts(spark, [LOG_PREFIX + LOG_CASES[7][1]], log_format="combined") == {
        ("2017-03-09", "b", "c", "d"): 1
    }


def test_bom_and_cr_are_removed(spark):
    line = "﻿" + LOG_PREFIX + LOG_CASES[0][1] + "\r"
    parsed = access_log.parse_access_log(line_table(spark, [line])).first()
    assert parsed.status == "200" and parsed.request == "GET /a/b/c/d HTTP/1.1"
    assert parsed.time == dt.datetime(2017, 3, 9, 0, 33, 14)


def test_time_is_kept_as_written_in_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        line = LOG_PREFIX + '[12/Mar/2017:02:30:00 +0800] "GET /a/b/c/d HTTP/1.1" 200 5'
        row = access_log.parse_access_log(line_table(spark, [line])).first()
        assert row.time == dt.datetime(2017, 3, 12, 2, 30) and row.day == dt.date(2017, 3, 12)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


CALL_CASES = [
    ("call-1", "a b 1.5", ("a", "b", 1.5)),
    ("call-2", "a b 1.5  ", ("a", "b", 1.5)),
    ("call-3", "a  b 1.5", "field_count"),
    ("call-4", "a  1.5", ("a", "", 1.5)),
    ("call-5", " b 1.5", ("", "b", 1.5)),
    ("call-6", "a\tb\t1.5", "field_count"),
    ("call-7", "a b x", "duration"),
    ("call-8", "a b -1e3", ("a", "b", -1000.0)),
    ("call-9", "", "field_count"),
    ("call-10", "a b 1e400", ("a", "b", float("inf"))),
    ("call-11", "a b 1.5d", "duration"),
    ("call-12", "a b 0x1F", "duration"),
    ("call-13", "a b ١٢", "duration"),
]


@pytest.mark.parametrize("case, text, expected", CALL_CASES, ids=[c[0] for c in CALL_CASES])
def test_call_cases(spark, case, text, expected):
    df = line_table(spark, [text])
    got = [(r.caller, r.callee, r.duration) for r in calls.parse_calls(df).collect()]
    rejects = [r.reason for r in calls.call_rejects(df).collect()]
    if isinstance(expected, tuple):
        assert got == [expected] and rejects == []
    else:
        assert got == [] and rejects == [expected]


def test_measure_vectors_fail_on_bad_duration(spark):
    df = line_table(spark, ["a b x"])
    with pytest.raises(PySparkException, match="bad call line"):
        calls.call_measure_vectors(calls.parse_calls(df, on_error="fail")).collect()


# A worked example: 10 call records over 5 directed pairs.
CALL_EXAMPLE = [
    "sb4tF0D0 yH12ZA30gq 296.289", "oHuCS yH12ZA30gq 14.056", "sb4tF0D0 oHuCS 522.122",
    "sb4tF0D0 yH12ZA30gq 590.815", "sb4tF0D0 sb4tF0D0 38.819", "sb4tF0D0 yH12ZA30gq 284.091",
    "oHuCS yH12ZA30gq 409.904", "sb4tF0D0 oHuCS 239.093", "sb4tF0D0 yH12ZA30gq 28.463",
    "oHuCS oHuCS 333.962",
]


def test_call_example(spark):
    report = {r.key: r.value for r in calls.call_pair_report(calls.parse_calls(line_table(spark, CALL_EXAMPLE))).collect()}
    assert set(report) == {"oHuCS oHuCS", "oHuCS yH12ZA30gq", "sb4tF0D0 oHuCS", "sb4tF0D0 sb4tF0D0",
                           "sb4tF0D0 yH12ZA30gq"}
    assert report["oHuCS oHuCS"] == "1 333.962"
    assert report["oHuCS yH12ZA30gq"] == "2 211.980"
    assert report["sb4tF0D0 sb4tF0D0"] == "1 38.819"
    # Exact ties (380.6075, 299.9145) round half-even; summing doubles would
    # print either neighbour depending on summation order.
    assert report["sb4tF0D0 oHuCS"] == "2 380.608"
    assert report["sb4tF0D0 yH12ZA30gq"] == "4 299.914"


def test_pairs_stay_directed_and_unpacked(spark):
    df = line_table(spark, ["a b 1", "b a 1", "a$b c 1", "a b$c 1"])
    keys = {(r.caller, r.callee) for r in calls.call_pair_stats(calls.parse_calls(df)).collect()}
    assert keys == {("a", "b"), ("b", "a"), ("a$b", "c"), ("a", "b$c")}


def test_report_formats(spark):
    stats = spark.createDataFrame(
        [("a", "b", 1234, 0.5), ("a", "c", 2, -0.25), ("a", "d", 1, float("nan")), ("a", "e", 1, float("inf"))],
        "caller string, callee string, calls bigint, avg_duration double",
    )
    report = {r.key: r.value for r in calls.pair_report(stats).collect()}
    assert report == {"a b": "1,234 .500", "a c": "2 -.250", "a d": "1 NaN", "a e": "1 Infinity"}


def test_format_call_report_rounds_half_even(spark):
    stats = spark.createDataFrame(
        [("a", "b", 1234, "0.5"), ("a", "c", 2, "380.6075"), ("a", "d", 3, "2.0005")],
        "caller string, callee string, calls bigint, mean string",
    ).withColumn("mean", F.col("mean").cast("decimal(24,6)"))
    report = {r.key: r.value for r in format_call_report(stats).collect()}
    assert report == {"a b": "1,234 .500", "a c": "2 380.608", "a d": "3 2.000"}


PAIR_CASES = [
    ("pair-1", "7", (7, 0)),
    ("pair-2", "\t 7 \t -3 ", (7, -3)),
    ("pair-3", "1 2 junk", (1, 2)),
    ("pair-4", " \t ", "skip"),
    ("pair-5", "1 x", "error"),
    ("pair-6", "2147483648 1", "error"),
    ("pair-7", "+5 -2147483648", (5, -2147483648)),
    ("pair-8", "1.5", "error"),
]


@pytest.mark.parametrize("case, text, expected", PAIR_CASES, ids=[c[0] for c in PAIR_CASES])
def test_pair_cases(spark, case, text, expected):
    df = line_table(spark, [text])
    if expected == "error":
        with pytest.raises(PySparkException, match="bad pair line"):
            pairs.parse_int_pairs(df, on_error="fail").collect()
        assert pairs.parse_int_pairs(df, on_error="drop").count() == 0
        assert pairs.int_pair_rejects(df).count() == 1
    elif expected == "skip":
        assert pairs.parse_int_pairs(df).count() == 0 and pairs.int_pair_rejects(df).count() == 0
    else:
        assert [(r.first, r.second) for r in pairs.parse_int_pairs(df).collect()] == [expected]


# A worked example of the secondary sort: three groups arriving out of order.
SORT_EXAMPLE = ["40 20", "40 10", "40 30", "40 5", "30 30", "30 20", "30 10", "30 40",
                "50 20", "50 50", "50 10", "50 60"]


def test_secondary_sort_example(spark):
    df = pairs.parse_int_pairs(line_table(spark, SORT_EXAMPLE, partitions=3))
    got = [(r.first, r.second) for r in df.select("first", "second").orderBy("first", "second").collect()]
    assert got == [(30, 10), (30, 20), (30, 30), (30, 40), (40, 5), (40, 10), (40, 20), (40, 30),
                   (50, 10), (50, 20), (50, 50), (50, 60)]


LEDGER_CASES = [
    ("ledger-1", "2013-01-11,-200", ("01", -200)),
    ("ledger-2", "2014-01-02,+50,memo", ("01", 50)),
    ("ledger-3", "2013-99-01,1", ("99", 1)),
    ("ledger-4", "no comma", "skip"),
    ("ledger-5", "2013-01-11,", "error"),
    ("ledger-6", "2013-01-11, 5", "error"),
    ("ledger-7", "2013-01-11,5.0", "error"),
    ("ledger-8", "2013-1,5", "error"),
]


@pytest.mark.parametrize("case, text, expected", LEDGER_CASES, ids=[c[0] for c in LEDGER_CASES])
def test_ledger_cases(spark, case, text, expected):
    df = line_table(spark, [text])
    if expected == "error":
        with pytest.raises(PySparkException, match="bad ledger line"):
            ledger.parse_ledger(df, on_error="fail").collect()
        assert ledger.ledger_rejects(df).count() == 1
    elif expected == "skip":
        assert ledger.parse_ledger(df).count() == 0 and ledger.ledger_rejects(df).count() == 0
    else:
        assert [(r.month, r.amount) for r in ledger.parse_ledger(df).collect()] == [expected]


def test_monthly_totals_sum_across_years_without_wrapping(spark):
    df = line_table(spark, ["2013-01-11,-200", "2014-01-02,+50,memo", "2015-02-01,2000000000",
                            "2016-02-01,2000000000"])
    totals = ledger.monthly_totals(ledger.parse_ledger(df))
    got = {r.month: (r.total, r.wrapped) for r in
           totals.withColumn("wrapped", ledger.wrap_int32(F.col("total"))).collect()}
    assert got == {"01": (-150, -150), "02": (4_000_000_000, -294_967_296)}


def test_access_lines_are_neither_reversed_nor_split_for_their_fields(spark):
    # Both copy every line, which took half of the parser's time.
    lines = spark.createDataFrame([(LOG_PREFIX + LOG_CASES[0][1],)], "line string")
    plan = access_log.with_access_fields(lines)._jdf.queryExecution().toString()
    assert "reverse(" not in plan and "split(" not in plan


def test_bad_access_lines_are_found_without_their_status_and_request(spark):
    # Made-up lines, some of them damaged on purpose.
    good = '1.1.1.1 - - [01/Mar/2017:00:33:14 +0800] "GET /a/b/c/d HTTP/1.1" 200 5'
    bad = [" ", "no fields", good.replace("Mar", "Foo"), good.replace('"', ""), "no fields"]
    lines = spark.createDataFrame([(x,) for x in [None, "", "\r", "﻿", good, good + "\r", *bad]], "line string")
    for log_format in access_log.LOG_FORMATS:
        rejects = access_log.access_log_rejects(lines, log_format)
        assert sorted(r.line for r in rejects.collect()) == sorted(bad)
        plan = rejects._jdf.queryExecution().optimizedPlan().toString()
        assert "_ok" in plan and "status" not in plan and "request" not in plan
