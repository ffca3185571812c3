"""Reports on callers, log shippers and wallets, worked out by hand on made-up lines."""

from __future__ import annotations

import datetime as dt

from linewise.plans import access_log, calls, ledger


def _save(spark, folder, table, rows, more=""):
    schema = f"file_name string, line_no bigint, line string, loaded_at timestamp{more}"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{table}.parquet")


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_caller_daily_activity(spark, scratch):
    _save(spark, scratch, "call_log", [
        ("s1/cdr_20170301.txt", 1, "a b 1.5", None), ("s2/cdr_20170301.txt", 1, "a b 2", None),
        ("s1/cdr_20170301.txt", 2, "a c 3", None), ("s1/cdr_20170302.txt", 1, "a c 4", None),
        ("s1/cdr_20170231.txt", 1, "a c 5", None), ("notes.txt", 1, "a d 6", None), ("s1/cdr_20170302.txt", 2, "a c x", None),
    ])
    assert _rows(calls.caller_daily_activity(spark, scratch), "day") == [
        ("a", None, 2, 2, 11.0), ("a", dt.date(2017, 3, 1), 3, 2, 6.5), ("a", dt.date(2017, 3, 2), 1, 1, 4.0)]


def test_late_delivering_hosts(spark, scratch):
    end = dt.datetime(2017, 2, 28, 17, tzinfo=dt.UTC)  # of the hour from midnight at +08:00
    hour, second = dt.timedelta(hours=1), dt.timedelta(seconds=1)
    first, later = "access-2017030100.log", "access-2017030101.log"
    _save(spark, scratch, "access_log", [
        (f"a/{first}", 1, "", end + hour), (f"a/{first}", 2, "", end + 9 * hour),
        (f"a/{later}", 1, "", end + 2 * hour + second),
        (f"b/{first}", 1, "", end + hour + second), (f"c/{first}", 1, "", end), (f"d/{first}", 1, "", end),
        (f"e/{first}", 1, "", end), (f"e/{first}", 2, "", None), ("f/access-2017030124.log", 1, "", end),
        ("g/other.log", 1, "", end), (f"h/{first}", 1, "", end + 2 * hour),
    ])
    assert _rows(access_log.late_delivering_hosts(spark, scratch), "host") == [
        ("a", 2, 1, 0.5, 3), ("b", 1, 1, 1.0, 1), ("c", 1, 0, 0.0, 4), ("d", 1, 0, 0.0, 4), ("h", 1, 1, 1.0, 1)]


def test_missing_log_hours(spark, scratch):
    names = ["a/access-2017022822.log", "a/access-2017022822.log", "a/access-2017022823.log", "a/access-2017030102.log",
             "a/access-2017030104.log", "b/access-2017030100.log", "b/access-2017030101.log", "a/access-2017030124.log"]
    _save(spark, scratch, "access_log", [(name, 1, "", None) for name in names])
    assert _rows(access_log.missing_log_hours(spark, scratch), "first_hour") == [
        ("a", dt.datetime(2017, 3, 1, 0), dt.datetime(2017, 3, 1, 1), 2),
        ("a", dt.datetime(2017, 3, 1, 3), dt.datetime(2017, 3, 1, 3), 1)]


def test_wallet_memo_totals(spark, scratch):
    early, late = dt.datetime(2017, 1, 1), dt.datetime(2017, 1, 2)
    _save(spark, scratch, "ledger_lines", [
        ("w", 1, "2017-01-02,-5,tea, green", early, 7), ("w", 1, "2017-01-02,-5,tea, green", late, 7),
        ("w", 2, "\ufeff2017-01-02,-2147483648,tea, green\r", None, 7), ("w", 3, "2017-01-02,8", late, 7),
        ("w", 4, "2017-01-02,0,", late, 7), ("w", 5, "2017-01-02,x,tea", late, 7), ("v", 1, "2017-01-02,3, Tea", late, 8),
    ], ", wallet_id bigint")
    assert _rows(ledger.wallet_memo_totals(spark, scratch), "wallet_id", "memo") == [
        (7, "", 2, 0, 8), (7, "tea, green", 2, 2147483653, 0), (8, " Tea", 1, 0, 3)]
