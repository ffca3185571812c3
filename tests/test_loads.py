"""Typed loads, clustered pair files and the text round trip over the test tables."""

from __future__ import annotations

import collections
import math
import os

import pytest
from pyspark.sql import functions as F

from linewise.plans import access_log, calls, ledger, lines, loads, pairs

from table_folders import data_root


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.01")


def bag(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v

    return collections.Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_access_load_partitions_by_day_and_reruns_in_place(spark, data_dir, scratch):
    target = f"{scratch}/access"
    first = bag(loads.access_log_typed_table(spark, data_dir, target))
    again = bag(loads.access_log_typed_table(spark, data_dir, target))
    assert first == again
    parsed = access_log.parse_access_log(spark, data_dir)
    assert sum(first.values()) == parsed.count()
    assert any(name.startswith("day=") for name in os.listdir(f"{target}/typed"))
    rejects = spark.read.parquet(f"{target}/rejects").select("file_name", "line_no", "line")
    assert bag(rejects) == bag(access_log.access_log_rejects(spark, data_dir))


def test_call_and_ledger_loads(spark, data_dir, scratch):
    typed = loads.call_records_typed_table(spark, data_dir, f"{scratch}/calls")
    assert bag(typed.select("file_name", "line_no", "caller", "callee")) == bag(
        calls.parse_calls(spark, data_dir).select("file_name", "line_no", "caller", "callee"))
    reasons = spark.read.parquet(f"{scratch}/calls/rejects").select("reason").distinct().collect()
    assert {r.reason for r in reasons} <= {"field_count", "duration"}
    typed = loads.ledger_typed_table(spark, data_dir, f"{scratch}/ledger")
    assert bag(typed.select("wallet_id", "file_name", "line_no", "month", "amount")) == bag(
        ledger.parse_ledger(spark, data_dir))
    assert typed.where(F.length("date_text") < 7).count() == 0


def test_cluster_sorted_pairs_query(spark, data_dir, scratch):
    rows = pairs.cluster_sorted_pairs(spark, data_dir, files=8, output_path=f"{scratch}/pairs").collect()
    by_part = collections.defaultdict(list)
    owner = {}
    for r in rows:
        by_part[r.part].append((r.first, r.second))
        assert owner.setdefault(r.first, r.part) == r.part
    assert len(by_part) <= 8
    expected = sorted((r.first, r.second) for r in pairs.secondary_sort(spark, data_dir).collect())
    assert sorted(p for part in by_part.values() for p in part) == expected


def test_write_key_value_text_round_trip(spark, data_dir, scratch):
    out = f"{scratch}/text"
    values = [r.value for r in lines.write_key_value_text_roundtrip(spark, data_dir, out).collect()]
    counts = lines.line_counts(spark, data_dir).collect()
    assert collections.Counter(values) == collections.Counter(f"{r.line}\t{r.n}" for r in counts)
    with pytest.raises(Exception):
        lines.write_key_value_text_roundtrip(spark, data_dir, out)


def test_daily_call_summaries_are_stored_by_file(spark, data_dir, scratch):
    stored = calls.store_daily_call_summaries(spark, data_dir, f"{scratch}/summaries")
    assert bag(stored) == bag(calls.daily_call_summaries(spark, data_dir))
    assert all(name.startswith("file_name=") for name in os.listdir(f"{scratch}/summaries")
               if not name.startswith(("_", ".")))
