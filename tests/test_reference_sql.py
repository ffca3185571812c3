"""Each query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from linewise.plans import access_log, access_log_sql, calls, calls_sql, ledger, ledger_sql, lines, lines_sql
from linewise.plans import pairs, pairs_sql

from compare import assert_same_rows, duckdb_rows
from table_folders import data_root

TABLES = ["access_log", "call_log", "ledger_lines", "int_pairs", "text_lines", "scan_rules"]

CASES = {
    "parse_access_log": (access_log.parse_access_log, access_log_sql.PARSE_ACCESS_LOG),
    "access_log_rejects": (access_log.access_log_rejects, access_log_sql.ACCESS_LOG_REJECTS),
    "request_segments": (access_log.request_segments, access_log_sql.REQUEST_SEGMENTS),
    "access_log_counts": (access_log.access_log_counts, access_log_sql.ACCESS_LOG_COUNTS),
    "access_log_counts_dedup": (access_log.access_log_counts_dedup, access_log_sql.ACCESS_LOG_COUNTS_DEDUP),
    "access_log_counts_all_methods": (
        access_log.access_log_counts_all_methods, access_log_sql.ACCESS_LOG_COUNTS_ALL_METHODS),
    "access_log_counts_combined": (
        access_log.access_log_counts_combined, access_log_sql.ACCESS_LOG_COUNTS_COMBINED),
    "merge_daily_access_counts": (
        access_log.merge_daily_access_counts, access_log_sql.MERGE_DAILY_ACCESS_COUNTS),
    "hits_by_day_status": (access_log.hits_by_day_status, access_log_sql.HITS_BY_DAY_STATUS),
    "file_path_counts": (access_log.file_path_counts, access_log_sql.FILE_PATH_COUNTS),
    "status_class_hits": (access_log.status_class_hits, access_log_sql.STATUS_CLASS_HITS),
    "path_bytes": (access_log.path_bytes, access_log_sql.PATH_BYTES),
    "hits_by_client": (access_log.hits_by_client, access_log_sql.HITS_BY_CLIENT),
    "daily_traffic": (access_log.daily_traffic, access_log_sql.DAILY_TRAFFIC),
    "distinct_clients_per_day": (access_log.distinct_clients_per_day, access_log_sql.DISTINCT_CLIENTS_PER_DAY),
    "hourly_hits": (access_log.hourly_hits, access_log_sql.HOURLY_HITS),
    "top_paths_per_day": (access_log.top_paths_per_day, access_log_sql.TOP_PATHS_PER_DAY),
    "reject_rates_by_file": (access_log.reject_rates_by_file, access_log_sql.REJECT_RATES_BY_FILE),
    "delivery_lag_by_file": (access_log.delivery_lag_by_file, access_log_sql.DELIVERY_LAG_BY_FILE),
    "sort_access_requests": (access_log.sort_access_requests, access_log_sql.SORT_ACCESS_REQUESTS),
    "client_request_sessions": (access_log.client_request_sessions, access_log_sql.CLIENT_REQUEST_SESSIONS),
    "parse_calls": (calls.parse_calls, calls_sql.PARSE_CALLS),
    "call_rejects": (calls.call_rejects, calls_sql.CALL_REJECTS),
    "call_pair_stats": (calls.call_pair_stats, calls_sql.CALL_PAIR_STATS),
    "call_pair_stats_dedup": (calls.call_pair_stats_dedup, calls_sql.CALL_PAIR_STATS_DEDUP),
    "call_pair_report": (calls.call_pair_report, calls_sql.CALL_PAIR_REPORT),
    "call_measure_vectors": (calls.call_measure_vectors, calls_sql.CALL_MEASURE_VECTORS),
    "caller_totals": (calls.caller_totals, calls_sql.CALLER_TOTALS),
    "callee_totals": (calls.callee_totals, calls_sql.CALLEE_TOTALS),
    "reciprocal_call_pairs": (calls.reciprocal_call_pairs, calls_sql.RECIPROCAL_CALL_PAIRS),
    "daily_call_summaries": (calls.daily_call_summaries, calls_sql.DAILY_CALL_SUMMARIES),
    "merge_call_summaries": (calls.merge_call_summaries, calls_sql.MERGE_CALL_SUMMARIES),
    "duration_outliers": (calls.duration_outliers, calls_sql.DURATION_OUTLIERS),
    "call_duration_histogram": (calls.call_duration_histogram, calls_sql.CALL_DURATION_HISTOGRAM),
    "parse_ledger": (ledger.parse_ledger, ledger_sql.PARSE_LEDGER),
    "ledger_rejects": (ledger.ledger_rejects, ledger_sql.LEDGER_REJECTS),
    "monthly_totals": (ledger.monthly_totals, ledger_sql.MONTHLY_TOTALS),
    "monthly_totals_by_year": (ledger.monthly_totals_by_year, ledger_sql.MONTHLY_TOTALS_BY_YEAR),
    "wallet_monthly_totals": (ledger.wallet_monthly_totals, ledger_sql.WALLET_MONTHLY_TOTALS),
    "wallet_running_balance": (ledger.wallet_running_balance, ledger_sql.WALLET_RUNNING_BALANCE),
    "ledger_overflow_months": (ledger.ledger_overflow_months, ledger_sql.LEDGER_OVERFLOW_MONTHS),
    "wallet_daily_outflow_spikes": (ledger.wallet_daily_outflow_spikes, ledger_sql.WALLET_DAILY_OUTFLOW_SPIKES),
    "parse_int_pairs": (pairs.parse_int_pairs, pairs_sql.PARSE_INT_PAIRS),
    "int_pair_rejects": (pairs.int_pair_rejects, pairs_sql.INT_PAIR_REJECTS),
    "secondary_sort": (pairs.secondary_sort, pairs_sql.SECONDARY_SORT),
    "ordered_values_by_first": (pairs.ordered_values_by_first, pairs_sql.ORDERED_VALUES_BY_FIRST),
    "pair_group_stats": (pairs.pair_group_stats, pairs_sql.PAIR_GROUP_STATS),
    "line_counts": (lines.line_counts, lines_sql.LINE_COUNTS),
    "word_counts": (lines.word_counts, lines_sql.WORD_COUNTS),
    "repeated_lines_per_file": (lines.repeated_lines_per_file, lines_sql.REPEATED_LINES_PER_FILE),
    "regex_scan": (lines.regex_scan, lines_sql.REGEX_SCAN),
    "regex_rule_match_counts": (lines.regex_rule_match_counts, lines_sql.REGEX_RULE_MATCH_COUNTS),
}

DATASETS = [os.environ.get("LINEWISE_TEST_SCALE", "sf0.01"), "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, dataset):
    data_dir = os.path.join(data_root(), dataset)
    query, sql = CASES[name]
    actual = query(spark, data_dir).collect()
    expected = duckdb_rows(sql, data_dir, TABLES)
    assert_same_rows(actual, expected, rel=1e-9)
