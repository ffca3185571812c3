"""DataFrame -> DataFrame building blocks: parsers, aggregations, orderings, graphs."""

from linewise.operators.access_log import (
    access_log_counts,
    access_log_rejects,
    count_paths,
    parse_access_log,
    request_segments,
)
from linewise.operators.aggregates import count_by, count_mean_by, count_sum_by, merge_count_sum, sum_by
from linewise.operators.calls import call_pair_report, call_pair_stats, call_rejects, parse_calls
from linewise.operators.graph import bfs_hops, connected_components, pagerank, undirected_edges
from linewise.operators.ledger import ledger_rejects, monthly_totals, parse_ledger
from linewise.operators.lines import line_counts, regex_scan, repeated_lines_per_file, scan_rule_matches, word_counts
from linewise.operators.ordering import cluster_sorted, ordered_values_by, sort_by
from linewise.operators.pairs import int_pair_rejects, parse_int_pairs

__all__ = [
    "access_log_counts",
    "access_log_rejects",
    "bfs_hops",
    "call_pair_report",
    "call_pair_stats",
    "call_rejects",
    "cluster_sorted",
    "connected_components",
    "count_by",
    "count_mean_by",
    "count_paths",
    "count_sum_by",
    "int_pair_rejects",
    "ledger_rejects",
    "line_counts",
    "merge_count_sum",
    "monthly_totals",
    "ordered_values_by",
    "pagerank",
    "parse_access_log",
    "parse_calls",
    "parse_int_pairs",
    "parse_ledger",
    "regex_scan",
    "repeated_lines_per_file",
    "request_segments",
    "scan_rule_matches",
    "sort_by",
    "sum_by",
    "undirected_edges",
    "word_counts",
]
