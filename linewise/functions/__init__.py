"""Column expressions shared by the parsers and reports."""

from linewise.functions.formats import format_grouped_count, format_mean
from linewise.functions.numbers import parse_decimal_double, parse_int32
from linewise.functions.regex import capture_group_count, regex_groups
from linewise.functions.text import (
    clean_line,
    drop_bom,
    java_split,
    java_trim,
    whitespace_tokens,
)
from linewise.functions.times import parse_log_time

__all__ = [
    "capture_group_count",
    "clean_line",
    "drop_bom",
    "format_grouped_count",
    "format_mean",
    "java_split",
    "java_trim",
    "parse_decimal_double",
    "parse_int32",
    "parse_log_time",
    "regex_groups",
    "whitespace_tokens",
]
