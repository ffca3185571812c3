"""Reading and writing: text files, parquet tables and key/value reports."""

from linewise.sources.positioned import read_positioned_lines
from linewise.sources.tables import read_table, write_table
from linewise.sources.text import read_lines, write_key_value_text

__all__ = ["read_lines", "read_positioned_lines", "read_table", "write_key_value_text", "write_table"]
