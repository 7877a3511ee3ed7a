"""Readers and writers: text lines, comma-separated records, Parquet tables and text sinks."""

from keyfold.sources.sinks import (
    MODE_FAIL_IF_EXISTS,
    MODE_REPLACE,
    write_keyed_text,
    write_lines,
    write_quarantine,
)
from keyfold.sources.tables import TABLE_NAMES, read_table, table_path
from keyfold.sources.text import read_delimited, read_lines, read_sources

__all__ = [
    "MODE_FAIL_IF_EXISTS",
    "MODE_REPLACE",
    "TABLE_NAMES",
    "read_delimited",
    "read_lines",
    "read_sources",
    "read_table",
    "table_path",
    "write_keyed_text",
    "write_lines",
    "write_quarantine",
]
