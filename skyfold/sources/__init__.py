"""Readers for the raw tables and the on-time CSV line parser."""

from skyfold.sources.ontime import (
    line_errors,
    parse_lines,
    read_csv_files,
    split_fields,
    staging_fields,
)
from skyfold.sources.tables import read_table

__all__ = [
    "line_errors",
    "parse_lines",
    "read_csv_files",
    "read_table",
    "split_fields",
    "staging_fields",
]
