"""Readers for the tables and files the jobs consume."""

from martflow.sources.files import (
    count_rows_per_file,
    scan_csv,
    scan_delimited,
    scan_jdbc,
    scan_json_records,
    sink_jdbc,
)
from martflow.sources.tables import read_table, table_path

__all__ = [
    "count_rows_per_file",
    "read_table",
    "scan_csv",
    "scan_delimited",
    "scan_jdbc",
    "scan_json_records",
    "sink_jdbc",
    "table_path",
]
