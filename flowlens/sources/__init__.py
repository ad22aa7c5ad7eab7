"""Sources and sinks: raw Parquet tables, CSV with malformed-record rules, and
committed or versioned output tables."""

from flowlens.sources.csv import csv_read_back, csv_scan, csv_scan_skip_bad_lines, csv_sink
from flowlens.sources.outputs import VersionedTable, is_committed, write_table
from flowlens.sources.tables import read_table, table_path

__all__ = [
    "VersionedTable",
    "csv_read_back",
    "csv_scan",
    "csv_scan_skip_bad_lines",
    "csv_sink",
    "is_committed",
    "read_table",
    "table_path",
    "write_table",
]
