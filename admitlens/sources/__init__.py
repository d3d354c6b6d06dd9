"""Readers and writers for admission exports, count files and telemetry."""

from admitlens.sources.admissions import (
    ADMISSION_CELLS,
    load_admissions,
    prepare_admissions,
    read_admissions_csv,
)
from admitlens.sources.count_files import read_count_lines, write_count_files
from admitlens.sources.export_lines import export_records, read_export_files, record_fields, split_csv_fields
from admitlens.sources.tables import read_table, table_path

__all__ = [
    "ADMISSION_CELLS",
    "export_records",
    "load_admissions",
    "prepare_admissions",
    "read_admissions_csv",
    "read_count_lines",
    "read_export_files",
    "read_table",
    "record_fields",
    "split_csv_fields",
    "table_path",
    "write_count_files",
]
