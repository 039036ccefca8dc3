"""Readers for warehouse tables, columnar files, delimited text and databases."""

from warehouse_kit.sources.readers import (
    from_rows,
    read_csv_inferred,
    read_csv_typed,
    read_delimited,
    read_jdbc,
    read_lines_of_files,
    read_parquet,
    read_recursive,
    read_text_fields,
    scan_table,
    source_table,
)

__all__ = [
    "from_rows",
    "read_csv_inferred",
    "read_csv_typed",
    "read_delimited",
    "read_jdbc",
    "read_lines_of_files",
    "read_parquet",
    "read_recursive",
    "read_text_fields",
    "scan_table",
    "source_table",
]
