"""Sources and sinks: raw extracts, the customer snapshot, lookups and results."""

from shopsight.sources.tables import (
    input_files,
    nan_to_null,
    read_result,
    read_table,
    table_path,
    table_version,
    write_json_report,
    write_table,
)
from shopsight.sources.transactions import (
    TRANSACTION_COLUMN_ALIASES,
    TRANSACTION_SCHEMA,
    MissingColumnsError,
    coerce_types,
    read_csv_extract,
    read_extract_files,
    read_parquet_extracts,
    resolve_columns,
    union_extracts,
)

__all__ = [
    "TRANSACTION_COLUMN_ALIASES",
    "TRANSACTION_SCHEMA",
    "MissingColumnsError",
    "coerce_types",
    "input_files",
    "nan_to_null",
    "read_csv_extract",
    "read_extract_files",
    "read_parquet_extracts",
    "read_result",
    "read_table",
    "resolve_columns",
    "table_path",
    "table_version",
    "union_extracts",
    "write_json_report",
    "write_table",
]
