"""Sources and sinks: input tables, keyed Parquet tables, JSON lines and CSV."""

from cinemetry.sources.files import (
    read_csv,
    read_headerless_csv,
    read_json_array,
    read_json_lines,
    read_rates_csv,
    write_csv,
    write_json_lines,
)
from cinemetry.sources.keyed import KeyedTable, NonEmptyTableError, conform, one_row_per_key
from cinemetry.sources.tables import Tables, read_table, register_views, table_path

__all__ = [
    "KeyedTable",
    "NonEmptyTableError",
    "Tables",
    "conform",
    "one_row_per_key",
    "read_csv",
    "read_headerless_csv",
    "read_json_array",
    "read_json_lines",
    "read_rates_csv",
    "read_table",
    "register_views",
    "table_path",
    "write_csv",
    "write_json_lines",
]
