"""Reading the maintenance tables and writing report results."""

from pmforge.sources.tables import (
    CODE_COLUMNS,
    SCHEMAS,
    TABLE_NAMES,
    load_tables,
    normalise_codes,
    read_table,
    table_path,
)

__all__ = [
    "CODE_COLUMNS",
    "SCHEMAS",
    "TABLE_NAMES",
    "load_tables",
    "normalise_codes",
    "read_table",
    "table_path",
]
