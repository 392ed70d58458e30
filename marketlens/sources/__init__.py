"""Sources and sinks: raw Parquet exports, CSV exports, stored tables."""

from marketlens.sources.raw import RawTables, conform, read_raw
from marketlens.sources.schemas import RAW_TABLE_DDL, RAW_TABLES, raw_schema
from marketlens.sources.tables import (
    discard,
    ensure_checkpoint_dir,
    materialize,
    read_table,
    remove_replaced,
    store_by_key,
    store_table,
    table_path,
    temporary_tables,
    warehouse_root,
    write_table,
)

__all__ = [
    "RAW_TABLES", "RAW_TABLE_DDL", "RawTables", "conform", "discard", "ensure_checkpoint_dir", "materialize", "raw_schema",
    "read_raw", "read_table", "remove_replaced", "store_by_key", "store_table", "table_path", "temporary_tables", "warehouse_root",
    "write_table",
]
