"""Sources: declared schemas and batch or streaming readers."""

from proxiloc.sources.tables import (
    LOCATIONS_SCHEMA,
    MESSAGES_SCHEMA,
    READINGS_SCHEMA,
    SCHEMAS,
    STORE_SCHEMA,
    as_messages,
    read_parquet_stream,
    read_payloads,
    read_table,
    read_table_stream,
    table_path,
)

__all__ = [
    "LOCATIONS_SCHEMA",
    "MESSAGES_SCHEMA",
    "READINGS_SCHEMA",
    "SCHEMAS",
    "STORE_SCHEMA",
    "as_messages",
    "read_parquet_stream",
    "read_payloads",
    "read_table",
    "read_table_stream",
    "table_path",
]
