"""Sources: tables, declared model sources and topic dumps (batch or stream)."""

from changelake.sources.tables import (
    lookup_keys,
    read_source,
    read_table,
    scan_table,
    seed_table,
    stream_table,
)

__all__ = [
    "lookup_keys",
    "read_source",
    "read_table",
    "scan_table",
    "seed_table",
    "stream_table",
]
