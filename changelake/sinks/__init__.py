"""Sinks: materialized models, lake tables and topic folders."""

from changelake.sinks.tables import (
    append_evolving,
    chain_models,
    materialize_table,
    materialize_view,
    publish_changes,
    read_evolving,
    sync_table,
)

__all__ = [
    "append_evolving",
    "chain_models",
    "materialize_table",
    "materialize_view",
    "publish_changes",
    "read_evolving",
    "sync_table",
]
