"""Readers: stored flat tables, CSV exports and the delivery log."""

from paylens.sources.tables import read_csv_export, read_table, register_tables, table_path
from paylens.sources.tree import read_json_tree
from paylens.sources.feed import (
    current_files,
    read_feed,
    resolve_current,
    valid_documents,
)

__all__ = [
    "current_files",
    "read_csv_export",
    "read_feed",
    "read_json_tree",
    "register_tables",
    "read_table",
    "resolve_current",
    "table_path",
    "valid_documents",
]
