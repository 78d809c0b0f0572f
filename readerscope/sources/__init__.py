"""Reading source tables and writing snapshot tables."""

from readerscope.sources.snapshots import (
    Relay,
    SnapshotCatalog,
    SnapshotTable,
    checkpointed,
    new_workspace,
    path_exists,
    shared_dir,
)
from readerscope.sources.tables import Tables, conform_schema, scan_table, table_path

__all__ = [
    "Relay",
    "SnapshotCatalog",
    "SnapshotTable",
    "Tables",
    "checkpointed",
    "conform_schema",
    "new_workspace",
    "path_exists",
    "scan_table",
    "shared_dir",
    "table_path",
]
