"""Table specs, typed reading and snapshot writing."""

from costline.sources.schema import RELATIONSHIPS, SPECS, spec
from costline.sources.snapshots import snapshot_path, work_root, write_snapshot
from costline.sources.tables import conform, read_extract, read_table, read_tables, table_path

__all__ = [
    "RELATIONSHIPS", "SPECS", "conform", "read_extract", "read_table", "read_tables", "snapshot_path",
    "spec", "table_path", "work_root", "write_snapshot",
]
