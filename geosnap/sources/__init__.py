"""Landing-table readers and stored-table readers and writers."""

from geosnap.sources.landing import LANDING_TABLES, landing_path, read_landing
from geosnap.sources.tables import (
    read_table,
    shared_root,
    table_path,
    write_table,
)

__all__ = [
    "LANDING_TABLES",
    "landing_path",
    "read_landing",
    "read_table",
    "shared_root",
    "table_path",
    "write_table",
]
