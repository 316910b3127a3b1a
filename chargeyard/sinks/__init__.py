"""Writers for stored layers and the table catalog."""

from chargeyard.sinks.catalog import publish_tables
from chargeyard.sinks.layers import (
    append_rows,
    read_appended,
    read_by_source,
    rewrite_table,
    write_by_source,
    write_layer,
)

__all__ = [
    "append_rows",
    "publish_tables",
    "read_appended",
    "read_by_source",
    "rewrite_table",
    "write_by_source",
    "write_layer",
]
