"""Writers for text, snapshots, tables, databases, topics and key-value stores."""

from eventlens.sinks.files import (
    sink_jdbc,
    sink_parquet_snapshot,
    sink_table,
    sink_text,
    read_latest_snapshot,
)
from eventlens.sinks.stores import (
    read_kv_list,
    read_kv_set,
    read_topic,
    read_versioned_rows,
    sink_kv_list,
    sink_kv_set,
    sink_topic,
    sink_versioned_upsert,
)

__all__ = [
    "sink_jdbc",
    "sink_parquet_snapshot",
    "sink_table",
    "sink_text",
    "read_latest_snapshot",
    "read_kv_list",
    "read_kv_set",
    "read_topic",
    "read_versioned_rows",
    "sink_kv_list",
    "sink_kv_set",
    "sink_topic",
    "sink_versioned_upsert",
]
