"""Readers for tables, text, topics and streams."""

from eventlens.sources.files import (
    scan_jdbc,
    scan_lines,
    scan_parquet,
    scan_table,
    scan_text,
    table_path,
)
from eventlens.sources.topics import (
    TOPIC_SCHEMA,
    scan_topic,
    scan_topic_range,
    stream_socket,
    stream_table,
    stream_text_dir,
    stream_topic,
)

__all__ = [
    "scan_jdbc",
    "scan_lines",
    "scan_parquet",
    "scan_table",
    "scan_text",
    "table_path",
    "TOPIC_SCHEMA",
    "scan_topic",
    "scan_topic_range",
    "stream_socket",
    "stream_table",
    "stream_text_dir",
    "stream_topic",
]
