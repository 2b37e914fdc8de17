"""Readers with declared schemas."""

from chatlake.sources.tables import (
    read_chat_table,
    read_stream_table,
    read_table,
    table_path,
)

__all__ = ["read_chat_table", "read_stream_table", "read_table", "table_path"]
