"""Readers for the forum tables, the landing table and message streams."""

from threadlens.sources.tables import (
    read_table,
    read_stop_words,
    stream_table,
)

__all__ = ["read_table", "read_stop_words", "stream_table"]
