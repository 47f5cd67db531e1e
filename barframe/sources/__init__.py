"""Readers for stored and landed tables, and writers for job output."""

from barframe.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
