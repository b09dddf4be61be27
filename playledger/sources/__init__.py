"""Readers with declared schemas."""

from playledger.sources.tables import read_table, read_tables

__all__ = ["read_table", "read_tables"]
