"""Readers: input tables with declared schemas and landed API pages."""

from fieldtally.sources.tables import read_table, read_tables

__all__ = ["read_table", "read_tables"]
