"""Readers of the raw input tables and of the written star warehouse."""

from retailstar.sources.raw import RawTables, read_raw

__all__ = ["RawTables", "read_raw"]
