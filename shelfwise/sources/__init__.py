"""Readers and writers for the raw, cleansed and mart layers."""

from shelfwise.sources.raw import RAW_TABLES, read_raw

__all__ = ["RAW_TABLES", "read_raw"]
