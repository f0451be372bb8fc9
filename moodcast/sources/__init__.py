"""Readers: raw tables, the failure ledger and published recommendation files."""

from moodcast.sources.tables import read_table

__all__ = ["read_table"]
