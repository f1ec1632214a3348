"""Readers for the stored tables and raw text feeds, and writers for results."""

from tidewater.sources.tables import read_table

__all__ = ["read_table"]
