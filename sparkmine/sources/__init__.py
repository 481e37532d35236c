"""Readers and validators for the raw inputs: Parquet tables, transaction lines, JSON reviews."""

from sparkmine.sources.tables import read_table

__all__ = ["read_table"]
