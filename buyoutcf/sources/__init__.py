"""Readers for the five input tables and the loan populations built from them."""

from buyoutcf.sources.tables import TABLE_NAMES, load_table, load_tables, table_schema

__all__ = ["TABLE_NAMES", "load_table", "load_tables", "table_schema"]
