"""Readers for CI tables, run logs, YAML templates and the job-event stream."""

from runlens.sources.tables import CiTables, read_table, register_views

__all__ = ["CiTables", "read_table", "register_views"]
