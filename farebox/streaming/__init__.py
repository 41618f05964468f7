"""Structured Streaming jobs that consume the trip topic and landing directories.

Modules follow the same layout as ``farebox.plans``: job definitions, entry points, then DuckDB reference SQL.
"""
