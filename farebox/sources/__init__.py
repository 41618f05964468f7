"""Readers for raw tables, monthly files, CSV lines, lookup tables and paginated JSON APIs."""
