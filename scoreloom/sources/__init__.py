"""Readers for the input tables, sheet files and workbooks."""
