"""Readers for the source tables, landing files and JSON-lines extracts."""
