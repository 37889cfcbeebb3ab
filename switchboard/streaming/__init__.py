"""Structured Streaming jobs over call documents and landing files."""
