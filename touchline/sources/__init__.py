"""Readers and writers for the table store, its declared schemas, and CSV, JSON and photo files."""
