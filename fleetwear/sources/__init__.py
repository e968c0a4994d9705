"""Readers and writers for input tables, CSV files, zip archives, persisted tables and scratch storage."""
