"""Readers and writers for raw files, tables, reports and persisted state."""
