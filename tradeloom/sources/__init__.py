"""Readers and writers for tables, topics, text, CSV and JSON files, and versioned outputs."""
