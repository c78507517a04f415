"""Readers and writers for tables, capture files, topics and result files."""
