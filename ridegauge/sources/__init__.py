"""Readers and writers for tables and small documents."""
