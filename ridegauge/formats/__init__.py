"""Parsers for text formats stored in table columns: CSV files, JSON, HTML reports and metrics pages."""
