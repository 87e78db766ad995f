"""Readers and writers for tables, word lists, models and reports."""
