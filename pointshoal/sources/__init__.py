"""Readers and writers for tables, text files and stored results."""
