"""Readers and writers for declared tables, delimited text, report directories and versioned tables."""
