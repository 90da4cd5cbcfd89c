"""Readers and writers for tables, file feeds, the spec table and the control tables."""
