"""Readers and writers for tables, CSV input files, exports and stored models."""
