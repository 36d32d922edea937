"""Readers and writers for tables, line files, versioned outputs and scratch storage."""
