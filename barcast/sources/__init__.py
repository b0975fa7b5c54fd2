"""Readers and writers for raw files, exports, tables and scratch data on shared storage."""
