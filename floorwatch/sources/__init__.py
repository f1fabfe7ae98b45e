"""Readers and writers: raw status logs, the given tables, the warehouse, JDBC."""
