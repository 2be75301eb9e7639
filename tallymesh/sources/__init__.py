"""Readers and writers for input tables, record files, databases and incremental stores."""
