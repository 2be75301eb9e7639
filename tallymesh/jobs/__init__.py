"""Batch jobs that read and write files and databases. Each is safe to interrupt and rerun."""
