"""Scalable query plan patterns: lineage truncation, skew joins and running totals."""
