"""Operators for IP address pairs in log lines and flow records."""
