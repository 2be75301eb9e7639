"""Operators for simple, time-based, robust and estimated means of measurements."""
