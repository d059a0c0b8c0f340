"""Scalar column functions and SQL-callable functions."""
