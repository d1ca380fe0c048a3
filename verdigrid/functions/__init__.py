"""Builders for Spark SQL expression strings, and NumPy helpers that run on executors."""
