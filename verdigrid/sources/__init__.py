"""Readers that load tables, file directories and raw text into typed DataFrames."""
