"""Readers and writers for source tables, raw and prepared CSV files, and incrementally updated tables."""
