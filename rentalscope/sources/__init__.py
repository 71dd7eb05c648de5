"""Readers and writers for the source tables, datasets, models and reports."""
