"""Readers and writers for input tables, CSV files, job outputs, models and tracking data."""
