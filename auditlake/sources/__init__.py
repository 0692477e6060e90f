"""Readers for the input tables: typed screenings, raw CSV export lines and JSON requests."""
