"""Reusable column expressions: text, CSV fields, windows, statistics, JSON."""
