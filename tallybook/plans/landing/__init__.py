"""Queries on CSV files delivered to a landing directory."""
