"""Queries on range requests and report runs."""
