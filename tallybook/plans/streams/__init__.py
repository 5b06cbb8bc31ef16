"""Queries that run the streaming jobs over stored tables."""
