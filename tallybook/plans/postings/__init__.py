"""Posting-level queries, period keys and basic aggregations."""
