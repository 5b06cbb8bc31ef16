"""Distributor hierarchies, approximate aggregates, sampling and ML models."""
