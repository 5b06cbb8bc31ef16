"""Ledger reconciliations and data quality checks."""
