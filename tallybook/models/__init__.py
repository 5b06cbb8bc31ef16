"""Forecasting, scoring and suggestion models trained on the ledger."""
