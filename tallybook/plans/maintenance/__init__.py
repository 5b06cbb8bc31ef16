"""Loading, correcting and archiving ledger tables."""
