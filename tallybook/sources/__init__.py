"""Readers for ledgers, landing folders and published reports."""
