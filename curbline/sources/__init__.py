"""Readers that normalize CSV exports, JSON records and API pages to a common trip schema."""
