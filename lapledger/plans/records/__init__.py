"""Counts and data quality audits of the raw records."""
