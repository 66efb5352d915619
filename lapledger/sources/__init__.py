"""Readers and writers for raw tables, stored tables, CSV files, databases and the run log."""
