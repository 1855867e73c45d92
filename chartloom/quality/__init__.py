"""Data quality checks for the tables, and reconciliation of the extracts against actual API responses."""
