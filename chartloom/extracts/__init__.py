"""Bulk extracts that rebuild the API's resources from the source tables for all records."""
