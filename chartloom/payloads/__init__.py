"""Build JSON documents from tables, and ingest JSON responses captured from the API."""
