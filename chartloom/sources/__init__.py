"""Data input and output: declared schemas, readers, sinks and staging storage."""
