"""Multi-step pipelines that persist tables: loads, exports and merges."""
