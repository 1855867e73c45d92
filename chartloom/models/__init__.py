"""Models trained on the tables. State that grows with the data is stored as a table, never in a single process."""
