"""Column expressions that implement the source system's conventions using only Spark built-in functions."""
