"""Column expressions. All are native Spark SQL and work in batch and streaming plans."""
