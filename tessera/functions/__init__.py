"""Column functions built from Spark expressions (no Python UDFs)."""
