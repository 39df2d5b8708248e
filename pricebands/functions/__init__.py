"""Column expressions and small aggregate helpers built on Spark built-ins."""
