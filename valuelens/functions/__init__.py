"""Column expressions for periods, dates, names and labels (all built-in Spark expressions)."""
