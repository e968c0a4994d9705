"""Column expressions for timestamps, missing values and CSV parsing."""
