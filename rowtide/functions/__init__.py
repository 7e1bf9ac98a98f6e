"""Column expressions for timestamps, encoding repair, type conversion and row comparison."""
