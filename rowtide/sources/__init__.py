"""Sources that read changes from DataFrames, Parquet folders, catalog tables and databases."""
