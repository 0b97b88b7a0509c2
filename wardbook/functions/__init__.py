"""Column expressions for text, timestamps, coordinates, CSV parsing and data quality rules."""
