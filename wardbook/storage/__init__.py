"""Storage layer for the warehouse and its tables."""
