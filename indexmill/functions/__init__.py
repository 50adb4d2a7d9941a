"""Column expressions for file names, dates and cell values."""
