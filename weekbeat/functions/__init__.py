"""Column expressions for dates, arithmetic, text processing and CSV parsing."""
