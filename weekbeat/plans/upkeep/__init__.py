"""Data quality and maintenance jobs for the fact table and its derived tables."""
