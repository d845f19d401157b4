"""Models fitted to the fact table."""
