"""Report recipient lists and per-subscriber email content."""
