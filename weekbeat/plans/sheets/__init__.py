"""Fetch monitoring, cell imports and target tracking for planning spreadsheets."""
