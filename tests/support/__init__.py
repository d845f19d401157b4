"""Test helpers for building input tables, comparing results and injecting job failures."""
