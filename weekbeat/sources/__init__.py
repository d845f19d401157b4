"""Readers for input tables and writers for exports, datasets and stored tables."""
