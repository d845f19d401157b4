"""Analyses of metric movements over time and their drivers."""
