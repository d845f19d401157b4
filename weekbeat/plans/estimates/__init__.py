"""Sketches, samples, percentiles and other robust or approximate statistics."""
