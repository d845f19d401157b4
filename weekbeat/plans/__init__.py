"""Batch jobs, grouped by subject.

Each job is a module with two layers: transformations that take and return DataFrames, and an
entry point named after the module, which reads the tables from a directory and writes the outputs.
A ``.sql`` file of the same name holds a DuckDB reference query; the tests compare the two results.
"""
