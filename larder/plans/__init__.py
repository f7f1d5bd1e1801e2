"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Each module has a companion ``*_sql`` module with equivalent DuckDB reference queries, written for
clarity rather than scale. The tests validate every job against its reference query.
"""
