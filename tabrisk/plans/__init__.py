"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that write tables
also accept ``out_dir``, which defaults to a new directory under the shared directory.
Each ``*_sql`` module holds DuckDB reference queries that the tests compare with the matching job module's results.
"""
