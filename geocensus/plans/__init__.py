"""Batch jobs. Each takes a SparkSession and the directory of the input tables and returns a DataFrame."""
