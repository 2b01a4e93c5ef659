"""Batch jobs. Each takes a SparkSession and the input tables' location, and returns a DataFrame."""
