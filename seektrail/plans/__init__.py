"""Batch jobs. Each takes a SparkSession and the directory containing the input tables."""
