"""Predefined queries. Each takes a SparkSession and a shop's data directory and returns a DataFrame.

Queries that run a job publish to a new warehouse in the scratch space and return the published
data. Use :mod:`patronage.jobs` or the CLI to publish to a custom location.
"""
