"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that run a job or a stream write to a new directory under ``spark.checkpoint.dir``; the CLI
runs the same jobs on persistent tables. Each module has a companion ``<module>_sql`` with reference
DuckDB SQL, which the tests use to verify its results.
"""
