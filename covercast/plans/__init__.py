"""Spark jobs for the benefit coverage study.

Each job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that write data also take an
``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``. Each ``*_sql`` module defines the
results of the corresponding module's jobs in DuckDB SQL, as an independent reference for tests.
"""
