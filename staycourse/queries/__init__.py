"""Predefined queries and jobs over a directory of source tables.

Each query takes a SparkSession and the data directory, and returns a DataFrame. Queries that also write tables
or reports accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
