"""Predefined queries over the support desk tables.

Each query takes a session and the directory containing the tables as `<name>.parquet`, and returns
a DataFrame. Queries that write output use a new directory under `spark.checkpoint.dir`.
"""
