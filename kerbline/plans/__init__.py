"""End-to-end jobs. Each takes a SparkSession and the input directory, and returns a DataFrame.

Jobs that write output accept ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB SQL queries for tests.
"""
