"""Batch jobs. Each takes a Spark session and a directory of input tables and returns a DataFrame.

Jobs that write also take ``output_dir``. Reusing a directory resumes from the previous run's
output; if it is omitted, the job writes to a new directory under ``spark.checkpoint.dir``. Input
tables are never modified.

The ``*_sql`` modules contain equivalent DuckDB queries, which the tests use as a reference.
"""
