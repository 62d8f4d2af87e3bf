"""Batch jobs, organised by domain.

In each package, the transformation modules take and return DataFrames, `jobs` binds them to input
tables and output directories, and `sql` provides equivalent reference queries for the tests.

A job is called as `job(spark, data_dir)`. Jobs that write output also take `out_dir`, which
defaults to a new directory under `spark.checkpoint.dir`.
"""
