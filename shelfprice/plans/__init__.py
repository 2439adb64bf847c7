"""Runnable jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that also write output take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory contains independent DuckDB SQL implementations of
the jobs with exact results, which the tests use as a reference.
"""
