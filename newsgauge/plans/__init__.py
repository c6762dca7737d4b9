"""Batch jobs, grouped by subject area.

Each module exposes up to three kinds of function:

* transforms, which take DataFrames and return a DataFrame;
* jobs, which take paths and parameters and read and write tables;
* queries, ``name(spark, data_dir)``, which run on a directory of input tables with the default
  parameters. Queries that need to write use a new directory under ``spark.checkpoint.dir``.

The sibling ``sql`` module has DuckDB SQL reference implementations of the exact queries, used in tests.
"""
