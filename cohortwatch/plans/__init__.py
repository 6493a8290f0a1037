"""Job definitions. Each takes a SparkSession and the warehouse directory and returns a DataFrame.

Jobs that also write files accept an ``output_dir`` and overwrite their previous output there.
If it is omitted, they write to a new directory under ``spark.checkpoint.dir``.

A job module's companion ``_sql`` module defines the expected results in plain DuckDB SQL. These
reference queries favour clear correctness over performance, and the tests compare the jobs' output
against them.
"""
