"""Spark jobs. Each takes ``(spark, data_dir)`` and returns its main result.

Jobs that also write tables accept an ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
For jobs that can be expressed in SQL, ``sql/`` contains a DuckDB reference query that the tests compare against.
"""
