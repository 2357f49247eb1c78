"""Batch jobs that read from the data directory.

Each job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that also write
output take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide reference implementations in DuckDB SQL,
which the tests compare the jobs against.
"""
