"""Ready-to-run jobs that operate on a directory of campaign tables.

Every job takes ``(spark, data_dir)`` and returns its main result. Jobs that also write tables, models
or reports take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each ``_sql`` module reproduces the matching job module's results in DuckDB SQL as an independent check.
"""
