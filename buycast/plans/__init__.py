"""Named queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. A query that also writes files
takes an ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
A ``*_SQL`` constant next to a query holds the equivalent DuckDB SQL, used as a reference in tests.
"""
