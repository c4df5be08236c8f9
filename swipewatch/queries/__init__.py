"""All jobs and reports, exposed as functions that take ``(spark, data_dir)``.

``data_dir`` holds the tables of :mod:`swipewatch.sources.tables` as ``<name>.parquet``. Jobs that
write output use a new directory under ``spark.checkpoint.dir`` and return the written data.

A ``*_SQL`` constant next to a function is its reference implementation in DuckDB SQL, written for
readability rather than scale. The tests compare the two results.
"""
