"""Ready-made jobs over the landed feeds.

Every job takes ``(spark, tables_dir)``, reads ``<tables_dir>/<table>.parquet``
and returns a DataFrame.  Where a job's result can be stated in plain SQL, the
SQL sits beside it as a module constant ending in ``_SQL``; the test suite runs
that SQL in DuckDB over the same files and compares.
"""
