"""Named jobs. Each takes ``(spark, tables)``, where ``tables`` is the folder
holding the collection's parquet tables, and returns a DataFrame.

Modules with check SQL keep it beside the job as a top-level constant
named ``<job>_SQL``; it is DuckDB SQL over the same tables registered as views
under their own names, used by the tests to check the Spark result.
"""
