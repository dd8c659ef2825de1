"""Ready-made jobs over the shop tables.

Each job is a function ``(spark, tables_dir) -> DataFrame`` that reads the tables it needs from
``tables_dir`` and returns its result.  Where a job's result can be stated in plain SQL, the module
holds that statement as a constant named ``<JOB>_SQL`` (DuckDB dialect, over views named after the
tables); the test suite checks every job against it.
"""
