"""Named analysis jobs over the project's tables.

Each job is a function ``(spark, data_dir, **params) -> DataFrame`` that reads
the raw tables it needs from ``data_dir`` and composes operators. Where SQL can
state the result, a DuckDB reference query sits beside the job as a module
constant named ``<JOB>_SQL``; the tests compare the two.
"""
