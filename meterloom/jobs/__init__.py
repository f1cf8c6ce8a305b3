"""Job entry points. Each job takes a Spark session and the input table directory, and returns its main result.

Jobs that write output also take ``out_dir``. Pass the same directory to rerun or resume a job,
or to let downstream jobs read its outputs. If omitted, the job writes to a new directory under
``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql.py`` with DuckDB reference queries for the tests.
"""
