"""Built-in jobs for the billing tables described in :mod:`rowtide.jobs.billing`.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data use a new
directory under ``spark.checkpoint.dir`` and return the output read back from it; the files in
``data_dir`` are never modified. Each module has a companion ``<module>_sql`` that defines the
expected results in plain SQL, which the tests run on DuckDB.
"""
