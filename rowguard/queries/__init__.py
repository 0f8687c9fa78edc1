"""Predefined jobs with the signature `job(spark, data_dir)` that run on one company's tables; see `company`.

Jobs that persist results write to a new directory under `spark.checkpoint.dir` and return the data read back. When
a job can be expressed in SQL, the equivalent DuckDB query is in the corresponding `*_sql` module.
"""
