"""Ready-to-run jobs.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the input tables, and returns a DataFrame. A job
that writes its result also takes ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

The ``*_SQL`` constant after a job is an equivalent DuckDB reference query, written for clarity rather than
scalability. The tests compare the two results.
"""
