"""End-to-end jobs built from the operators, feature pipelines and models.

Each job takes ``(spark, data_dir)`` and returns its result. Jobs that write files also accept an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``.sql`` files
are DuckDB reference implementations of the exact jobs, and the tests compare the two.
"""
