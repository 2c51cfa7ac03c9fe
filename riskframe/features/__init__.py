"""Feature pipelines that turn each source in the credit schema into one row per applicant.

Each module contains its source's feature definitions, DataFrame transformations, and jobs that
take ``(spark, data_dir)``. The ``.sql`` files reimplement the jobs for DuckDB, and the tests
compare the results.
"""
