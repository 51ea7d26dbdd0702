"""End-to-end jobs and ready-made queries.

Every query function takes ``(spark, tables_dir)``: a folder holding the input
tables as ``<name>.parquet``. Jobs that run as their own application have a
``main`` for ``spark-submit``. SQL next to a query states its
result for DuckDB over the same tables, registered as views under their
names.
"""
