"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

The ``*_sql`` modules provide DuckDB reference implementations for the queries that can be expressed in SQL.
Queries that write tables use a new directory under ``spark.checkpoint.dir``.
"""
