"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, sf_dir)`` and returns a DataFrame. Queries that write data use a new
work directory. Where a result can be expressed in SQL, a ``*_SQL`` constant next to the query
holds the DuckDB equivalent, and the tests compare the two.
"""
