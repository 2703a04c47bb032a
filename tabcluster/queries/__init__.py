"""Predefined queries over a directory of packaged-food tables; each is a function of ``(spark, data_dir)``.

Queries only choose tables, columns and settings, and delegate processing to ``operators`` and ``plans``. Where
a query can be expressed in plain SQL, the sibling ``<area>_sql`` module provides a DuckDB reference
implementation, and the tests compare the two.
"""
