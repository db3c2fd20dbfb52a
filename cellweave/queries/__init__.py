"""Predefined queries over a data directory containing the tables in ``sources.tables``.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write results also take an
``output`` directory. If a query can be expressed in plain SQL, a ``*_SQL`` constant with the DuckDB
equivalent follows the function, and the tests compare their results.
"""
