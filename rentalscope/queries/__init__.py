"""Predefined queries over a folder of source tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. A query module's companion
``*_sql`` module computes the same results in DuckDB SQL, as an independent reference for the tests.
"""
