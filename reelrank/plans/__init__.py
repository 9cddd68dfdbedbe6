"""Predefined queries over a folder of input tables, each a function of ``(spark, folder)``.

Each ``x_sql`` module defines the expected results of module ``x`` in plain DuckDB SQL, and the
tests compare the two. Queries that need a store create a new one in the shared scratch folder.
"""
