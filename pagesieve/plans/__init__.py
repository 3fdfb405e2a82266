"""Predefined queries over a folder of corpus tables: ``plan(spark, tables) -> DataFrame``.

Plans that run a job write its output to a new temporary folder, then read it back and return it.
Plans that can be expressed in SQL are followed by an equivalent DuckDB query.
"""
