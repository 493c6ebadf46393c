"""Reports and analyses.

Each is a DataFrame transformation paired with a ``(spark, data_dir)`` query that runs it on the tables in a
data directory. ``sql/`` contains equivalent plain SQL queries, which the tests use as a reference.
"""
