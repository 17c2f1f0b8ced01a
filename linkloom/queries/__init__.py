"""Built-in queries over a directory of the standard tables, each a function of ``(spark, data_dir)``.

A query that wraps a job runs it on scratch paths and returns its output. Where a result can be expressed
in SQL, a constant next to the query holds the equivalent DuckDB SQL, and a test compares the two.
"""
