"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write or publish output also take `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Each `_SQL` constant is the reference DuckDB SQL for the preceding query, written against
views named after the tables. The tests compare the two results.
"""
