"""Built-in queries: functions of ``(spark, data_dir)`` over a directory of Parquet tables.

Queries never modify the directory. A query that runs a write job uses a scratch store seeded with
the directory's tables, and returns the job's output.

Each ``*_sql`` module reimplements the matching query module in plain DuckDB SQL, as an independent
reference that the tests compare the Spark results against.
"""
