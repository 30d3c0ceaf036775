"""Standalone queries: each takes a SparkSession and a landing directory and returns a DataFrame.

A query backed by a job or stream runs it and its upstream jobs against a new warehouse under
``spark.checkpoint.dir`` and returns the output table. Reports are computed directly from the
landing directory. All queries take the current time from :data:`.scratch.SNAPSHOT_SETTINGS`.

Each query module has a matching ``*_sql`` module with reference implementations in DuckDB SQL.
The tests compare their results.
"""
