"""Report and job entry points, each callable as ``function(spark, location)``.

``location`` is a directory of raw Parquet tables or, except for streaming jobs, anything else that
``Sources.at`` accepts. Monetary values are returned as doubles. Jobs that write output accept a
``target`` directory, which defaults to a new one under the cluster's shared directory.

Each module has a companion module with a naive reference implementation in plain DuckDB SQL.
The tests compare their results.
"""
