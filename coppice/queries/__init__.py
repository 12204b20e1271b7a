"""Predefined queries over a data folder that holds the standard tables as `<name>.parquet`.

Each takes `(spark, data_folder)` and returns a DataFrame. The data folder is treated as read-only:
all query output, including changes to a copy of the store, goes to a new folder under
`spark.checkpoint.dir`. For custom inputs and outputs, call the jobs in `coppice.plans`
and `coppice.streaming`.

The `*_sql` modules provide equivalent DuckDB SQL to verify the results independently.
"""
