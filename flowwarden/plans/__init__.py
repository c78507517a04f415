"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Tables are stored in the directory as ``<name>.parquet``. Queries write any tables, models or
checkpoints to a new scratch folder; the underlying jobs accept persistent locations. A ``.sql``
file next to a query contains the equivalent DuckDB SQL, and the tests compare the two results.
"""
