"""Built-in queries over a directory of Parquet exports. Each is a function taking ``(spark, data_dir)``.

Queries that write data use a new directory under ``spark.checkpoint.dir`` and return the output read back
from it. Most functions have an independent reference implementation in DuckDB SQL, which the tests compare
them against.
"""
