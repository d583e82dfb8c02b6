"""Predefined jobs that run on a directory of input tables.

Every public function in these modules takes `(spark, data_dir)` and returns a DataFrame. Jobs that write
data also take `output`, which defaults to a new directory under `spark.checkpoint.dir` that exists for the
lifetime of the application. Each module has a `<module>_sql` counterpart with equivalent DuckDB SQL queries.
"""
