"""Predefined reports and jobs over a directory of Parquet tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Functions that write data also take an
output path, which defaults to a new directory under ``spark.checkpoint.dir``. Each module has a companion ``*_sql``
module with equivalent DuckDB queries, and the tests check that their results match.
"""
