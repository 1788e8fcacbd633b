"""Predefined jobs for an index of shop listings.

Each job takes a SparkSession and `sf_dir`, the directory of input Parquet tables, and returns a DataFrame.
Jobs that write output also take `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Each module has a matching `_sql` module with the equivalent DuckDB queries, used as a reference in tests.
"""
