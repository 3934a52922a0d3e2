"""Runnable jobs: each takes a SparkSession and a source folder of Parquet tables.

Every job reads its tables whole from ``source_dir`` (one ``<name>.parquet``
per table) and returns a DataFrame; jobs that load data write into a fresh
dataset under the session's shared checkpoint folder and return what they
read back from it.  Parameters have defaults so each job runs as is.
"""
