"""Readers for source databases: Parquet folders and JDBC databases."""

from sluice.sources.tables import JdbcSource, ParquetSource, TableSource, hadoop_fs, list_children

__all__ = ["JdbcSource", "ParquetSource", "TableSource", "hadoop_fs", "list_children"]
