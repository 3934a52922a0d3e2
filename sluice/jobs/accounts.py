"""Checks on the accounts themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.duplicates import likely_duplicates
from sluice.sources.tables import ParquetSource


def duplicate_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that were probably created twice, in groups of almost equal names."""
    return likely_duplicates(ParquetSource(spark, source_dir).read("accounts"), "account_id", "account_name")
