"""Streaming jobs: change logs and catalogues read as streams into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.plans.policy import CONTENT_BUCKETS
from sluice.session import scratch_dir
from sluice.sinks.store import Dataset
from sluice.sources.tables import ParquetSource
from sluice.streaming import changelog
from sluice.streaming.upgrades import UPGRADE_COLUMNS, upgrade_stream


def _setup(spark: SparkSession, source_dir: str, job: str, table: str):
    schema = ParquetSource(spark, source_dir).read(table).schema
    work = scratch_dir(spark, job)
    return schema, work, Dataset(spark, work, "store")


def contents_merge_stream(spark: SparkSession, source_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The contents table maintained from its change log read as a stream."""
    schema, work, store = _setup(spark, source_dir, "contents_merge_stream", "content_changes")
    stream = changelog.read_table_stream(spark, source_dir, "content_changes", schema,
                                         max_files_per_trigger).drop("arrived_at")
    target = changelog.merge_stream(stream, store.table("contents"), ["content_id"],
                                    ["updated_at", "change_seq"], f"{work}/checkpoint",
                                    buckets=CONTENT_BUCKETS)
    rows = target.read()
    return rows.select("content_id", *[c for c in rows.columns if c != "content_id"])


def attributes_merge_stream(spark: SparkSession, source_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """The content_attributes table maintained from its change log read as a stream."""
    schema, work, store = _setup(spark, source_dir, "attributes_merge_stream",
                                 "content_attribute_changes")
    stream = changelog.read_table_stream(spark, source_dir, "content_attribute_changes", schema,
                                         max_files_per_trigger).drop("arrived_at")
    keys = ["content_id", "attr_name"]
    target = changelog.merge_stream(stream, store.table("content_attributes"), keys,
                                    ["updated_at", "attr_change_id"], f"{work}/checkpoint",
                                    buckets=CONTENT_BUCKETS)
    rows = target.read()
    return rows.select(*keys, *[c for c in rows.columns if c not in keys])


def content_changes_append_stream(spark: SparkSession, source_dir: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The change log appended to a history table, each change once."""
    schema, work, store = _setup(spark, source_dir, "content_changes_append_stream",
                                 "content_changes")
    stream = changelog.read_table_stream(spark, source_dir, "content_changes", schema,
                                         max_files_per_trigger)
    target = changelog.append_stream(stream, store.table("content_changes"), ["change_seq"],
                                     f"{work}/checkpoint", cursor="updated_at")
    return target.read()


def genome_append_stream(spark: SparkSession, source_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """New genomes appended from a stream, each upid once."""
    schema, work, store = _setup(spark, source_dir, "genome_append_stream", "genome")
    stream = changelog.read_table_stream(spark, source_dir, "genome", schema,
                                         max_files_per_trigger)
    target = changelog.append_stream(stream, store.table("genome"), ["upid"],
                                     f"{work}/checkpoint", cursor="created")
    return target.read()


def flow_stream_copy(spark: SparkSession, source_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Flow records copied from a stream of files into a folder, each row once."""
    schema, work, _ = _setup(spark, source_dir, "flow_stream_copy", "network_flows")
    stream = changelog.read_table_stream(spark, source_dir, "network_flows", schema,
                                         max_files_per_trigger)
    folder = changelog.copy_stream(stream, f"{work}/flows", f"{work}/checkpoint")
    return spark.read.schema(schema).parquet(folder)


def upgrade_report_stream(spark: SparkSession, source_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The first start on the enterprise plan of each account, from plan history read as a stream."""
    schema, work, store = _setup(spark, source_dir, "upgrade_report_stream", "accounts_subscription")
    history = changelog.read_table_stream(spark, source_dir, "accounts_subscription", schema, max_files_per_trigger)
    source = ParquetSource(spark, source_dir)
    target = upgrade_stream(history, source.read("accounts"), source.read("subscriptions"),
                            store.table("first_upgrades"), f"{work}/checkpoint")
    return target.read() if target.exists() else spark.createDataFrame([], UPGRADE_COLUMNS)


CONTENTS_MERGE_STREAM_SQL = """
SELECT content_id, * EXCLUDE (content_id, arrived_at) FROM content_changes
QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY updated_at DESC, change_seq DESC) = 1
"""

ATTRIBUTES_MERGE_STREAM_SQL = """
SELECT content_id, attr_name, * EXCLUDE (content_id, attr_name, arrived_at)
FROM content_attribute_changes
QUALIFY row_number() OVER (PARTITION BY content_id, attr_name
                           ORDER BY updated_at DESC, attr_change_id DESC) = 1
"""

CONTENT_CHANGES_APPEND_STREAM_SQL = """
SELECT * FROM content_changes QUALIFY row_number() OVER (PARTITION BY change_seq) = 1
"""

GENOME_APPEND_STREAM_SQL = "SELECT * FROM genome"

FLOW_STREAM_COPY_SQL = "SELECT * FROM network_flows"

UPGRADE_REPORT_STREAM_SQL = """
SELECT a.account_id, a.account_name, a.created_at, MIN(h.start_date) AS first_upgrade,
       CAST(round((epoch_us(MIN(h.start_date)) - epoch_us(a.created_at)) / 86400000000.0) AS BIGINT) + 1
           AS days_to_upgrade
FROM accounts a JOIN accounts_subscription h USING (account_id) JOIN subscriptions p USING (subscription_id)
WHERE p.subscription_name = 'Empresarial'
GROUP BY a.account_id, a.account_name, a.created_at
"""
