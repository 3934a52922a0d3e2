"""Upkeep of loaded tables: deletions, version history, catalogue merges and drift from the source."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.jobs.incremental import contents_at
from sluice.jobs.literals import utc_ts
from sluice.operators import loads
from sluice.operators.children import merge_with_children, read_children
from sluice.operators.deletions import live_rows, sync_table
from sluice.operators.history import version_history
from sluice.operators.latest import arrived_before, latest_per_key, snapshot_as_of
from sluice.operators.reconcile import missed_below_mark
from sluice.plans import referential
from sluice.plans.policy import CONTENT_BUCKETS
from sluice.session import scratch_dir
from sluice.sinks.catalog import CatalogTable
from sluice.sinks.store import Dataset
from sluice.sources.tables import ParquetSource

CONTENT_VALUES = ["account_id", "title", "status", "feature_id", "score", "tags"]

#: When the deletion sync, the catalogue merges and the catalogue loads run.
SYNC_RUNS = tuple(dt.datetime(2025, month, 1) for month in (9, 10, 11, 12))
MERGE_RUNS = (dt.datetime(2024, 7, 1), dt.datetime(2025, 1, 1), dt.datetime(2025, 7, 1))
DRIFT_RUNS = (dt.datetime(2022, 7, 1), dt.datetime(2023, 1, 1), dt.datetime(2023, 7, 1),
              dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 1), dt.datetime(2025, 1, 1))


def contents_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change log of contents as versions with the periods in which they held."""
    return version_history(ParquetSource(spark, source_dir).read("content_changes"), ["content_id"],
                           "updated_at", "change_seq", CONTENT_VALUES) \
        .select("content_id", "version", "change_seq", *CONTENT_VALUES, "valid_from", "valid_to", "is_current")


def contents_delete_sync(spark: SparkSession, source_dir: str, instants=SYNC_RUNS) -> DataFrame:
    """Contents after runs that apply the changes and deletions which arrived since the run before."""
    source = ParquetSource(spark, source_dir)
    dataset = Dataset(spark, scratch_dir(spark, "contents_delete_sync"), "store")
    for instant in instants:
        sync_table(dataset, "contents", source.read("content_changes"), source.read("content_deletions"), instant,
                   ["content_id"], CONTENT_BUCKETS)
    return live_rows(dataset, "contents")


def referential_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five tables loaded in the order of their foreign keys; the missing parents and the rows they held back."""
    source = ParquetSource(spark, source_dir)
    tables = source.read_many(["accounts", "accounts_subscription", "subscriptions"]) | {
        "contents": latest_per_key(source.read("content_changes"), ["content_id"], ["updated_at", "change_seq"]),
        "content_attributes": latest_per_key(source.read("content_attribute_changes"), ["content_id", "attr_name"],
                                             ["updated_at", "attr_change_id"])}
    dataset = Dataset(spark, scratch_dir(spark, "referential_load"), "store")
    return referential.referential_load(dataset, tables, source.read("table_constraints"))


def contents_child_load(spark: SparkSession, source_dir: str, instants=MERGE_RUNS) -> DataFrame:
    """Contents merged at each instant, with their tags as rows of a child table; the child table."""
    source = ParquetSource(spark, source_dir)
    dataset = Dataset(spark, scratch_dir(spark, "contents_child_load"), "store")
    for instant in instants:
        batch = loads.cursor_batch(contents_at(source, instant), "updated_at", dataset.table("contents").mark())
        merge_with_children(dataset, "contents", "contents_tags", batch, ["content_id"], "updated_at", "change_seq",
                            "tags", "tag", CONTENT_BUCKETS)
    return read_children(dataset, "contents", "contents_tags").select("content_id", "position", "tag", "change_seq")


def merge_catalog_table(spark: SparkSession, source_dir: str, instants=MERGE_RUNS, namespace: str = "content_lake",
                        table_format: str | None = None) -> DataFrame:
    """Contents merged into a catalogue table at each instant; ``last_run`` is the run that last took a row."""
    source = ParquetSource(spark, source_dir)
    dataset = Dataset(spark, scratch_dir(spark, "merge_catalog_table"), namespace)
    table = CatalogTable(dataset, "contents", table_format)
    for run, instant in enumerate(instants, start=1):
        batch = loads.cursor_batch(contents_at(source, instant), "updated_at", table.mark("updated_at"))
        table.merge(batch.withColumn("last_run", F.lit(run)), ["content_id"], "updated_at", CONTENT_BUCKETS)
    return table.read()


def catalogue_key_drift(spark: SparkSession, source_dir: str, instants=DRIFT_RUNS) -> DataFrame:
    """After each load of families and genomes, the keys that the loads have passed by.

    They lie below the cursor mark, so only a backfill that reaches back ``days_behind`` finds them.
    """
    source = ParquetSource(spark, source_dir)
    dataset = Dataset(spark, scratch_dir(spark, "catalogue_key_drift"), "store")
    family, genome = dataset.table("family"), dataset.table("genome")
    found = []
    for run, instant in enumerate(instants, start=1):
        families = snapshot_as_of(source.read("family_changes"), instant, ["rfam_acc"], "updated", "change_seq")
        loads.merge_load(family, loads.cursor_batch(families, "updated", family.mark()), ["rfam_acc"], "updated")
        genomes = latest_per_key(arrived_before(source.read("genome_changes"), instant).drop("arrived_at"),
                                 ["upid"], ["change_seq"])
        loads.append_load(genome, loads.cursor_batch(genomes, "created", genome.mark()), ["upid"], "created")
        for target, rows, key, cursor in ((family, families, "rfam_acc", "updated"), (genome, genomes, "upid", "created")):
            stored = target.read() if target.exists() else rows.limit(0)
            missed = missed_below_mark(stored, rows, [key], cursor, target.mark(), ["change_seq"])
            found.append(missed.select(F.lit(run).alias("run"), F.lit(target.name).alias("table_name"),
                                       F.col(key).alias("key_value"), *missed.columns[1:]))
    return reduce(DataFrame.unionByName, found)


# Reference statements for DuckDB over the same tables.

CONTENTS_VERSION_HISTORY_SQL = f"""
WITH newest AS (SELECT * FROM content_changes
                QUALIFY row_number() OVER (PARTITION BY content_id, updated_at ORDER BY change_seq DESC) = 1),
compared AS (SELECT *, row({", ".join(CONTENT_VALUES)}) AS state,
                    lag(row({", ".join(CONTENT_VALUES)})) OVER w AS before, row_number() OVER w AS place
             FROM newest WINDOW w AS (PARTITION BY content_id ORDER BY updated_at)),
starts AS (SELECT * FROM compared WHERE place = 1 OR state IS DISTINCT FROM before)
SELECT content_id, row_number() OVER w AS version, change_seq, {", ".join(CONTENT_VALUES)},
       updated_at AS valid_from, lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY content_id ORDER BY updated_at)
"""

CONTENTS_DELETE_SYNC_SQL = f"""
WITH latest AS (SELECT * FROM content_changes WHERE arrived_at < {utc_ts(SYNC_RUNS[-1])}
                QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY updated_at DESC, change_seq DESC) = 1)
SELECT content_id, * EXCLUDE (content_id, arrived_at) FROM latest
WHERE NOT EXISTS (SELECT 1 FROM content_deletions d WHERE d.content_id = latest.content_id
                  AND d.deleted_at >= latest.updated_at AND d.arrived_at < {utc_ts(SYNC_RUNS[-1])})
"""


def _runs_sql(table: str, instants, key: str, cursor: str, order: str, replaces: bool) -> str:
    """Common table expressions of incremental runs: source ``{table}_s<i>``, mark ``_m<i>``, target ``_t<i>``."""
    n = table
    parts = [f"{n}_t0 AS (SELECT *, 0 AS last_run FROM {n}_changes WHERE false)",
             f"{n}_m0 AS (SELECT TIMESTAMP '0001-01-01' AS m)"]
    for i, instant in enumerate(instants, start=1):
        kept, added = (f"WHERE {key} NOT IN (SELECT {key} FROM {n}_b{i})", "") if replaces else \
                      ("", f"WHERE {key} NOT IN (SELECT {key} FROM {n}_t{i - 1})")
        parts += [f"{n}_s{i} AS MATERIALIZED (SELECT * FROM {n}_changes WHERE arrived_at < {utc_ts(instant)} "
                  f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)",
                  f"{n}_b{i} AS MATERIALIZED (SELECT *, {i} AS last_run FROM {n}_s{i} "
                  f"WHERE {cursor} >= (SELECT m FROM {n}_m{i - 1}))",
                  f"{n}_m{i} AS MATERIALIZED (SELECT COALESCE(MAX({cursor}), (SELECT m FROM {n}_m{i - 1})) AS m "
                  f"FROM {n}_b{i})",
                  f"{n}_t{i} AS MATERIALIZED (SELECT * FROM {n}_t{i - 1} {kept} UNION ALL SELECT * FROM {n}_b{i} {added})"]
    return ",\n".join(parts)


MERGE_CATALOG_TABLE_SQL = f"""
WITH {_runs_sql("content", MERGE_RUNS, "content_id", "updated_at", "updated_at DESC, change_seq DESC", True)}
SELECT content_id, * EXCLUDE (content_id, arrived_at) FROM content_t{len(MERGE_RUNS)}
"""

CONTENTS_CHILD_LOAD_SQL = f"""
WITH {_runs_sql("content", MERGE_RUNS, "content_id", "updated_at", "updated_at DESC, change_seq DESC", True)}
SELECT content_id, CAST(UNNEST(range(1, len(tags) + 1)) AS INT) AS position, UNNEST(tags) AS tag, change_seq
FROM content_t{len(MERGE_RUNS)}
"""


def _missed_sql(table: str, run: int, key: str, cursor: str, columns: str) -> str:
    s, t, m = f"{table}_s{run}", f"{table}_t{run}", f"{table}_m{run}"
    ours, theirs = (", ".join(f"{side}.{c}" for c in columns.split()) for side in (s, t))
    return f"""
SELECT {run} AS run, '{table}' AS table_name, {s}.{key} AS key_value,
       CASE WHEN {t}.{key} IS NULL THEN 'missing' ELSE 'stale' END AS issue, {s}.{cursor} AS source_cursor,
       m AS cursor_mark, (epoch_us(m) - epoch_us({s}.{cursor})) / 86400000000.0 AS days_behind
FROM {s} CROSS JOIN {m} LEFT JOIN {t} ON {s}.{key} = {t}.{key}
WHERE {s}.{cursor} < m AND ({t}.{key} IS NULL OR row({ours}) IS DISTINCT FROM row({theirs}))"""


CATALOGUE_KEY_DRIFT_SQL = f"""
WITH {_runs_sql("family", DRIFT_RUNS, "rfam_acc", "updated", "updated DESC, change_seq DESC", True)},
{_runs_sql("genome", DRIFT_RUNS, "upid", "created", "change_seq DESC", False)}
""" + " UNION ALL ".join(_missed_sql(*case) for run in range(1, len(DRIFT_RUNS) + 1) for case in (
    ("family", run, "rfam_acc", "updated",
     "rfam_id description type num_seed num_full gathering_cutoff created updated"),
    ("genome", run, "upid", "created",
     "assembly_acc scientific_name ncbi_id total_length num_families circular created")))


REFERENTIAL_LOAD_SQL = """
WITH contents AS (SELECT * FROM content_changes QUALIFY row_number() OVER (
                      PARTITION BY content_id ORDER BY updated_at DESC, change_seq DESC) = 1),
loaded AS (SELECT content_id FROM contents WHERE account_id IS NULL OR account_id IN (SELECT account_id FROM accounts)),
attributes AS (SELECT * FROM content_attribute_changes QUALIFY row_number() OVER (
                   PARTITION BY content_id, attr_name ORDER BY updated_at DESC, attr_change_id DESC) = 1),
links AS (
    SELECT 'accounts_subscription' AS table_name, 'history_account_fk' AS constraint_name,
           'accounts' AS referenced_table, account_id AS missing_key, 1 AS load_step
    FROM accounts_subscription WHERE account_id NOT IN (SELECT account_id FROM accounts)
    UNION ALL
    SELECT 'accounts_subscription', 'history_plan_fk', 'subscriptions', subscription_id, 1
    FROM accounts_subscription WHERE subscription_id NOT IN (SELECT subscription_id FROM subscriptions)
    UNION ALL
    SELECT 'contents', 'contents_account_fk', 'accounts', account_id, 1
    FROM contents WHERE account_id NOT IN (SELECT account_id FROM accounts)
    UNION ALL
    SELECT 'content_attributes', 'attributes_content_fk', 'contents', content_id, 2
    FROM attributes WHERE content_id NOT IN (SELECT content_id FROM loaded))
SELECT table_name, constraint_name, referenced_table, missing_key, COUNT(*) AS held_rows, load_step
FROM links GROUP BY ALL
"""
