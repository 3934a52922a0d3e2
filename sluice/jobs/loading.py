"""Load jobs: write modes, multi-table ingestion, replication and column handling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.columns import allow_list_adapter, drop_adapter
from sluice.functions.days import trailing_year_window
from sluice.functions.types import arrays_as_json, schema_rows
from sluice.jobs.incremental import RUN_1, RUN_2
from sluice.jobs.literals import local_ts, utc_ts
from sluice.operators import loads
from sluice.operators.latest import snapshot_as_of
from sluice.operators.limits import latest_in_range
from sluice.plans import report
from sluice.plans.ingest import TableSpec, ingest
from sluice.plans.policy import (CONTENT_BUCKETS, change_log_reader, environment_dataset,
                                 policy_ingest as run_policy)
from sluice.session import scratch_dir
from sluice.sinks.csv_files import read_load_files, write_load_files
from sluice.sinks.store import Dataset
from sluice.sources.tables import ParquetSource

#: The tables of the source databases this product loads: the subscription
#: product, the RNA-family catalogue and the network-flow capture.
SOURCE_TABLES = ("accounts", "accounts_subscription", "subscriptions", "content_changes",
                 "content_attribute_changes", "premium_features", "family", "genome",
                 "network_flows")

#: Default split instant of the two-slice write jobs.
SLICE_AT = dt.datetime(2024, 1, 1)


def _dataset(spark: SparkSession, job: str, name: str = "store") -> Dataset:
    return Dataset(spark, scratch_dir(spark, job), name)


def _slice(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    return loads.range_batch(df, column, start, end)


def _audit_view(audit: DataFrame, *status: str) -> DataFrame:
    return audit.select("table_name", "write_mode", *status, "rows_read", "rows_in_target",
                        F.col("cursor_mark").cast("timestamp_ntz").alias("cursor_mark"))


# -- write modes ---------------------------------------------------------------

def write_replace(spark: SparkSession, source_dir: str, at=SLICE_AT) -> DataFrame:
    """Accounts changed before ``at`` loaded, then replaced by those changed since."""
    accounts = ParquetSource(spark, source_dir).read("accounts")
    target = _dataset(spark, "write_replace").table("accounts")
    loads.replace_load(target, _slice(accounts, "updated_at", end=at))
    loads.replace_load(target, _slice(accounts, "updated_at", start=at))
    return target.read()


def write_append(spark: SparkSession, source_dir: str, at=SLICE_AT,
                 overlap: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Two overlapping slices of accounts appended; overlapping rows appear twice."""
    accounts = ParquetSource(spark, source_dir).read("accounts")
    target = _dataset(spark, "write_append").table("accounts")
    loads.append_load(target, _slice(accounts, "updated_at", end=at))
    loads.append_load(target, _slice(accounts, "updated_at", start=at - overlap))
    return target.read()


def write_merge(spark: SparkSession, source_dir: str, t1=RUN_1, t2=RUN_2) -> DataFrame:
    """Contents as of t1, merged with the changes that arrived in [t1, t2)."""
    changes = ParquetSource(spark, source_dir).read("content_changes")
    target = _dataset(spark, "write_merge").table("contents")
    loads.replace_load(target, snapshot_as_of(changes, t1, ["content_id"], "updated_at",
                                              "change_seq"))
    batch = _slice(changes, "arrived_at", t1, t2).drop("arrived_at")
    loads.merge_load(target, batch, ["content_id"], "updated_at", "change_seq", move_mark=False)
    return target.read()


def write_catalog_table(spark: SparkSession, source_dir: str, dataset: str = "crm") -> DataFrame:
    """Accounts landed as ``<dataset>.accounts`` and read back through the catalog."""
    accounts = ParquetSource(spark, source_dir).read("accounts")
    store = Dataset(spark, scratch_dir(spark, "write_catalog_table"), dataset)
    loads.replace_load(store.table("accounts"), accounts)
    return spark.table(store.register("accounts"))


def stamp_load_id(spark: SparkSession, source_dir: str, at=SLICE_AT,
                  load_ids=("load-1", "load-2")) -> DataFrame:
    """Genomes appended in two loads, each row tagged with the id of its load."""
    genome = ParquetSource(spark, source_dir).read("genome")
    target = _dataset(spark, "stamp_load_id").table("genome")
    loads.append_load(target, _slice(genome, "created", end=at), load_id=load_ids[0])
    loads.append_load(target, _slice(genome, "created", start=at), load_id=load_ids[1])
    return target.read()


def load_isolated_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions appended in two runs per environment, each into its own dataset."""
    source = ParquetSource(spark, source_dir)
    root = scratch_dir(spark, "load_isolated_dataset")
    rows = []
    for env in ("local", "dev", "prod"):
        for _ in range(2):
            dataset = environment_dataset(spark, root, "catalogue", env)
            ingest(spark, source, dataset, [TableSpec("subscriptions", mode="append")])
        rows.append((env, "subscriptions", dataset.table("subscriptions").read()))
    counted = [df.agg(F.count(F.lit(1)).alias("rows_in_target"))
               .select(F.lit(env).alias("env"), F.lit(name).alias("table_name"), "rows_in_target")
               for env, name, df in rows]
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace-load four tables and return the run's audit rows."""
    dataset = _dataset(spark, "load_audit")
    specs = [TableSpec(n, mode="replace") for n in ("subscriptions", "accounts", "family", "genome")]
    audit = ingest(spark, ParquetSource(spark, source_dir), dataset, specs)
    return audit.select("table_name", "write_mode", F.col("rows_read").alias("rows_loaded"),
                        "rows_in_target", "status")


# -- multi-table ingestion ----------------------------------------------------

def _mixed_specs(instant) -> list[TableSpec]:
    return [
        TableSpec("subscriptions", mode="replace"),
        TableSpec("accounts", mode="merge", keys=("account_id",), cursor="updated_at"),
        TableSpec("contents", mode="merge", keys=("content_id",), cursor="updated_at",
                  tiebreak="change_seq", buckets=CONTENT_BUCKETS,
                  reader=change_log_reader("content_changes", instant, ["content_id"],
                                           "updated_at", "change_seq")),
        TableSpec("premium_features", mode="merge", keys=("feature_id",), cursor="updated_at"),
    ]


def mixed_mode_ingest(spark: SparkSession, source_dir: str, instants=(RUN_1, RUN_2)) -> DataFrame:
    """Four tables, each in its own mode, loaded at each instant; the last run's audit.

    A table whose batch has a null key or cursor fails alone and keeps what it had.
    """
    source = ParquetSource(spark, source_dir)
    dataset = _dataset(spark, "mixed_mode_ingest")
    audit = None
    for instant in instants:
        audit = ingest(spark, source, dataset, _mixed_specs(instant), raise_on_failure=False)
    return _audit_view(audit, "status")


def policy_ingest(spark: SparkSession, source_dir: str, env: str = "local", tables=None,
                  full_refresh=(), at=RUN_2) -> DataFrame:
    """The registered tables loaded for one environment; the run's audit."""
    audit = run_policy(spark, ParquetSource(spark, source_dir),
                       scratch_dir(spark, "policy_ingest"), at, env=env, tables=tables,
                       full_refresh=full_refresh)
    return _audit_view(audit)


def select_tables_load(spark: SparkSession, source_dir: str, runs: int = 2) -> DataFrame:
    """Families merged and genomes appended incrementally, run twice over the same sources."""
    source = ParquetSource(spark, source_dir)
    dataset = _dataset(spark, "select_tables_load")
    specs = [TableSpec("family", mode="merge", keys=("rfam_acc",), cursor="updated"),
             TableSpec("genome", mode="append", keys=("upid",), cursor="created")]
    audits = []
    for run in range(1, runs + 1):
        audit = ingest(spark, source, dataset, specs)
        audits.append(audit.select(F.lit(run).cast("int").alias("run"), "table_name",
                                   "write_mode", "rows_read", "rows_written", "rows_in_target"))
    out = audits[0]
    for df in audits[1:]:
        out = out.unionByName(df)
    return out


def replicate(spark: SparkSession, source: ParquetSource, dataset: Dataset) -> DataFrame:
    """Copy every table the source holds into the dataset by full replacement.

    Tables load side by side; a table that fails fails the job after the
    others have loaded, and its previous copy stays as it was.
    """
    names = source.names()
    audit = ingest(spark, source, dataset, [TableSpec(n, mode="replace") for n in names])
    widths = spark.createDataFrame(
        [(n, len(dataset.table(n).current().schema.fields)) for n in names],
        "table_name string, column_count int")
    return audit.select("table_name", "rows_in_target").join(widths, "table_name")


def replicate_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every table of the product's source database copied in replace mode."""
    source = ParquetSource(spark, source_dir, tables=SOURCE_TABLES)
    return replicate(spark, source, _dataset(spark, "replicate_database"))


def extract_to_staging(spark: SparkSession, source_dir: str, family_from=None) -> DataFrame:
    """Families (from an optional initial cursor value) and all genomes written to staging."""
    source = ParquetSource(spark, source_dir)
    staging = scratch_dir(spark, "extract_to_staging")
    frames = {"family": loads.range_batch(source.read("family"), "updated", family_from, None),
              "genome": source.read("genome")}
    rows = []
    for name, df in frames.items():
        path = f"{staging}/{name}"
        df.write.mode("errorifexists").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, staged_rows bigint")


def limited_column_drop_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """One chunk of ten families, ``updated`` dropped before reading, into a fresh dataset."""
    dataset = _dataset(spark, "limited_column_drop_load")
    spec = TableSpec("family", mode="append", adapters=(drop_adapter("family", ["updated"]),),
                     chunks=1, chunk_size=10)
    ingest(spark, ParquetSource(spark, source_dir), dataset, [spec])
    return dataset.table("family").read()


def limited_load(spark: SparkSession, source_dir: str, chunks: int = 2,
                 chunk_size: int = 10) -> DataFrame:
    """Two chunks of ten genomes loaded; the stored mark does not move."""
    dataset = _dataset(spark, "limited_load")
    spec = TableSpec("genome", mode="append", keys=("upid",), cursor="created", chunks=chunks,
                     chunk_size=chunk_size)
    ingest(spark, ParquetSource(spark, source_dir), dataset, [spec])
    target = dataset.table("genome")
    if target.mark() is not None:
        raise AssertionError("a limited load moved the mark")
    return target.read()


TRAILING_AS_OF = dt.datetime(2025, 6, 30)


def trailing_year_latest_rows(spark: SparkSession, source_dir: str, as_of=TRAILING_AS_OF,
                              k: int = 10) -> DataFrame:
    """The ten most recently updated families of the year ending at ``as_of``, loaded without moving the mark."""
    family = ParquetSource(spark, source_dir).read("family")
    start, end = trailing_year_window(as_of)
    latest = latest_in_range(family, "updated", start, end, k, tiebreak=["rfam_acc"])
    target = _dataset(spark, "trailing_year_latest_rows").table("family")
    loads.append_load(target, latest, move_mark=False)
    return target.read()


def arrow_bulk_load(spark: SparkSession, source_dir: str, stamp: bool = False) -> DataFrame:
    """Whole tables replace-loaded column-wise, doubles kept; the loaded schemas."""
    source = ParquetSource(spark, source_dir)
    dataset = _dataset(spark, "arrow_bulk_load")
    names = ("family", "genome", "premium_features")
    ingest(spark, source, dataset, [TableSpec(n, mode="replace") for n in names],
           stamp_load_id=stamp)
    return schema_rows(spark, {n: dataset.table(n).read() for n in names})


def report_after_ingest(spark: SparkSession, source_dir: str, plan: str = report.DEFAULT_PLAN,
                        runs: int = 1) -> DataFrame:
    """The three report tables replace-loaded, then the report over the loaded copies."""
    source = ParquetSource(spark, source_dir)
    root = scratch_dir(spark, "report_after_ingest")
    names = ["accounts", "accounts_subscription", "subscriptions"]
    for _ in range(runs):
        run_policy(spark, source, root, RUN_2, env="dev", tables=names)
    dataset = environment_dataset(spark, root, "churn", "dev")
    loaded = [dataset.table(n).read() for n in names]
    return report.first_upgrade_report(*loaded, plan=plan)


# -- column handling ----------------------------------------------------------

def drop_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Families loaded without ``updated``; genomes, loaded alongside, keep every column."""
    dataset = _dataset(spark, "drop_columns")
    adapter = drop_adapter("family", ["updated"])
    specs = [TableSpec(n, mode="replace", adapters=(adapter,)) for n in ("family", "genome")]
    ingest(spark, ParquetSource(spark, source_dir), dataset, specs)
    return dataset.table("family").read()


def include_columns_per_table(spark: SparkSession, source_dir: str,
                              allow='{"family": ["rfam_acc", "description"]}') -> DataFrame:
    """A JSON allow-list applied per table; tables without an entry load whole."""
    dataset = _dataset(spark, "include_columns_per_table")
    adapter = allow_list_adapter(allow)
    specs = [TableSpec(n, mode="replace", adapters=(adapter,)) for n in ("family", "genome")]
    ingest(spark, ParquetSource(spark, source_dir), dataset, specs)
    return dataset.table("family").read()


def table_adapter(spark: SparkSession, source_dir: str) -> DataFrame:
    """A user adapter removes ``updated`` from family; the loaded schemas."""
    dataset = _dataset(spark, "table_adapter")
    adapter = drop_adapter("family", ["updated"])
    names = ("family", "genome")
    ingest(spark, ParquetSource(spark, source_dir), dataset,
           [TableSpec(n, mode="replace", adapters=(adapter,)) for n in names])
    return schema_rows(spark, {n: dataset.table(n).read() for n in names})


def type_adapter(spark: SparkSession, source_dir: str) -> DataFrame:
    """A user type rule turns array columns into JSON text; the loaded schemas."""
    dataset = _dataset(spark, "type_adapter")
    names = ("content_changes", "content_attribute_changes", "family")
    ingest(spark, ParquetSource(spark, source_dir), dataset,
           [TableSpec(n, mode="replace", type_rule=arrays_as_json) for n in names])
    return schema_rows(spark, {n: dataset.table(n).read() for n in names})


# Reference statements for DuckDB over the same tables.

#: DuckDB type names -> the SQL type names Spark reports.
_SPARK_TYPE_NAMES = """CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
    WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
    WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
    WHEN 'VARCHAR[]' THEN 'array<string>' ELSE lower(data_type) END"""


def schema_rows_sql(tables, without: dict | None = None, retyped: dict | None = None) -> str:
    """Statement listing (table, column, position, type) of views, as Spark names types."""
    names = ", ".join(f"'{t}'" for t in tables)
    dropped = " ".join(f"AND NOT (table_name = '{t}' AND column_name = '{c}')"
                       for t, c in (without or {}).items())
    kind = _SPARK_TYPE_NAMES
    for (t, c), new in (retyped or {}).items():
        kind = f"CASE WHEN table_name = '{t}' AND column_name = '{c}' THEN '{new}' ELSE {kind} END"
    return f"""
SELECT table_name, column_name,
       CAST(row_number() OVER (PARTITION BY table_name ORDER BY ordinal_position) AS INTEGER) AS ordinal,
       {kind} AS data_type
FROM information_schema.columns
WHERE table_name IN ({names}) {dropped}
"""


WRITE_REPLACE_SQL = f"SELECT * FROM accounts WHERE updated_at >= {local_ts(SLICE_AT)}"

WRITE_APPEND_SQL = f"""
SELECT * FROM accounts WHERE updated_at < {local_ts(SLICE_AT)}
UNION ALL
SELECT * FROM accounts WHERE updated_at >= {local_ts(SLICE_AT - dt.timedelta(days=30))}
"""

WRITE_MERGE_SQL = f"""
WITH t AS (SELECT content_id, * EXCLUDE (content_id, arrived_at) FROM content_changes
           WHERE arrived_at < {utc_ts(RUN_1)}
           QUALIFY row_number() OVER (PARTITION BY content_id
                                      ORDER BY updated_at DESC, change_seq DESC) = 1),
b AS (SELECT content_id, * EXCLUDE (content_id, arrived_at) FROM content_changes
      WHERE arrived_at >= {utc_ts(RUN_1)} AND arrived_at < {utc_ts(RUN_2)}
      QUALIFY row_number() OVER (PARTITION BY content_id
                                 ORDER BY updated_at DESC, change_seq DESC) = 1)
SELECT * FROM t WHERE content_id NOT IN (SELECT content_id FROM b)
UNION ALL SELECT * FROM b
"""

WRITE_CATALOG_TABLE_SQL = "SELECT * FROM accounts"

STAMP_LOAD_ID_SQL = f"""
SELECT *, 'load-1' AS _load_id FROM genome WHERE created < {local_ts(SLICE_AT)}
UNION ALL
SELECT *, 'load-2' AS _load_id FROM genome WHERE created >= {local_ts(SLICE_AT)}
"""

LOAD_ISOLATED_DATASET_SQL = """
SELECT 'local' AS env, 'subscriptions' AS table_name, COUNT(*) AS rows_in_target FROM subscriptions
UNION ALL SELECT 'dev', 'subscriptions', 2 * COUNT(*) FROM subscriptions
UNION ALL SELECT 'prod', 'subscriptions', 2 * COUNT(*) FROM subscriptions
"""

LOAD_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'replace' AS write_mode, COUNT(*) AS rows_loaded, "
    f"COUNT(*) AS rows_in_target, 'ok' AS status FROM {t}"
    for t in ("subscriptions", "accounts", "family", "genome"))


def _contents(instant) -> str:
    return (f"SELECT content_id, * EXCLUDE (content_id, arrived_at) FROM content_changes "
            f"WHERE arrived_at < {utc_ts(instant)} "
            f"QUALIFY row_number() OVER (PARTITION BY content_id "
            f"ORDER BY updated_at DESC, change_seq DESC) = 1")


def _attributes(instant) -> str:
    return (f"SELECT content_id, attr_name, * EXCLUDE (content_id, attr_name, arrived_at) "
            f"FROM content_attribute_changes "
            f"WHERE arrived_at < {utc_ts(instant)} QUALIFY row_number() OVER "
            f"(PARTITION BY content_id, attr_name ORDER BY updated_at DESC, attr_change_id DESC) = 1")


def _merged_again(table: str, key: str) -> str:
    """The audit row of a table merged twice from the same rows; any null key or cursor fails it."""
    return f"""
SELECT '{table}' AS table_name, 'merge' AS write_mode, CASE WHEN nulls > 0 THEN 'failed' ELSE 'ok' END AS status,
       CASE WHEN nulls = 0 THEN newest END AS rows_read, CASE WHEN nulls = 0 THEN keys ELSE 0 END AS rows_in_target,
       CASE WHEN nulls = 0 THEN mark END AS cursor_mark
FROM (SELECT COUNT(*) FILTER ({key} IS NULL OR updated_at IS NULL) AS nulls, COUNT(DISTINCT {key}) AS keys,
             MAX(updated_at) AS mark, COUNT(*) FILTER (updated_at >= (SELECT MAX(updated_at) FROM {table})) AS newest
      FROM {table})"""


MIXED_MODE_INGEST_SQL = f"""
WITH s1 AS ({_contents(RUN_1)}), s2 AS ({_contents(RUN_2)}),
m1 AS (SELECT MAX(updated_at) AS m FROM s1),
b2 AS (SELECT * FROM s2 WHERE updated_at >= (SELECT m FROM m1)),
merged AS (SELECT content_id FROM s1 WHERE content_id NOT IN (SELECT content_id FROM b2)
           UNION ALL SELECT content_id FROM b2)
{_merged_again("accounts", "account_id")}
UNION ALL
{_merged_again("premium_features", "feature_id")}
UNION ALL
SELECT 'subscriptions', 'replace', 'ok', (SELECT COUNT(*) FROM subscriptions), (SELECT COUNT(*) FROM subscriptions), NULL
UNION ALL
SELECT 'contents', 'merge', 'ok', (SELECT COUNT(*) FROM b2), (SELECT COUNT(*) FROM merged),
       COALESCE((SELECT MAX(updated_at) FROM b2), (SELECT m FROM m1))
"""

POLICY_INGEST_SQL = f"""
SELECT 'accounts' AS table_name, 'replace' AS write_mode, COUNT(*) AS rows_read,
       COUNT(*) AS rows_in_target, CAST(NULL AS TIMESTAMP) AS cursor_mark FROM accounts
UNION ALL SELECT 'accounts_subscription', 'replace', COUNT(*), COUNT(*), NULL FROM accounts_subscription
UNION ALL SELECT 'subscriptions', 'replace', COUNT(*), COUNT(*), NULL FROM subscriptions
UNION ALL SELECT 'contents', 'merge', COUNT(*), COUNT(*), MAX(updated_at) FROM ({_contents(RUN_2)})
UNION ALL SELECT 'content_attributes', 'merge', COUNT(*), COUNT(*), MAX(updated_at)
          FROM ({_attributes(RUN_2)})
"""

SELECT_TABLES_LOAD_SQL = """
SELECT 1 AS run, 'family' AS table_name, 'merge' AS write_mode, COUNT(*) AS rows_read,
       COUNT(DISTINCT rfam_acc) AS rows_written, COUNT(DISTINCT rfam_acc) AS rows_in_target FROM family
UNION ALL
SELECT 1, 'genome', 'append', COUNT(*), COUNT(DISTINCT upid), COUNT(DISTINCT upid) FROM genome
UNION ALL
SELECT 2, 'family', 'merge', COUNT(*), COUNT(DISTINCT rfam_acc),
       (SELECT COUNT(DISTINCT rfam_acc) FROM family)
FROM family WHERE updated >= (SELECT MAX(updated) FROM family)
UNION ALL
SELECT 2, 'genome', 'append', COUNT(*), 0, (SELECT COUNT(DISTINCT upid) FROM genome)
FROM genome WHERE created >= (SELECT MAX(created) FROM genome)
"""

REPLICATE_DATABASE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows_in_target, "
    f"CAST((SELECT COUNT(*) FROM information_schema.columns WHERE table_name = '{t}') AS INTEGER) "
    f"AS column_count" for t in SOURCE_TABLES)

EXTRACT_TO_STAGING_SQL = """
SELECT 'family' AS table_name, COUNT(*) AS staged_rows FROM family
UNION ALL SELECT 'genome', COUNT(*) FROM genome
"""

_TRAILING_START, _TRAILING_END = trailing_year_window(TRAILING_AS_OF)

TRAILING_YEAR_LATEST_ROWS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY updated DESC, rfam_acc) AS INTEGER) AS rank
FROM family WHERE updated >= {local_ts(_TRAILING_START)} AND updated < {local_ts(_TRAILING_END)}
ORDER BY updated DESC, rfam_acc LIMIT 10
"""

ARROW_BULK_LOAD_SQL = schema_rows_sql(("family", "genome", "premium_features"))

REPORT_AFTER_INGEST_SQL = report.FIRST_UPGRADE_REPORT_SQL

DROP_COLUMNS_SQL = "SELECT * EXCLUDE (updated) FROM family"

INCLUDE_COLUMNS_PER_TABLE_SQL = "SELECT rfam_acc, description FROM family"

TABLE_ADAPTER_SQL = schema_rows_sql(("family", "genome"), without={"family": "updated"})

TYPE_ADAPTER_SQL = schema_rows_sql(("content_changes", "content_attribute_changes", "family"),
                                   retyped={("content_changes", "tags"): "string"})


# -- bulk copies ------------------------------------------------------------------

def load_file_via_csv(spark: SparkSession, source_dir: str, target_name: str = "unsw_flow") -> DataFrame:
    """The flow file loaded into a named table through intermediate CSV load files."""
    flows = ParquetSource(spark, source_dir).read("network_flows")
    work = scratch_dir(spark, "load_file_via_csv")
    folder = write_load_files(flows, f"{work}/load_files")
    typed = read_load_files(spark, folder, flows.schema)
    target = Dataset(spark, work, "flows").table(target_name)
    loads.replace_load(target, typed)
    return target.read()


def copy_table_to_parquet(spark: SparkSession, source_dir: str, target_name: str = "unsw_flow_copy",
                          column: str = "stime", num_ranges: int = 8) -> DataFrame:
    """The flow table copied through a ranged parallel read into Parquet under a new name."""
    source = ParquetSource(spark, source_dir)
    flows = source.read_ranges("network_flows", column, None, None, num_ranges)
    target = _dataset(spark, "copy_table_to_parquet").table(target_name)
    loads.replace_load(target, flows)
    return target.read()


LOAD_FILE_VIA_CSV_SQL = "SELECT * FROM network_flows"
COPY_TABLE_TO_PARQUET_SQL = "SELECT * FROM network_flows"
