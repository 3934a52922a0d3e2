"""Scan, projection, limit, type-mapping and input-check jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import columns, types
from sluice.functions.days import trailing_year_window
from sluice.jobs.incremental import RUN_1, RUN_2
from sluice.jobs.loading import schema_rows_sql
from sluice.jobs.literals import local_ts, utc_ts
from sluice.operators import limits, loads, quality
from sluice.operators.latest import snapshot_as_of
from sluice.session import scratch_dir
from sluice.sinks.store import Dataset
from sluice.sources.tables import ParquetSource


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return ParquetSource(spark, source_dir).read(name)


def _counts(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """Row counts per table as one plan (a union of per-table counts)."""
    counted = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count") for name, df in frames.items()]
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out


def scan_table(spark: SparkSession, source_dir: str, table: str = "accounts",
               schema: str | None = None, column_list="*") -> DataFrame:
    """One table with a chosen column list ('*', 'a, b', a list or a tuple)."""
    return columns.select_columns(ParquetSource(spark, source_dir).read(table, schema), column_list)


def scan_selected_tables(spark: SparkSession, source_dir: str,
                         tables=("subscriptions", "accounts", "family", "genome")) -> DataFrame:
    """Row counts of a named subset of tables; tables not named are not read."""
    return _counts(spark, ParquetSource(spark, source_dir).read_many(tables))


def scan_parquet(spark: SparkSession, source_dir: str, batch_rows: int | None = None) -> DataFrame:
    """The flow table read whole; the reader's batch size does not change the rows.

    ``batch_rows`` sets the vectorized reader's batch size for the session
    (it is a session setting, read when the scan runs).
    """
    if batch_rows is not None:
        spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(batch_rows))
    return _read(spark, source_dir, "network_flows")


def scan_partitioned(spark: SparkSession, source_dir: str, column: str = "change_seq",
                     lower: int = 0, upper: int = 1_000, num_ranges: int = 4) -> DataFrame:
    """The change log read in parallel ranges of a numeric column; bounds never filter."""
    return ParquetSource(spark, source_dir).read_ranges("content_changes", column, lower, upper,
                                                       num_ranges)


TYPED_TABLES = ("accounts", "accounts_subscription", "subscriptions", "content_changes",
                "content_attribute_changes", "premium_features", "family", "genome",
                "network_flows")


def scan_typed(spark: SparkSession, source_dir: str, tables=TYPED_TABLES) -> DataFrame:
    """Each table's schema with full type detail, resolved when the job runs."""
    source = ParquetSource(spark, source_dir)
    return types.schema_rows(spark, {n: source.read(n) for n in tables})


def select_columns(spark: SparkSession, source_dir: str,
                   column_list="account_id, account_name, created_at") -> DataFrame:
    """Accounts projected onto a column list, in the order given."""
    return columns.select_columns(_read(spark, source_dir, "accounts"), column_list)


def row_count(spark: SparkSession, source_dir: str,
              tables=("accounts", "accounts_subscription", "content_changes",
                      "network_flows")) -> DataFrame:
    """Rows read from each table, repeats and nulls included."""
    return _counts(spark, ParquetSource(spark, source_dir).read_many(tables))


def preview_rows(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Five plan-history rows in no defined order."""
    return limits.preview_rows(_read(spark, source_dir, "accounts_subscription"), n)


RANGE_START = dt.datetime(2024, 1, 1)
RANGE_END = dt.datetime(2025, 1, 1)


def latest_in_range(spark: SparkSession, source_dir: str, start=RANGE_START, end=RANGE_END,
                    k: int = 10) -> DataFrame:
    """The ten accounts of a cursor range with the newest ``updated_at``, ranked."""
    return limits.latest_in_range(_read(spark, source_dir, "accounts"), "updated_at", start, end,
                                  k, tiebreak=["account_id"])


TRAILING_AS_OF = dt.datetime(2024, 2, 29, 12, 0)


def trailing_year(spark: SparkSession, source_dir: str, as_of=TRAILING_AS_OF) -> DataFrame:
    """Accounts whose cursor falls in the calendar year ending at ``as_of``."""
    start, end = trailing_year_window(as_of)
    return loads.range_batch(_read(spark, source_dir, "accounts"), "updated_at", start, end)


def doubles_as_double(spark: SparkSession, source_dir: str) -> DataFrame:
    """Premium features with price kept as a bit-identical double."""
    return types.doubles_as_double(_read(spark, source_dir, "premium_features"))


def floats_to_decimal(spark: SparkSession, source_dir: str, precision: int = 38,
                      scale: int = 9) -> DataFrame:
    """Premium features with every floating column as decimal(precision, scale)."""
    return types.floats_to_decimal(_read(spark, source_dir, "premium_features"), precision, scale)


def arrays_to_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each change row's tag list as JSON text."""
    changes = types.arrays_to_json(_read(spark, source_dir, "content_changes"))
    return changes.select("change_seq", F.col("tags").alias("tags_json"))


MERGE_SPECS = (("accounts", ("account_id",), "updated_at"),
               ("content_changes", ("content_id",), "updated_at"),
               ("content_attribute_changes", ("content_id", "attr_name"), "updated_at"),
               ("premium_features", ("feature_id",), "updated_at"),
               ("family", ("rfam_acc",), "updated"))


def merge_input_check(spark: SparkSession, source_dir: str, specs=MERGE_SPECS) -> DataFrame:
    """Null keys, null cursors and repeated keys per merge input, zeros included."""
    source = ParquetSource(spark, source_dir)
    checked = [quality.merge_input_check(source.read(t), t, list(k), c) for t, k, c in specs]
    out = checked[0]
    for df in checked[1:]:
        out = out.unionByName(df)
    return out


PROFILE_KEYS = (("accounts", ("account_id",)), ("accounts_subscription", ("account_subscription_id",)),
                ("content_changes", ("content_id",)),
                ("content_attribute_changes", ("content_id", "attr_name")),
                ("family", ("rfam_acc",)), ("genome", ("upid",)),
                ("network_flows", ("srcip", "dstip")))


def approx_key_profile(spark: SparkSession, source_dir: str, keys=PROFILE_KEYS) -> DataFrame:
    """Exact row counts and estimated distinct key tuples per table."""
    source = ParquetSource(spark, source_dir)
    profiles = [quality.approx_key_profile(source.read(t), t, list(k)) for t, k in keys]
    out = profiles[0]
    for df in profiles[1:]:
        out = out.unionByName(df)
    return out


SKEW_KEYS = (("content_changes", ("content_id",)), ("content_changes", ("account_id",)),
             ("accounts_subscription", ("account_id",)), ("network_flows", ("srcip",)))


def key_skew_report(spark: SparkSession, source_dir: str, keys=SKEW_KEYS, k: int = 5) -> DataFrame:
    """The hottest keys of each merge or join input, with their share of rows."""
    source = ParquetSource(spark, source_dir)
    reports = [quality.hot_keys(source.read(t), t, list(c), k) for t, c in keys]
    out = reports[0]
    for df in reports[1:]:
        out = out.unionByName(df)
    return out


def schema_evolution_merge(spark: SparkSession, source_dir: str, t1=RUN_1, t2=RUN_2) -> DataFrame:
    """A target without ``tags`` merged with a batch that has it: the column is added."""
    changes = _read(spark, source_dir, "content_changes")
    target = Dataset(spark, scratch_dir(spark, "schema_evolution_merge"), "store").table("contents")
    keys = ["content_id"]
    loads.replace_load(target, snapshot_as_of(changes, t1, keys, "updated_at", "change_seq")
                       .drop("tags"), cursor="updated_at")
    batch = loads.cursor_batch(snapshot_as_of(changes, t2, keys, "updated_at", "change_seq"),
                               "updated_at", target.mark())
    loads.merge_load(target, batch, keys, "updated_at", "change_seq")
    return target.read()


# Reference statements for DuckDB over the same tables.

def _count_sql(tables) -> str:
    return " UNION ALL ".join(f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}"
                              for t in tables)


SCAN_TABLE_SQL = "SELECT * FROM accounts"
SCAN_SELECTED_TABLES_SQL = _count_sql(("subscriptions", "accounts", "family", "genome"))
SCAN_PARQUET_SQL = "SELECT * FROM network_flows"
SCAN_PARTITIONED_SQL = "SELECT * FROM content_changes"
SELECT_COLUMNS_SQL = "SELECT account_id, account_name, created_at FROM accounts"
ROW_COUNT_SQL = _count_sql(("accounts", "accounts_subscription", "content_changes", "network_flows"))

LATEST_IN_RANGE_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY updated_at DESC, account_id) AS INTEGER) AS rank
FROM accounts WHERE updated_at >= {local_ts(RANGE_START)} AND updated_at < {local_ts(RANGE_END)}
ORDER BY updated_at DESC, account_id LIMIT 10
"""

_YEAR_START, _YEAR_END = trailing_year_window(TRAILING_AS_OF)
TRAILING_YEAR_SQL = (f"SELECT * FROM accounts WHERE updated_at >= {local_ts(_YEAR_START)} "
                     f"AND updated_at < {local_ts(_YEAR_END)}")

DOUBLES_AS_DOUBLE_SQL = "SELECT * FROM premium_features"

FLOATS_TO_DECIMAL_SQL = """
SELECT feature_id, feature_name,
       CASE WHEN isnan(price) THEN NULL ELSE CAST(price AS DECIMAL(38, 9)) END AS price, updated_at
FROM premium_features
"""

MERGE_INPUT_CHECK_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, reason, bad_rows FROM (
  SELECT
    (SELECT COUNT(*) FROM {t} WHERE {' OR '.join(f'{k} IS NULL' for k in keys)}) AS null_key,
    (SELECT COUNT(*) FROM {t} WHERE {c} IS NULL) AS null_cursor,
    (SELECT COUNT(*) - COUNT(DISTINCT ({', '.join(keys)})) FROM {t}
     WHERE {' AND '.join(f'{k} IS NOT NULL' for k in keys)}) AS repeated_key
) UNPIVOT (bad_rows FOR reason IN (null_key, null_cursor, repeated_key))""" for t, keys, c in MERGE_SPECS)

KEY_SKEW_REPORT_SQL = " UNION ALL ".join(f"""
SELECT * FROM (
  SELECT '{t}' AS table_name, '{c}' AS key_columns, CAST({c} AS VARCHAR) AS key_value,
         COUNT(*) AS rows, COUNT(*) / (SELECT COUNT(*) FROM {t}) AS share,
         CAST(row_number() OVER (ORDER BY COUNT(*) DESC, {c} ASC NULLS FIRST) AS INTEGER) AS rank
  FROM {t} GROUP BY {c} ORDER BY rows DESC, {c} ASC NULLS FIRST LIMIT 5)""" for t, (c,) in SKEW_KEYS)

SCHEMA_EVOLUTION_MERGE_SQL = f"""
WITH s1 AS (SELECT * EXCLUDE (arrived_at, tags) FROM content_changes WHERE arrived_at < {utc_ts(RUN_1)}
            QUALIFY row_number() OVER (PARTITION BY content_id
                                       ORDER BY updated_at DESC, change_seq DESC) = 1),
s2 AS (SELECT * EXCLUDE (arrived_at) FROM content_changes WHERE arrived_at < {utc_ts(RUN_2)}
       QUALIFY row_number() OVER (PARTITION BY content_id
                                  ORDER BY updated_at DESC, change_seq DESC) = 1),
b AS (SELECT * FROM s2 WHERE updated_at >= (SELECT MAX(updated_at) FROM s1))
SELECT content_id, change_seq, account_id, title, status, feature_id, score,
       CAST(NULL AS VARCHAR[]) AS tags, updated_at
FROM s1 WHERE content_id NOT IN (SELECT content_id FROM b)
UNION ALL SELECT content_id, change_seq, account_id, title, status, feature_id, score, tags, updated_at
FROM b
"""

SCAN_TYPED_SQL = schema_rows_sql(TYPED_TABLES)

ARRAYS_TO_JSON_SQL = "SELECT change_seq, CAST(to_json(tags) AS VARCHAR) AS tags_json FROM content_changes"
