"""Report jobs: the first-upgrade report and each of its building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans import publish, report
from sluice.session import scratch_dir
from sluice.sources.tables import ParquetSource


def _tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    source = ParquetSource(spark, source_dir)
    return [source.read(n) for n in names]


def first_upgrade_report(spark: SparkSession, source_dir: str,
                         plan: str = report.DEFAULT_PLAN) -> DataFrame:
    """Per account, first start on ``plan`` and days from creation to it."""
    accounts, history, plans = _tables(spark, source_dir, "accounts", "accounts_subscription",
                                       "subscriptions")
    return report.first_upgrade_report(accounts, history, plans, plan)


def upgrades_per_month(spark: SparkSession, source_dir: str,
                       plan: str = report.DEFAULT_PLAN) -> DataFrame:
    """Accounts first reaching ``plan`` per month, with their average day count."""
    return report.upgrades_per_month(first_upgrade_report(spark, source_dir, plan))


def sql_over_frames(spark: SparkSession, source_dir: str,
                    plan: str = report.DEFAULT_PLAN) -> DataFrame:
    """The same report as one SQL statement over the three registered tables."""
    accounts, history, plans = _tables(spark, source_dir, "accounts", "accounts_subscription",
                                       "subscriptions")
    return report.sql_over_frames(spark, accounts, history, plans, plan)


def filter_plan(spark: SparkSession, source_dir: str, plan: str = report.DEFAULT_PLAN) -> DataFrame:
    history, plans = _tables(spark, source_dir, "accounts_subscription", "subscriptions")
    return report.filter_plan(history, plans, plan)


def join_account_history(spark: SparkSession, source_dir: str) -> DataFrame:
    accounts, history = _tables(spark, source_dir, "accounts", "accounts_subscription")
    return report.join_account_history(accounts, history)


def join_plan_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    history, plans = _tables(spark, source_dir, "accounts_subscription", "subscriptions")
    return report.join_plan_lookup(history, plans)


def group_by_account(spark: SparkSession, source_dir: str) -> DataFrame:
    accounts, history = _tables(spark, source_dir, "accounts", "accounts_subscription")
    return report.group_by_account(accounts, history)


def conditional_min(spark: SparkSession, source_dir: str,
                    plan: str = report.DEFAULT_PLAN) -> DataFrame:
    history, plans = _tables(spark, source_dir, "accounts_subscription", "subscriptions")
    return report.conditional_min(history, plans, plan)


def min_start_date(spark: SparkSession, source_dir: str) -> DataFrame:
    (history,) = _tables(spark, source_dir, "accounts_subscription")
    return report.min_start_date(history)


def alias_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts written under the report's display headings, and read back from that file."""
    (accounts,) = _tables(spark, source_dir, "accounts")
    renamed = report.alias_columns(accounts)
    path = scratch_dir(spark, "alias_columns") + "/accounts"
    renamed.withColumnsRenamed(report.REPORT_HEADINGS).write.parquet(path)
    return spark.read.parquet(path).withColumnsRenamed({shown: name for name, shown in report.REPORT_HEADINGS.items()})


def constant_column(spark: SparkSession, source_dir: str) -> DataFrame:
    (accounts,) = _tables(spark, source_dir, "accounts")
    return report.constant_column(accounts)


def case_when(spark: SparkSession, source_dir: str, plan: str = report.DEFAULT_PLAN) -> DataFrame:
    history, plans = _tables(spark, source_dir, "accounts_subscription", "subscriptions")
    return report.case_when(history, plans, plan)


def _days(spark: SparkSession, source_dir: str) -> DataFrame:
    accounts, history = _tables(spark, source_dir, "accounts", "accounts_subscription")
    return report.day_columns(report.join_account_history(accounts, history))


def fractional_day_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    return _days(spark, source_dir).select("account_subscription_id", "account_id", "day_diff")


def round_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return _days(spark, source_dir).select("account_subscription_id", "rounded_days")


def inclusive_day_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return _days(spark, source_dir).select("account_subscription_id", "inclusive_days")


# Reference statements for DuckDB over the same tables, one per job above.

FIRST_UPGRADE_REPORT_SQL = report.FIRST_UPGRADE_REPORT_SQL
SQL_OVER_FRAMES_SQL = report.FIRST_UPGRADE_REPORT_SQL

UPGRADES_PER_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', fecha_primer_upgrade_a_empresarial) AS DATE) AS month,
       COUNT(DISTINCT id_cuenta) AS accounts, AVG(dias_desde_creacion_hasta_upgrade) AS avg_days
FROM ({report.FIRST_UPGRADE_REPORT_SQL})
GROUP BY 1
"""

FILTER_PLAN_SQL = """
SELECT h.account_subscription_id, h.account_id, h.subscription_id, h.start_date, h.end_date,
       s.subscription_name
FROM accounts_subscription h JOIN subscriptions s ON h.subscription_id = s.subscription_id
WHERE s.subscription_name = 'Empresarial'
"""

JOIN_ACCOUNT_HISTORY_SQL = """
SELECT a.account_id, a.account_name, a.created_at, h.account_subscription_id, h.subscription_id,
       h.start_date, h.end_date
FROM accounts a JOIN accounts_subscription h ON a.account_id = h.account_id
"""

JOIN_PLAN_LOOKUP_SQL = """
SELECT h.account_subscription_id, h.account_id, h.subscription_id, h.start_date, s.subscription_name
FROM accounts_subscription h JOIN subscriptions s ON h.subscription_id = s.subscription_id
"""

GROUP_BY_ACCOUNT_SQL = """
SELECT a.account_id, a.account_name, a.created_at, COUNT(*) AS history_rows
FROM accounts a JOIN accounts_subscription h ON a.account_id = h.account_id
GROUP BY a.account_id, a.account_name, a.created_at
"""

CONDITIONAL_MIN_SQL = """
SELECT h.account_id,
       MIN(CASE WHEN s.subscription_name = 'Empresarial' THEN h.start_date END) AS first_plan_start
FROM accounts_subscription h JOIN subscriptions s ON h.subscription_id = s.subscription_id
GROUP BY h.account_id
"""

MIN_START_DATE_SQL = """
SELECT account_id, MIN(start_date) AS first_start FROM accounts_subscription GROUP BY account_id
"""

ALIAS_COLUMNS_SQL = """
SELECT account_id AS id_cuenta, account_name AS nombre_cuenta, created_at AS fecha_creacion_cuenta
FROM accounts
"""

CONSTANT_COLUMN_SQL = "SELECT account_id, 'Sí' AS hizo_upgrade FROM accounts"

CASE_WHEN_SQL = """
SELECT h.account_subscription_id,
       CASE WHEN s.subscription_name = 'Empresarial' THEN h.start_date END AS plan_start
FROM accounts_subscription h LEFT JOIN subscriptions s ON h.subscription_id = s.subscription_id
"""

_DAY_DIFF = "(epoch_us(h.start_date) - epoch_us(a.created_at)) / 86400000000.0"

FRACTIONAL_DAY_DIFF_SQL = f"""
SELECT h.account_subscription_id, a.account_id, {_DAY_DIFF} AS day_diff
FROM accounts a JOIN accounts_subscription h ON a.account_id = h.account_id
"""

ROUND_DAYS_SQL = f"""
SELECT h.account_subscription_id, CAST(ROUND({_DAY_DIFF}) AS BIGINT) AS rounded_days
FROM accounts a JOIN accounts_subscription h ON a.account_id = h.account_id
"""

INCLUSIVE_DAY_COUNT_SQL = f"""
SELECT h.account_subscription_id, CAST(ROUND({_DAY_DIFF}) AS BIGINT) + 1 AS inclusive_days
FROM accounts a JOIN accounts_subscription h ON a.account_id = h.account_id
"""


# -- report files --------------------------------------------------------------

def _report_folder(spark: SparkSession, job: str) -> str:
    return scratch_dir(spark, job)


def write_csv_report(spark: SparkSession, source_dir: str, prefix: str = "reporte_upgrades") -> DataFrame:
    """The report written as one CSV file, read back under the report's names and types."""
    rows = first_upgrade_report(spark, source_dir)
    uri = publish.write_csv_report(rows, _report_folder(spark, "write_csv_report"), prefix)
    if uri is None:
        raise RuntimeError("the report file could not be written")
    return publish.read_published_report(spark, uri)


def publish_report(spark: SparkSession, source_dir: str, prefix: str = "reporte_upgrades") -> DataFrame:
    """The report published under a destination prefix: its URI and data-row count."""
    rows = first_upgrade_report(spark, source_dir)
    destination = _report_folder(spark, "publish_report") + "/reportes"
    uri = publish.publish_report(rows, destination, prefix)
    return publish.read_published_report(spark, uri).agg(F.count(F.lit(1)).alias("row_count")) \
        .select(F.lit(uri).alias("uri"), "row_count")


def report_etl(spark: SparkSession, source_dir: str, prefix: str = "reporte_upgrades") -> DataFrame:
    """The whole report job; returns the published file read back."""
    destination = _report_folder(spark, "report_etl") + "/reportes"
    uri = publish.report_etl(ParquetSource(spark, source_dir), destination, prefix)
    return publish.read_published_report(spark, uri)


WRITE_CSV_REPORT_SQL = report.FIRST_UPGRADE_REPORT_SQL
REPORT_ETL_SQL = report.FIRST_UPGRADE_REPORT_SQL
