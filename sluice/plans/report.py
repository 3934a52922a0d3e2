"""The first-upgrade report: when each account first started on a plan.

For every account that ever held ``plan`` (default ``Empresarial``), the
earliest start of such a period and the inclusive day count from account
creation to it.  The plan name matches exactly (case, spaces and Unicode form
matter); ended periods count; no earlier plan is required; starts before
creation give zero or negative counts; null instants give a null count.

Plan: the plan catalogue is filtered to the one plan first (a handful of
rows, which Spark broadcasts after measuring it), history is reduced to one
row per account with a partial aggregate before it meets ``accounts``, and
the group is finished per (id, name, creation time) on the joined rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.days import fractional_day_diff, inclusive_day_count, round_days

DEFAULT_PLAN = "Empresarial"

#: The report's constant yes-flag: "S" followed by the composed U+00ED.
YES_FLAG = "Sí"

#: Output column -> display heading written in the CSV header, in report order.
REPORT_HEADINGS = {
    "id_cuenta": "ID CUENTA",
    "nombre_cuenta": "Nombre Cuenta",
    "fecha_creacion_cuenta": "Fecha creación cuenta",
    "fecha_primer_upgrade_a_empresarial": "Fecha primer upgrade a Empresarial",
    "hizo_upgrade": "Hizo upgrade",
    "dias_desde_creacion_hasta_upgrade": "Días desde creación hasta upgrade",
}

REPORT_COLUMNS = list(REPORT_HEADINGS)

#: Columns each source table contributes to the report.
REPORT_INPUT_COLUMNS = {
    "accounts": ["account_id", "account_name", "created_at"],
    "accounts_subscription": ["account_subscription_id", "account_id", "subscription_id",
                              "start_date", "end_date"],
    "subscriptions": ["subscription_id", "subscription_name"],
}


def plan_ids(plans: DataFrame, plan: str = DEFAULT_PLAN) -> DataFrame:
    """Ids of the plans whose name equals ``plan`` exactly."""
    return plans.filter(F.col("subscription_name") == F.lit(plan)).select("subscription_id")


def filter_plan(history: DataFrame, plans: DataFrame, plan: str = DEFAULT_PLAN) -> DataFrame:
    """History rows on ``plan``, with the plan name attached."""
    named = plans.filter(F.col("subscription_name") == F.lit(plan)) \
                 .select("subscription_id", "subscription_name")
    return history.join(named, "subscription_id", "inner").select(
        "account_subscription_id", "account_id", "subscription_id", "start_date", "end_date",
        "subscription_name")


def join_account_history(accounts: DataFrame, history: DataFrame) -> DataFrame:
    """Each account paired with each of its plan-history rows (inner equi-join)."""
    return accounts.select("account_id", "account_name", "created_at").join(
        history.select("account_subscription_id", "account_id", "subscription_id",
                       "start_date", "end_date"), "account_id", "inner")


def join_plan_lookup(history: DataFrame, plans: DataFrame) -> DataFrame:
    """History rows with their plan's name (inner equi-join on subscription_id)."""
    return history.select("account_subscription_id", "account_id", "subscription_id",
                          "start_date").join(
        plans.select("subscription_id", "subscription_name"), "subscription_id", "inner") \
        .select("account_subscription_id", "account_id", "subscription_id", "start_date",
                "subscription_name")


def group_by_account(accounts: DataFrame, history: DataFrame) -> DataFrame:
    """Per (account_id, account_name, created_at), how many rows its join with the history has.

    Both sides are counted before they are joined, so an account with much of
    the history is one row there.
    """
    periods = history.groupBy("account_id").agg(F.count(F.lit(1)).alias("periods"))
    return (accounts.groupBy("account_id", "account_name", "created_at").agg(F.count(F.lit(1)).alias("copies"))
            .join(periods, "account_id")
            .select("account_id", "account_name", "created_at",
                    (F.col("copies") * F.col("periods")).alias("history_rows")))


def plan_start(plan: str = DEFAULT_PLAN):
    """Start date when the row's plan is ``plan``, else null (CASE WHEN)."""
    return F.when(F.col("subscription_name") == F.lit(plan), F.col("start_date"))


def case_when(history: DataFrame, plans: DataFrame, plan: str = DEFAULT_PLAN) -> DataFrame:
    """Per history row, its start when on ``plan``; unknown or null plans give null."""
    return history.select("account_subscription_id", "subscription_id", "start_date").join(
        plans.select("subscription_id", "subscription_name"), "subscription_id", "left") \
        .select("account_subscription_id", plan_start(plan).alias("plan_start"))


def conditional_min(history: DataFrame, plans: DataFrame, plan: str = DEFAULT_PLAN) -> DataFrame:
    """Per account, the earliest start on ``plan`` (null if it never held it)."""
    return join_plan_lookup(history, plans).groupBy("account_id") \
        .agg(F.min(plan_start(plan)).alias("first_plan_start"))


def min_start_date(history: DataFrame) -> DataFrame:
    """Per account, the earliest start over its whole history."""
    return history.groupBy("account_id").agg(F.min("start_date").alias("first_start"))


def alias_columns(accounts: DataFrame) -> DataFrame:
    """Account columns under the report's names (display headings in REPORT_HEADINGS)."""
    return accounts.select(F.col("account_id").alias("id_cuenta"),
                           F.col("account_name").alias("nombre_cuenta"),
                           F.col("created_at").alias("fecha_creacion_cuenta"))


def constant_column(accounts: DataFrame) -> DataFrame:
    """Every account with the constant yes-flag."""
    return accounts.select("account_id", F.lit(YES_FLAG).alias("hizo_upgrade"))


def day_columns(joined: DataFrame) -> DataFrame:
    """Creation-to-start day arithmetic for each joined history row."""
    diff = fractional_day_diff("created_at", "start_date")
    return joined.select("account_subscription_id", "account_id",
                         diff.alias("day_diff"),
                         round_days(diff).alias("rounded_days"),
                         inclusive_day_count(diff).alias("inclusive_days"))


def first_upgrade_report(accounts: DataFrame, history: DataFrame, plans: DataFrame,
                         plan: str = DEFAULT_PLAN) -> DataFrame:
    """The report: one row per (account_id, account_name, created_at) that held ``plan``."""
    firsts = (history.select("account_id", "subscription_id", "start_date")
              .join(plan_ids(plans, plan), "subscription_id", "left_semi")
              .groupBy("account_id")
              .agg(F.min("start_date").alias("first_start")))
    grouped = (accounts.select("account_id", "account_name", "created_at")
               .join(firsts, "account_id", "inner")
               .groupBy("account_id", "account_name", "created_at")
               .agg(F.min("first_start").alias("first_start")))
    return grouped.select(
        F.col("account_id").alias("id_cuenta"),
        F.col("account_name").alias("nombre_cuenta"),
        F.col("created_at").alias("fecha_creacion_cuenta"),
        F.col("first_start").alias("fecha_primer_upgrade_a_empresarial"),
        F.lit(YES_FLAG).alias("hizo_upgrade"),
        inclusive_day_count(fractional_day_diff("created_at", "first_start"))
        .alias("dias_desde_creacion_hasta_upgrade"))


def _micros(instant: str) -> str:
    """Spark SQL for microseconds of wall-clock time since 1970 (no zone involved)."""
    return (f"(CAST(unix_date(CAST({instant} AS DATE)) AS BIGINT) * 86400000000"
            f" + CAST(hour({instant}) AS BIGINT) * 3600000000"
            f" + CAST(minute({instant}) AS BIGINT) * 60000000"
            f" + CAST(extract(SECOND FROM {instant}) * 1000000 AS BIGINT))")


def upgrades_per_month(report_rows: DataFrame) -> DataFrame:
    """Per calendar month of the first start on the plan: accounts and average day count.

    Built on the report's rows; an account counts once per month (by id), and
    rows without a start form a month of their own (null).
    """
    month = F.trunc(F.col("fecha_primer_upgrade_a_empresarial").cast("date"), "month")
    return (report_rows.groupBy(month.alias("month"))
            .agg(F.count_distinct("id_cuenta").alias("accounts"),
                 F.avg("dias_desde_creacion_hasta_upgrade").alias("avg_days")))


#: The report as one Spark SQL statement over tables registered under their
#: own names (accounts, accounts_subscription, subscriptions).
REPORT_SPARK_SQL = f"""
WITH firsts AS (
    SELECT account_id, min(start_date) AS first_start
    FROM accounts_subscription
    WHERE subscription_id IN (SELECT subscription_id FROM subscriptions WHERE subscription_name = :plan)
    GROUP BY account_id
)
SELECT DISTINCT account_id AS id_cuenta, account_name AS nombre_cuenta, created_at AS fecha_creacion_cuenta,
       first_start AS fecha_primer_upgrade_a_empresarial, 'Sí' AS hizo_upgrade,
       CAST(round(({_micros("first_start")} - {_micros("created_at")}) / 86400000000.0) AS BIGINT) + 1
           AS dias_desde_creacion_hasta_upgrade
FROM accounts JOIN firsts USING (account_id)
"""


def sql_over_frames(spark: SparkSession, accounts: DataFrame, history: DataFrame,
                    plans: DataFrame, plan: str = DEFAULT_PLAN) -> DataFrame:
    """Register the three frames under their own names and run the report SQL."""
    accounts.createOrReplaceTempView("accounts")
    history.createOrReplaceTempView("accounts_subscription")
    plans.createOrReplaceTempView("subscriptions")
    return spark.sql(REPORT_SPARK_SQL, args={"plan": plan})


#: Reference statement of the report for DuckDB over the same tables.
FIRST_UPGRADE_REPORT_SQL = """
WITH firsts AS (
    SELECT account_id, MIN(start_date) AS reached FROM accounts_subscription
    WHERE subscription_id IN (SELECT subscription_id FROM subscriptions WHERE subscription_name = 'Empresarial')
    GROUP BY account_id),
days AS (
    SELECT DISTINCT account_id, account_name, created_at, reached,
           (epoch_us(reached) - epoch_us(created_at)) / 86400000000.0 AS passed
    FROM accounts JOIN firsts USING (account_id))
SELECT account_id AS id_cuenta, account_name AS nombre_cuenta, created_at AS fecha_creacion_cuenta,
       reached AS fecha_primer_upgrade_a_empresarial, 'Sí' AS hizo_upgrade,
       1 + CAST(ROUND(passed) AS BIGINT) AS dias_desde_creacion_hasta_upgrade
FROM days
"""
