"""Churn jobs over the subscription tables and the content change logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sluice.jobs.literals import local_ts, utc_ts
from sluice.plans import churn
from sluice.sources.tables import ParquetSource

#: Turns from this instant on are not reported: the history is complete only up to it.
HISTORY_UNTIL = dt.datetime(2026, 1, 1)
#: The instant at which accounts are described.
FEATURES_AT = dt.datetime(2025, 7, 1)
#: The last month for which upgrades are reported.
LAST_MONTH = dt.date(2025, 12, 1)


def monthly_churn_report(spark: SparkSession, source_dir: str, until=HISTORY_UNTIL) -> DataFrame:
    """Per month, the accounts that subscribed, came back and were lost, and the churn rate."""
    source = ParquetSource(spark, source_dir)
    return churn.monthly_churn(source.read("accounts"), source.read("accounts_subscription"),
                               source.read("subscriptions"), until)


def churn_feature_table(spark: SparkSession, source_dir: str, at=FEATURES_AT) -> DataFrame:
    """Per subscribed account, its plan, content activity and whether it was lost within 90 days."""
    source = ParquetSource(spark, source_dir)
    return churn.churn_features(source.read("accounts"), source.read("accounts_subscription"),
                                source.read("subscriptions"), source.read("content_changes"),
                                source.read("content_attribute_changes"), at)


def subscription_survival(spark: SparkSession, source_dir: str, until=HISTORY_UNTIL) -> DataFrame:
    """Share of accounts still subscribed after each length of subscription."""
    source = ParquetSource(spark, source_dir)
    return churn.subscription_survival(source.read("accounts"), source.read("accounts_subscription"),
                                       source.read("subscriptions"), until)


def upgrade_cohorts(spark: SparkSession, source_dir: str, last_month=LAST_MONTH) -> DataFrame:
    """Per month of account creation, the share of accounts on the enterprise plan by each later month."""
    source = ParquetSource(spark, source_dir)
    return churn.upgrade_cohorts(source.read("accounts"), source.read("accounts_subscription"),
                                 source.read("subscriptions"), last_month)


# Reference statements for DuckDB over the same tables.

#: Known periods, each with the stretch of subscription that it is part of.
_STRETCHES = """
WITH p AS (SELECT account_id, start_date AS s, COALESCE(end_date, TIMESTAMP '9999-01-01') AS e
           FROM accounts_subscription
           WHERE account_id IN (SELECT account_id FROM accounts)
             AND subscription_id IN (SELECT subscription_id FROM subscriptions)
             AND start_date IS NOT NULL AND (end_date IS NULL OR end_date > start_date)),
marked AS (SELECT *, MAX(e) OVER (PARTITION BY account_id ORDER BY s, e
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM p),
islands AS (SELECT *, SUM(CASE WHEN reach >= s THEN 0 ELSE 1 END)
                      OVER (PARTITION BY account_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS n FROM marked),
stretches AS (SELECT account_id, n, MIN(s) AS s, MAX(e) AS e FROM islands GROUP BY account_id, n)
"""

SUBSCRIPTION_SURVIVAL_SQL = f"""{_STRETCHES},
tenures AS (SELECT CAST(FLOOR((epoch_us(LEAST(e, {local_ts(HISTORY_UNTIL)})) - epoch_us(s)) / 86400000000) AS INT) AS t,
                   e < {local_ts(HISTORY_UNTIL)} AS is_lost
            FROM stretches WHERE n = 1 AND s < {local_ts(HISTORY_UNTIL)}),
days AS (SELECT t, COUNT(*) FILTER (is_lost) AS lost, (SELECT COUNT(*) FROM tenures b WHERE b.t >= a.t) AS at_risk
         FROM tenures a GROUP BY t HAVING lost > 0)
SELECT t AS tenure_days, at_risk, lost,
       list_reduce(list(1 - lost / at_risk) OVER (ORDER BY t ROWS UNBOUNDED PRECEDING), lambda x, y: x * y) AS survival
FROM days
"""

UPGRADE_COHORTS_SQL = f"""
WITH u AS (SELECT account_id, MIN(start_date) AS upgrade FROM accounts_subscription
           WHERE subscription_id IN (SELECT subscription_id FROM subscriptions WHERE subscription_name = 'Empresarial')
           GROUP BY account_id),
a AS (SELECT date_trunc('month', created_at) AS cohort, date_trunc('month', upgrade) AS reached
      FROM accounts LEFT JOIN u USING (account_id) WHERE created_at IS NOT NULL),
months AS (SELECT cohort, UNNEST(range(date_diff('month', cohort, DATE '{LAST_MONTH}') + 1)) AS m
           FROM (SELECT DISTINCT cohort FROM a))
SELECT CAST(cohort AS DATE) AS cohort, CAST(m AS INT) AS months_since, COUNT(*) AS accounts,
       COUNT(*) FILTER (reached <= cohort + to_months(CAST(m AS INT))) AS upgraded, upgraded / accounts AS share
FROM months JOIN a USING (cohort) GROUP BY 1, 2
"""

MONTHLY_CHURN_REPORT_SQL = f"""{_STRETCHES},
turns AS (SELECT s AS t, CAST(n = 1 AS INT) AS f, CAST(n > 1 AS INT) AS r, 0 AS l FROM stretches
          UNION ALL SELECT e, 0, 0, 1 FROM stretches),
months AS (SELECT CAST(date_trunc('month', t) AS DATE) AS month, CAST(SUM(f) AS BIGINT) AS new_accounts,
                  CAST(SUM(r) AS BIGINT) AS returned_accounts, CAST(SUM(l) AS BIGINT) AS lost_accounts
           FROM turns WHERE t < {local_ts(HISTORY_UNTIL)} GROUP BY 1),
held AS (SELECT *, CAST(SUM(new_accounts + returned_accounts - lost_accounts) OVER (ORDER BY month) AS BIGINT)
                   AS subscribed_at_end FROM months)
SELECT *, lost_accounts / NULLIF(CAST(LAG(subscribed_at_end, 1, 0) OVER (ORDER BY month) AS DOUBLE), 0)
          AS churn_rate
FROM held
"""


def _covers(instant) -> str:
    return f"(start_date <= {local_ts(instant)} AND (end_date IS NULL OR end_date > {local_ts(instant)}))"


CHURN_FEATURE_TABLE_SQL = f"""
WITH c AS (SELECT * FROM content_changes WHERE arrived_at < {utc_ts(FEATURES_AT)}),
contents AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY content_id
                                                         ORDER BY updated_at DESC, change_seq DESC) = 1),
attrs AS (SELECT * FROM content_attribute_changes WHERE arrived_at < {utc_ts(FEATURES_AT)}
          QUALIFY row_number() OVER (PARTITION BY content_id, attr_name
                                     ORDER BY updated_at DESC, attr_change_id DESC) = 1)
SELECT account_id, (epoch_us({local_ts(FEATURES_AT)}) - epoch_us(created_at)) / 86400000000.0 AS days_since_creation,
       account_id IN (SELECT account_id FROM accounts_subscription JOIN subscriptions USING (subscription_id)
                      WHERE subscription_name = 'Empresarial' AND account_id IS NOT NULL
                        AND {_covers(FEATURES_AT)}) AS on_enterprise,
       (SELECT COUNT(*) FROM contents WHERE contents.account_id = a.account_id) AS contents,
       (SELECT COUNT(*) FROM attrs JOIN contents USING (content_id)
        WHERE contents.account_id = a.account_id AND attr_value IS NOT NULL) AS attributes,
       (SELECT COUNT(DISTINCT change_seq) FROM c WHERE c.account_id = a.account_id
        AND c.updated_at < {local_ts(FEATURES_AT)}
        AND c.updated_at >= {local_ts(FEATURES_AT - dt.timedelta(days=90))}) AS changes_90d,
       (SELECT MAX(contents.updated_at) FROM contents WHERE contents.account_id = a.account_id) AS last_change,
       account_id NOT IN (SELECT account_id FROM accounts_subscription WHERE account_id IS NOT NULL
                          AND {_covers(FEATURES_AT + dt.timedelta(days=90))}) AS churned
FROM accounts a
WHERE account_id IN (SELECT account_id FROM accounts_subscription WHERE {_covers(FEATURES_AT)})
"""
