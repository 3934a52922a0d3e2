"""Activity jobs: content changes by plan, attributes as columns, and sessions of network flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import loads
from sluice.plans import content, flows
from sluice.session import scratch_dir
from sluice.sinks.store import Dataset
from sluice.sources.tables import ParquetSource


def content_activity_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and plan, the content changes of accounts while they were on that plan."""
    source = ParquetSource(spark, source_dir)
    return content.activity_by_plan(source.read("content_changes"), source.read("accounts_subscription"),
                                    source.read("subscriptions"))


def content_attributes_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per content with a typed column per attribute; misfits go to the table ``rejected_attributes``."""
    store = Dataset(spark, scratch_dir(spark, "content_attributes_wide"), "store")
    newest = store.table("content_attributes")
    loads.replace_load(newest, content.newest_attributes(
        ParquetSource(spark, source_dir).read("content_attribute_changes")))
    loads.replace_load(store.table("rejected_attributes"), content.rejected_attributes(newest.read()))
    return content.attributes_wide(newest.read())


def flow_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flows between two hosts in sessions that end after a day of silence."""
    return flows.flow_sessions(ParquetSource(spark, source_dir).read("network_flows"))


# Reference statements for DuckDB over the same tables.

CONTENT_ACTIVITY_BY_PLAN_SQL = """
WITH c AS (SELECT DISTINCT ON (change_seq) * FROM content_changes),
planned AS (SELECT c.change_seq, arg_max(h.subscription_id, (h.start_date, h.account_subscription_id)) AS latest,
                   arg_max(h.subscription_id IS NULL, (h.start_date, h.account_subscription_id)) AS without
            FROM c JOIN accounts_subscription h ON h.account_id = c.account_id AND h.start_date <= c.updated_at
                        AND (h.end_date IS NULL OR h.end_date > c.updated_at)
            GROUP BY c.change_seq),
counted AS (SELECT CAST(date_trunc('month', updated_at) AS DATE) AS month,
                   CASE WHEN NOT without THEN latest END AS subscription_id, COUNT(*) AS changes,
                   COUNT(DISTINCT content_id) AS contents, COUNT(DISTINCT account_id) AS accounts
            FROM c LEFT JOIN planned USING (change_seq) GROUP BY 1, 2)
SELECT month, subscription_id, subscription_name, changes, contents, accounts
FROM counted LEFT JOIN subscriptions USING (subscription_id)
"""

CONTENT_ATTRIBUTES_WIDE_SQL = r"""
WITH newest AS (SELECT content_id, lower(trim(attr_name)) AS name, attr_value AS value FROM content_attribute_changes
                QUALIFY row_number() OVER (PARTITION BY content_id, lower(trim(attr_name))
                                           ORDER BY updated_at DESC, attr_change_id DESC) = 1),
wide AS (SELECT content_id, MAX(value) FILTER (name = 'language') AS language,
                MAX(value) FILTER (name = 'duration_s') AS duration, MAX(value) FILTER (name = 'rating') AS stars,
                MAX(value) FILTER (name = 'region_code') AS region_code, MAX(value) FILTER (name = 'format') AS format,
                MAX(value) FILTER (name = 'license') AS license FROM newest GROUP BY content_id),
typed AS (SELECT *, CASE WHEN regexp_full_match(trim(duration), '[0-9]+') THEN TRY_CAST(trim(duration) AS BIGINT) END
                      AS duration_s,
                 CASE WHEN regexp_full_match(trim(stars), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(stars) AS DOUBLE) END
                      AS rating FROM wide)
SELECT content_id, language, duration_s, rating, region_code, format, license,
       CAST(duration IS NOT NULL AND duration_s IS NULL AS INT) + CAST(stars IS NOT NULL AND rating IS NULL AS INT)
           AS rejected_values
FROM typed
"""

FLOW_SESSIONS_SQL = """
WITH f AS (SELECT srcip, dstip, stime, MAX(GREATEST(stime, ltime)) AS e, COUNT(*) AS n,
                  COUNT(*) FILTER (label = 1) AS attacks, SUM(COALESCE(sbytes, 0) + COALESCE(dbytes, 0)) AS bytes
           FROM (SELECT DISTINCT * FROM network_flows) GROUP BY ALL),
marked AS (SELECT *, MAX(e) OVER (PARTITION BY srcip, dstip ORDER BY stime
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM f),
numbered AS (SELECT *, SUM(CASE WHEN reach IS NULL OR stime > reach + 86400 THEN 1 ELSE 0 END)
                       OVER (PARTITION BY srcip, dstip ORDER BY stime) AS session FROM marked)
SELECT srcip, dstip, MIN(stime) AS session_start, MAX(e) AS session_end, CAST(SUM(n) AS BIGINT) AS flows,
       CAST(SUM(attacks) AS BIGINT) AS attack_flows, CAST(SUM(bytes) AS BIGINT) AS total_bytes
FROM numbered GROUP BY srcip, dstip, session
"""
