"""Churn: who subscribed, came back and was lost, and what subscribed accounts do."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.functions.days import MICROS_PER_DAY, fractional_day_diff, local_micros, typed_lit
from sluice.operators.history import over_days, with_days, within_day
from sluice.operators.latest import arrived_before, latest_per_key
from sluice.plans.report import DEFAULT_PLAN, plan_ids


def subscription_turns(history: DataFrame, until: dt.datetime) -> DataFrame:
    """Where each account's stretches of subscription begin and end, before ``until``.

    Periods that overlap or touch form one stretch; a null end has no end.  Periods
    without a start, or that end before they begin, cover nothing.  Columns:
    ``account_id``, ``at``, and the flags ``first`` (the account's first stretch
    begins), ``returned`` (another begins) and ``lost`` (one ends).
    """
    covering = history.where("start_date is not null and (end_date is null or end_date > start_date)")
    edges = F.array(F.struct(F.col("start_date").alias("at"), F.lit(1).alias("step")),
                    F.struct(F.col("end_date").alias("at"), F.lit(-1).alias("step")))
    steps = (covering.select("account_id", F.inline(edges)).where(F.col("at") < typed_lit(until, "timestamp_ntz"))
             .groupBy("account_id", "at").agg(F.sum("step").alias("step")).where("step != 0"))
    days = over_days(["account_id"])
    held = F.coalesce("earlier", F.lit(0)) + F.sum("step").over(within_day(["account_id"], "at"))
    return (with_days(steps, ["account_id"], "at", [F.sum("step").alias("steps"), F.min("at").alias("least")],
                      [F.sum("steps").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
                       F.min("least").over(days).alias("opening")])
            .withColumn("held", held)
            .select("account_id", "at", (F.col("at") == F.col("opening")).alias("first"),
                    ((F.col("held") == F.col("step")) & (F.col("at") > F.col("opening"))).alias("returned"),
                    (F.col("held") == 0).alias("lost"))
            .where("first or returned or lost"))


def monthly_churn(accounts: DataFrame, history: DataFrame, plans: DataFrame, until: dt.datetime) -> DataFrame:
    """Per month, accounts new, returned and lost, those subscribed at its end, and the churn rate.

    Only history of known accounts and plans counts.  The rate is the lost accounts'
    share of those subscribed when the month began, null if there were none.
    """
    known = (history.join(accounts.select("account_id"), "account_id", "left_semi")
             .join(plans.select("subscription_id"), "subscription_id", "left_semi"))
    months = (subscription_turns(known, until)
              .groupBy(F.trunc(F.col("at").cast("date"), "month").alias("month"))
              .agg(F.count_if("first").alias("new_accounts"), F.count_if("returned").alias("returned_accounts"),
                   F.count_if("lost").alias("lost_accounts")))
    # One row per calendar month is left, so a single window over all of them is small.
    gained = F.col("new_accounts") + F.col("returned_accounts") - F.col("lost_accounts")
    at_end = F.sum(gained).over(Window.orderBy("month"))
    before = F.col("subscribed_at_end") - gained
    return (months.withColumn("subscribed_at_end", at_end)
            .withColumn("churn_rate", F.when(before != 0, F.col("lost_accounts").cast("double") / before)))


def subscribed_at(instant: dt.datetime) -> Column:
    """Whether a history row covers ``instant``."""
    at = typed_lit(instant, "timestamp_ntz")
    return (F.col("start_date") <= at) & (F.col("end_date").isNull() | (F.col("end_date") > at))


def churn_features(accounts: DataFrame, history: DataFrame, plans: DataFrame, changes: DataFrame,
                   attribute_changes: DataFrame, at: dt.datetime, plan: str = DEFAULT_PLAN,
                   recent: dt.timedelta = dt.timedelta(days=90),
                   horizon: dt.timedelta = dt.timedelta(days=90)) -> DataFrame:
    """One row per account subscribed at ``at``: its plan, its contents and whether it was lost later.

    Contents and attributes are as known at ``at``; ``changes_90d`` counts the changes within
    ``recent`` before it; ``churned`` tells whether the account is not subscribed ``horizon`` later.
    Each log is brought down to one row per account before it meets the accounts.
    """
    on_plan = plan_ids(plans, plan).distinct().withColumn("on_plan", F.lit(True))
    subscribed = (history.join(on_plan, "subscription_id", "left").groupBy("account_id")
                  .agg(F.max(subscribed_at(at)).alias("subscribed"),
                       F.max(subscribed_at(at) & F.coalesce("on_plan", F.lit(False))).alias("on_enterprise"),
                       F.max(subscribed_at(at + horizon)).alias("kept"))
                  .where("subscribed"))
    known = arrived_before(changes, at)
    contents = latest_per_key(known.select("content_id", "account_id", "updated_at", "change_seq"),
                              ["content_id"], ["updated_at", "change_seq"]).where("account_id is not null")
    named = (latest_per_key(arrived_before(attribute_changes, at).select(
                 "content_id", "attr_name", "updated_at", "attr_change_id", F.col("attr_value").isNotNull().alias("is_set")),
                 ["content_id", "attr_name"], ["updated_at", "attr_change_id"])
             .where("is_set").groupBy("content_id").agg(F.count(F.lit(1)).alias("attributes")))
    owned = (contents.join(named, "content_id", "left").groupBy("account_id")
             .agg(F.count(F.lit(1)).alias("contents"), F.max("updated_at").alias("last_change"),
                  F.sum("attributes").alias("attributes")))
    lately = (known.where((F.col("updated_at") >= typed_lit(at - recent, "timestamp_ntz"))
                          & (F.col("updated_at") < typed_lit(at, "timestamp_ntz")))
              .groupBy("account_id").agg(F.count_distinct("change_seq").alias("changes_90d")))
    return (accounts.select("account_id", "created_at").join(subscribed, "account_id")
            .join(owned, "account_id", "left").join(lately, "account_id", "left")
            .select("account_id",
                    fractional_day_diff("created_at", typed_lit(at, "timestamp_ntz")).alias("days_since_creation"),
                    F.coalesce("on_enterprise", F.lit(False)).alias("on_enterprise"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("contents", "attributes", "changes_90d")],
                    "last_change", (~F.coalesce("kept", F.lit(False))).alias("churned")))


def subscription_survival(accounts: DataFrame, history: DataFrame, plans: DataFrame, until: dt.datetime) -> DataFrame:
    """Share of accounts still subscribed after each tenure at which any was lost (Kaplan-Meier).

    Only an account's first stretch of subscription counts, in whole days.  One that
    still runs at ``until`` is at risk for as long as it has run, and never lost.
    """
    known = (history.join(accounts.select("account_id"), "account_id", "left_semi")
             .join(plans.select("subscription_id"), "subscription_id", "left_semi"))
    stretches = (subscription_turns(known, until).groupBy("account_id")
                 .agg(F.min(F.when(F.col("first"), F.col("at"))).alias("begun"),
                      F.min(F.when(F.col("lost"), F.col("at"))).alias("ended")))
    ended = F.coalesce("ended", typed_lit(until, "timestamp_ntz"))
    days = F.floor((local_micros(ended) - local_micros("begun")) / MICROS_PER_DAY).cast("int")
    tenures = stretches.groupBy(days.alias("tenure_days")).agg(
        F.count("*").alias("accounts"), F.count("ended").alias("lost"))
    # One row per day of tenure is left, so windows over all of them are small.
    longer = Window.orderBy(F.desc("tenure_days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.orderBy("tenure_days").rowsBetween(Window.unboundedPreceding, 0)
    return (tenures.withColumn("at_risk", F.sum("accounts").over(longer)).where("lost > 0")
            .withColumn("survival", F.product(1 - F.col("lost") / F.col("at_risk")).over(shorter))
            .select("tenure_days", "at_risk", "lost", "survival"))


def upgrade_cohorts(accounts: DataFrame, history: DataFrame, plans: DataFrame, last_month: dt.date,
                    plan: str = DEFAULT_PLAN) -> DataFrame:
    """Per month of creation and number of months since, the accounts that had reached ``plan`` by then."""
    upgraded = (history.join(plan_ids(plans, plan), "subscription_id", "left_semi")
                .groupBy("account_id").agg(F.min("start_date").alias("upgrade")))

    def month(instant: str) -> Column:
        return 12 * F.year(instant) + F.month(instant)

    since = F.when(F.col("upgrade").isNotNull(), F.greatest(month("upgrade") - month("created_at"), F.lit(0)))
    reached = (accounts.where("created_at is not null").join(upgraded, "account_id", "left")
               .groupBy(F.trunc(F.col("created_at").cast("date"), "month").alias("cohort"), since.alias("since"))
               .agg(F.count("*").alias("n")))
    # From here on there are no more rows than pairs of months.
    cohorts = reached.groupBy("cohort").agg(F.sum("n").alias("accounts")).where(F.col("cohort") <= F.lit(last_month))
    months = F.sequence(F.lit(0), 12 * F.year(F.lit(last_month)) + F.month(F.lit(last_month)) - month("cohort"))
    so_far = Window.partitionBy("cohort").orderBy("months_since")
    return (cohorts.withColumn("months_since", F.explode(months))
            .join(reached.withColumnRenamed("since", "months_since"), ["cohort", "months_since"], "left")
            .withColumn("upgraded", F.coalesce(F.sum("n").over(so_far), F.lit(0)))
            .select("cohort", "months_since", "accounts", "upgraded", (F.col("upgraded") / F.col("accounts")).alias("share")))
