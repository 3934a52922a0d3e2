"""What accounts do with their contents: changes by plan, and attributes as typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.latest import latest_per_key
from sluice.operators.periods import latest_covering

#: Attributes kept as text, and those with a type: its name and the form that values must have.
TEXT_ATTRIBUTES = ("language", "region_code", "format", "license")
TYPED_ATTRIBUTES = {"duration_s": ("bigint", r"\A[0-9]+\z"), "rating": ("double", r"\A[0-9]+([.][0-9]+)?\z")}


def activity_by_plan(changes: DataFrame, history: DataFrame, plans: DataFrame) -> DataFrame:
    """Per month and plan, the content changes that accounts made while they were on it.

    Of an account's overlapping periods the latest-started one counts.  Changes outside
    any period, or in one without a plan, have a null ``subscription_id``.
    """
    made = changes.select("change_seq", "content_id", "account_id", "updated_at").dropDuplicates(["change_seq"])
    on = latest_covering(made, history, "account_id", "updated_at", "start_date", "end_date",
                         "account_subscription_id", ["subscription_id"])
    return (made.join(on, ["account_id", "updated_at"], "left")
            .groupBy(F.trunc(F.col("updated_at").cast("date"), "month").alias("month"), "subscription_id")
            .agg(F.count("*").alias("changes"), F.count_distinct("content_id").alias("contents"),
                 F.count_distinct("account_id").alias("accounts"))
            .join(plans.select("subscription_id", "subscription_name"), "subscription_id", "left")
            .select("month", "subscription_id", "subscription_name", "changes", "contents", "accounts"))


def _typed(name: str, value: Column) -> Column:
    """The value in the attribute's own type, null where it doesn't fit."""
    type_name, form = TYPED_ATTRIBUTES[name]
    value = F.trim(value)
    return F.when(value.rlike(form), value.try_cast(type_name))


def newest_attributes(changes: DataFrame) -> DataFrame:
    """``content_id``, ``name`` and ``value`` as last set; names count without outer blanks and case."""
    named = changes.withColumn("name", F.lower(F.trim("attr_name")))
    return latest_per_key(named, ["content_id", "name"], ["updated_at", "attr_change_id"]).select(
        "content_id", "name", F.col("attr_value").alias("value"))


def rejected_attributes(newest: DataFrame) -> DataFrame:
    """The rows of ``newest_attributes`` whose value doesn't fit the attribute's type."""
    misfit = F.lit(False)
    for name in TYPED_ATTRIBUTES:
        misfit |= (F.col("name") == name) & F.col("value").isNotNull() & _typed(name, F.col("value")).isNull()
    return newest.where(misfit)


def attributes_wide(newest: DataFrame) -> DataFrame:
    """One row per content with a column per attribute, and how many values were rejected."""
    def own(name: str) -> Column:
        return F.max(F.when(F.col("name") == name, F.col("value")))

    rows = newest.groupBy("content_id").agg(*[own(n).alias(n) for n in (*TEXT_ATTRIBUTES, *TYPED_ATTRIBUTES)])
    rejected = sum((F.col(n).isNotNull() & _typed(n, F.col(n)).isNull()).cast("int") for n in TYPED_ATTRIBUTES)
    return rows.withColumn("rejected_values", rejected).select(
        "content_id", "language", _typed("duration_s", F.col("duration_s")).alias("duration_s"),
        _typed("rating", F.col("rating")).alias("rating"), "region_code", "format", "license", "rejected_values")
