"""Checks on merge inputs: null keys and cursors, repeated keys, key cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.days import MICROS_PER_DAY, local_micros


def _any_null(keys: Sequence[str]):
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def merge_input_check(df: DataFrame, table: str, keys: Sequence[str], cursor: str) -> DataFrame:
    """Three rows for one table: 'null_key', 'null_cursor', 'repeated_key' counts.

    Repeated keys are rows beyond the first per non-null key.  The per-key
    counts use a partial aggregate, so a hot key does not overload one task.
    """
    nulls = _any_null(keys)
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                    F.sum(F.col(cursor).isNull().cast("long")).alias("nc"))
    totals = per_key.agg(
        F.coalesce(F.sum(F.when(nulls, F.col("n"))), F.lit(0)).alias("null_key"),
        F.coalesce(F.sum("nc"), F.lit(0)).alias("null_cursor"),
        F.coalesce(F.sum(F.when(~nulls, F.col("n") - 1)), F.lit(0)).alias("repeated_key"))
    return totals.select(F.lit(table).alias("table_name"), F.explode(F.array(*[
        F.struct(F.lit(reason).alias("reason"), F.col(reason).cast("long").alias("bad_rows"))
        for reason in ("null_key", "null_cursor", "repeated_key")])).alias("r")) \
        .select("table_name", "r.reason", "r.bad_rows")


def approx_key_profile(df: DataFrame, table: str, keys: Sequence[str],
                       lg_config_k: int = 16) -> DataFrame:
    """Exact row count and a HyperLogLog estimate of distinct non-null key tuples.

    Each task builds a DataSketches HLL sketch of ``2**lg_config_k`` buckets
    (relative standard error about ``1.04 / sqrt(2**lg_config_k)``, 0.4% at
    the default, so a 2% error is a five-sigma event); sketches are merged
    after the shuffle, so memory per task is fixed whatever the number of
    keys.  Composite keys are sketched as their JSON text, which keeps parts
    apart exactly.
    """
    if len(keys) == 1:
        field = df.schema[keys[0]].dataType
        key = F.col(keys[0])
        if isinstance(field, (T.ByteType, T.ShortType, T.IntegerType)):
            key = key.cast("long")
        elif not isinstance(field, (T.LongType, T.StringType, T.BinaryType)):
            key = F.to_json(F.struct(key))
    else:
        key = F.to_json(F.struct(*keys))
    present = F.when(~_any_null(keys), key)
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.hll_sketch_estimate(F.hll_sketch_agg(present, lg_config_k))
                  .cast("double").alias("approx_distinct_keys")) \
        .select(F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                "row_count", "approx_distinct_keys")


def late_arrival_profile(changes: DataFrame, table: str, cursor: str = "updated_at",
                         arrived: str = "arrived_at", late_after_days: float = 1.0) -> DataFrame:
    """How late a change log's rows arrive after their cursor time.

    Lateness is the capture time (a zoned instant) minus the cursor (a local
    instant read as UTC), in days.  One row: rows, rows later than
    ``late_after_days``, the largest lateness, and the whole number of days a
    backfill window below the mark needs to cover every late row.
    """
    lateness = (F.unix_micros(F.col(arrived)) - local_micros(cursor)).cast("double") \
        / F.lit(float(MICROS_PER_DAY))
    return (changes.select(lateness.alias("late_days"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("late_days") > F.lit(late_after_days), True)).alias("late_rows"),
                 F.max("late_days").alias("max_late_days"))
            .select(F.lit(table).alias("table_name"), "rows", "late_rows", "max_late_days",
                    F.ceil(F.greatest(F.col("max_late_days"), F.lit(0.0))).cast("int")
                    .alias("backfill_days")))


def hot_keys(df: DataFrame, table: str, keys: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` keys with the most rows, with their share of the table's rows.

    Counting per key is a partial aggregate (a hot key is reduced on every map
    task first); the top ``k`` is taken per task before one small final merge.
    Ties in the count are broken by the key, so the report is stable.  Null
    key parts count as values of their own.
    """
    total = df.count()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), *[F.col(c).asc_nulls_first() for c in keys]).limit(k)
    key_text = F.to_json(F.struct(*keys)) if len(keys) > 1 else F.col(keys[0]).cast("string")
    rank = Window.orderBy(F.col("rows").desc(), *[F.col(c).asc_nulls_first() for c in keys])
    return top.select(F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                      key_text.alias("key_value"), "rows",
                      (F.col("rows") / F.lit(float(max(total, 1)))).alias("share"),
                      F.row_number().over(rank).cast("int").alias("rank"))
