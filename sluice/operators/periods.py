"""Lookups of the period that covers an instant, for keys with many periods and many instants.

A join on the key alone would compare each instant with every period of its key.
Here the days that a period covers whole are cut into blocks of 1, 2, 4, ... days,
at most two of each size, and a day is looked up by the one block of each size that
holds it.  Only periods that begin or end on the very day are compared by time.

Both sides are shuffled to these joins.  They hold many rows for each one read, so
Spark, which judges them by the size of the files, would send them all to the driver
to broadcast them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Block sizes, as powers of two days; the largest blocks outlast the year 9999.
SIZES = range(22)
#: The day after the last one that a period without an end covers: 1 January 10000.
NO_END = 2_932_897


def _day(instant: str) -> Column:
    return F.unix_date(F.col(instant).cast("date"))


def _at_midnight(instant: str) -> Column:
    return F.col(instant) == F.col(instant).cast("date").cast("timestamp_ntz")


def _blocks(first: Column, end: Column) -> Column:
    """The blocks (size, number) that together hold the days from ``first`` up to, not including, ``end``."""
    found = []
    for size in SIZES:
        low, high = F.ceil(first / (1 << size)), F.floor(end / (1 << size))
        for edge, number in ((low, low), (high, high - 1)):
            found.append(F.when((low < high) & (F.pmod(edge, F.lit(2)) == 1),
                                F.struct(F.lit(size).alias("size"), number.cast("int").alias("number"))))
    return F.array_compact(F.array(*found))


def latest_covering(points: DataFrame, periods: DataFrame, key: str, at: str, start: str, end: str,
                    tiebreak: str, values: Sequence[str]) -> DataFrame:
    """``key``, ``at`` and ``values`` of the latest-started period that covers each instant.

    One row per different ``key`` and ``at`` of ``points`` that a period of the same key
    covers: from ``start`` up to, not including, ``end`` (null: no end).  Of periods that
    start together the greatest ``tiebreak`` counts.  Periods without a start cover
    nothing, and null keys or instants find none.
    """
    held = periods.where(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start)))).select(
        F.col(key).alias("key"), F.col(start).alias("start"), F.col(end).alias("end"),
        F.struct(F.col(start).alias("start"), F.col(tiebreak).alias("tie"), *values).alias("period"))
    asked = points.select(F.col(key).alias("key"), F.col(at).alias("at")).where(
        "key is not null and at is not null").distinct().withColumn("day", _day("at"))

    first = _day("start") + F.when(_at_midnight("start"), 0).otherwise(1)
    blocks = held.select("key", "period", F.explode(_blocks(first, F.coalesce(_day("end"), F.lit(NO_END)))).alias("block"))
    blocks = blocks.groupBy("key", "block").agg(F.max("period").alias("period"))
    around = F.array(*[F.struct(F.lit(size).alias("size"), F.floor(F.col("day") / (1 << size)).cast("int").alias("number"))
                       for size in SIZES])
    whole = (asked.select("key", "day").distinct().withColumn("block", F.explode(around))
             .join(blocks.hint("merge"), ["key", "block"])
             .groupBy("key", "day").agg(F.max("period").alias("whole")))

    edges = F.array_distinct(F.array_compact(F.array(
        F.when(~_at_midnight("start"), _day("start")), F.when(~_at_midnight("end"), _day("end")))))
    partly = (asked.join(held.withColumn("day", F.explode(edges)).hint("merge"), ["key", "day"])
              .where("at >= start and (end is null or at < end)")
              .groupBy("key", "at").agg(F.max("period").alias("partly")))
    best = F.greatest("whole", "partly")
    return (asked.join(whole.hint("merge"), ["key", "day"], "left").join(partly.hint("merge"), ["key", "at"], "left")
            .select(F.col("key").alias(key), F.col("at").alias(at), best.alias("period")).where("period is not null")
            .select(key, at, *[F.col("period")[v].alias(v) for v in values]))
