"""Histories by key: running values, and change logs as versions with validity periods.

A running value over a key's whole history would need all its rows in one task.
Here each day of a key is put in order by itself, and what earlier days hand on
is worked out from one row per day, so a key with much of the table is shared
out over its days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

DAY = "_day"


def within_day(keys: Sequence[str], at: str) -> WindowSpec:
    """A key's rows of one day, in order of ``at``."""
    return Window.partitionBy(*keys, DAY).orderBy(at)


def over_days(keys: Sequence[str]) -> WindowSpec:
    """A key's days in order."""
    return Window.partitionBy(*keys).orderBy(DAY)


def with_days(rows: DataFrame, keys: Sequence[str], at: str, totals: Sequence[Column],
              handed_on: Sequence[Column]) -> DataFrame:
    """Rows with their day and, from the ``totals`` of each day, what ``handed_on`` makes of a key's days.

    Rows with a null key or a null ``at`` are left out.
    """
    dated = rows.withColumn(DAY, F.col(at).cast("date"))
    days = dated.groupBy(*keys, DAY).agg(*totals)
    return dated.join(days.select(*keys, DAY, *handed_on), [*keys, DAY])


def version_history(changes: DataFrame, keys: Sequence[str], at: str, tiebreak: str,
                    values: Sequence[str]) -> DataFrame:
    """One row per key and version: its ``values`` and the period in which they held.

    Of a key's changes at one instant the greatest ``tiebreak`` counts.  A change that
    leaves all ``values`` as they were starts no version (null equals null, NaN equals
    NaN).  ``valid_to`` is the next version's ``valid_from``, null for the last.
    """
    state = F.struct(*values)
    newest = (changes.groupBy(*keys, at).agg(F.max_by(F.struct(tiebreak, state.alias("state")), tiebreak).alias("row"))
              .select(*keys, at, "row.*"))
    ordered, days = within_day(keys, at), over_days(keys)
    starts = (with_days(newest, keys, at, [F.max_by("state", at).alias("last")],
                        [F.lag("last").over(days).alias("day_before")])
              .withColumn("before", F.coalesce(F.lag("state").over(ordered), "day_before"))
              .where(~F.col("state").eqNullSafe(F.col("before")))
              .select(*keys, at, tiebreak, "state"))
    numbered = with_days(starts, keys, at, [F.count(F.lit(1)).alias("versions"), F.min(at).alias("first")],
                         [F.sum("versions").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
                          F.lead("first").over(days).alias("day_after")])
    return (numbered.select(
        *keys, (F.coalesce("earlier", F.lit(0)) + F.row_number().over(ordered)).cast("bigint").alias("version"),
        tiebreak, "state.*", F.col(at).alias("valid_from"),
        F.coalesce(F.lead(at).over(ordered), "day_after").alias("valid_to"))
        .withColumn("is_current", F.col("valid_to").isNull()))
