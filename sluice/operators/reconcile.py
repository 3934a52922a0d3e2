"""Compare a loaded target with a full reload of its source, key by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.days import fractional_day_diff, typed_lit


def reconcile(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys where ``target`` differs from ``source``: 'missing', 'extra' or 'stale'.

    'missing' keys are only in the source, 'extra' only in the target, 'stale'
    in both with any column different.  Values compare null-safely (null equals
    null, NaN equals NaN, lists element by element).  Equal keys are absent.
    """
    values = [c for c in source.columns if c not in keys]
    left = target.select(*keys, F.struct(*values).alias("t"), F.lit(True).alias("in_t"))
    right = source.select(*keys, F.struct(*values).alias("s"), F.lit(True).alias("in_s"))
    joined = left.join(right, list(keys), "full_outer")
    issue = (F.when(joined["in_t"].isNull(), F.lit("missing"))
              .when(joined["in_s"].isNull(), F.lit("extra"))
              .when(~joined["t"].eqNullSafe(joined["s"]), F.lit("stale")))
    return joined.select(*keys, issue.alias("issue")).filter(F.col("issue").isNotNull())


def missed_below_mark(target: DataFrame, source: DataFrame, keys: Sequence[str], cursor: str, mark,
                      ignored: Sequence[str] = ()) -> DataFrame:
    """Keys that incremental loads have passed by: their source row lies below ``mark`` and is
    'missing' from ``target`` or 'stale' there (any column but the ``ignored`` differs).

    Returns the keys, ``issue``, ``source_cursor``, ``cursor_mark`` and their distance ``days_behind``.
    """
    values = [c for c in source.columns if c not in (*keys, *ignored)]
    kind = source.schema[cursor].dataType
    below = source.where(F.col(cursor) < typed_lit(mark, kind)) \
        .select(*keys, F.col(cursor).alias("source_cursor"), F.struct(*values).alias("row"))
    held = target.select(*keys, F.struct(*values).alias("held"), F.lit(True).alias("is_held"))
    issue = F.when(F.col("is_held").isNull(), "missing").when(~F.col("row").eqNullSafe(F.col("held")), "stale")
    return (below.join(held, list(keys), "left").withColumn("issue", issue).where("issue is not null")
            .withColumn("cursor_mark", typed_lit(mark, kind))
            .select(*keys, "issue", "source_cursor", "cursor_mark",
                    fractional_day_diff("source_cursor", "cursor_mark").alias("days_behind")))
