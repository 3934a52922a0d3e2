"""Previews, chunk-limited loads and the newest rows of a cursor range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.days import in_window


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """``n`` rows in no defined order (all when fewer); Spark stops reading early."""
    return df.limit(n)


def limited_rows(df: DataFrame, chunks: int, chunk_size: int) -> DataFrame:
    """The first ``chunks`` chunks of ``chunk_size`` rows, in no defined order."""
    if chunks < 0 or chunk_size < 1:
        raise ValueError("chunks must be >= 0 and chunk_size >= 1")
    return df.limit(chunks * chunk_size)


def latest_in_range(df: DataFrame, cursor: str, start, end, k: int,
                    tiebreak: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows of ``start <= cursor < end`` with the newest cursor, ranked from 1.

    The range filter reaches the scan; the top ``k`` is taken per task before
    the single final merge (``TakeOrderedAndProject``), so only ``k`` rows per
    task travel.  ``tiebreak`` columns order rows tied on the cursor.
    """
    order = [F.col(cursor).desc()] + [F.col(c).asc() for c in tiebreak]
    top = df.filter(in_window(df, cursor, start, end)).orderBy(*order).limit(k)
    ranked = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(ranked).cast("int"))
