"""Newest row per key, and tables rebuilt from their change logs.

The newest row is chosen with a ``max_by`` aggregate over a struct of the
whole row rather than a ``row_number`` window: the aggregate runs a partial
step on every map task before the shuffle, so a key with millions of changes
sends one row per task instead of all its rows to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.days import typed_lit

_ROW = "__row"


def _col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   facts: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple.

    Columns and their order are kept.  Rows equal in every ``order_by`` column
    must be copies for the choice to be deterministic.  ``facts`` are named
    aggregates over all rows of a key, added as further columns.
    """
    if not keys:
        raise ValueError("latest_per_key needs at least one key column")
    row = F.struct(*[_col(c) for c in df.columns])
    order = F.struct(*[_col(c) for c in order_by])
    found = df.groupBy(*[_col(k) for k in keys]).agg(F.max_by(row, order).alias(_ROW), *facts)
    return found.select(f"{_ROW}.*", *found.columns[len(keys) + 1:])


def arrived_before(changes: DataFrame, instant, arrived: str = "arrived_at") -> DataFrame:
    """Change rows captured strictly before ``instant``."""
    return changes.filter(F.col(arrived) < typed_lit(instant, changes.schema[arrived].dataType))


def snapshot_as_of(changes: DataFrame, instant, keys: Sequence[str], cursor: str,
                   tiebreak: str, arrived: str = "arrived_at") -> DataFrame:
    """The source table as it stood at ``instant``, rebuilt from its change log.

    Per key, the change with the greatest (cursor, tiebreak) among those that
    had arrived before ``instant``; the arrival column is dropped and the key
    columns lead, as in the source table.  Late changes count once they have
    arrived; exact repeats count once.
    """
    arrived_rows = arrived_before(changes, instant, arrived).drop(arrived)
    latest = latest_per_key(arrived_rows, keys, [cursor, tiebreak])
    rest = [c for c in latest.columns if c not in keys]
    return latest.select(*[_col(c) for c in [*keys, *rest]])
