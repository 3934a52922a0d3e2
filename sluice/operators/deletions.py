"""A table kept in step with a source that also deletes rows.

Changes and deletions arrive in any order.  The table keeps each key's latest
event, deletions as well, so that an older change which arrives afterwards
does not bring a deleted row back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators import loads
from sluice.operators.latest import latest_per_key
from sluice.operators.merge import newest_wins
from sluice.sinks.store import Dataset

#: Column of the stored table that tells deletions from changes and orders events of one instant.
EVENT = "_event"


def _event(deleted: bool, sequence: str):
    return F.struct(F.lit(deleted).alias("deleted"), F.col(sequence).alias("sequence")).alias(EVENT)


def sync_table(dataset: Dataset, name: str, changes: DataFrame, deletions: DataFrame, until,
               keys: Sequence[str], buckets: int | None = None) -> None:
    """Apply what arrived since the last call and before ``until`` to the table ``name``.

    Per key the latest event decides: by ``updated_at`` or ``deleted_at``, at one instant a
    deletion before changes, then the greatest ``change_seq``.  ``until`` is stored with the rows
    as the table's mark.  Keys that the table held and no longer holds are added to the table
    ``<name>_removed`` first, once for each ``until``, so a call that stopped can be made again.
    """
    target = dataset.table(name)
    previous = target.current()
    since = previous.mark if previous else None
    rest = [c for c in changes.columns if c not in (*keys, "arrived_at")]
    changed = loads.range_batch(changes, "arrived_at", since, until).select(*keys, *rest, _event(False, "change_seq"))
    deleted = loads.range_batch(deletions, "arrived_at", since, until).select(
        *keys, F.col("deleted_at").alias("updated_at"), _event(True, "delete_seq"))
    order = ["updated_at", EVENT]
    arrived = dataset.table(f"{name}_arrived")
    loads.replace_load(arrived, latest_per_key(changed.unionByName(deleted, allowMissingColumns=True), keys, order))
    batch = arrived.read()
    if previous is not None:
        held = live_rows(dataset, name).select(*keys, F.col("updated_at").alias("held_at"))
        removed = (batch.where(f"{EVENT}.deleted").join(held, list(keys)).where("updated_at >= held_at")
                   .select(*keys, F.col("updated_at").alias("deleted_at"), F.lit(str(until)).alias("removed_by")))
        loads.append_load(dataset.table(f"{name}_removed"), removed, run_id=f"until {until}")
    data, extra, merged, rows = loads.rewrite_merged(
        target, previous, batch, keys, buckets, lambda stored, new: newest_wins(stored, new, keys, order))
    target.publish(data, merged.schema, mark=until, mark_type="timestamp", rows=rows, mode="merge", extra=extra)


def live_rows(dataset: Dataset, name: str) -> DataFrame:
    """The rows of a table kept by ``sync_table``, without deleted keys."""
    return dataset.table(name).read().where(f"not {EVENT}.deleted").drop(EVENT)
