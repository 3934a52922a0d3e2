"""Merges of a table whose array column is kept as rows of a child table.

The child table is written first.  The parent's commit then names the child's version
beside its own rows and mark, so both change in one step: a run that stops in between
leaves the child rows that readers see as they were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators import loads
from sluice.operators.merge import upsert
from sluice.sinks.store import Commit, Dataset, bucket_of

CHILDREN = "children"


def _child_version(dataset: Dataset, name: str, child: str) -> Commit | None:
    """The version of ``child`` that belongs to the newest version of ``name``."""
    parent = dataset.table(name).current()
    return dataset.table(child).commit_at(parent.extra[CHILDREN][child]) if parent else None


def read_children(dataset: Dataset, name: str, child: str) -> DataFrame:
    """The child rows of the newest published version of ``name``."""
    return dataset.table(child).read(_child_version(dataset, name, child))


def merge_with_children(dataset: Dataset, name: str, child: str, rows: DataFrame, keys: Sequence[str], cursor: str,
                        tiebreak: str, array: str, element: str, buckets: int) -> None:
    """Merge ``rows`` by key into ``name``, and the elements of their ``array`` column into ``child``.

    The newest row per key replaces the stored one together with all its child rows:
    ``keys``, ``position`` (from 1), ``element`` and the parent's ``tiebreak``.  Null
    elements and repeats are kept; null and empty arrays have no child rows.  The greatest
    cursor merged becomes the mark.  A null key or cursor fails before anything changes.
    """
    parent, children = dataset.table(name), dataset.table(child)
    previous = parent.current()
    staged = loads.stage(parent, rows, keys, cursor, tiebreak, None, None)
    if not staged.metrics["rows"]:
        loads.discard(parent, staged.path)
        return
    batch = staged.rows
    changed = batch.select(*keys)
    touched = {r[0] for r in changed.select(bucket_of(keys, buckets)).distinct().collect()}
    elements = batch.select(*keys, F.posexplode(array).alias("position", element), tiebreak).withColumn(
        "position", F.col("position") + 1)
    data, extra, merged, count = loads.rewrite_merged(
        children, _child_version(dataset, name, child), elements, keys, buckets,
        lambda stored, new: stored.join(changed, list(keys), "left_anti").unionByName(new), touched)
    version = children.publish(data, merged.schema, rows=count, mode="merge", extra=extra).version
    data, extra, merged, count = loads.rewrite_merged(
        parent, previous, batch.drop(array), keys, buckets, lambda stored, new: upsert(stored, new, keys), touched)
    parent.publish(data, merged.schema, mark=staged.metrics["mark"], mark_type=rows.schema[cursor].dataType.simpleString(),
                   rows=count, mode="merge", extra={**(extra or {}), CHILDREN: {child: version}})
    loads.discard(parent, staged.path)
