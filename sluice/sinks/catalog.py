"""Tables of a catalogue namespace that are merged by key and read by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators import loads
from sluice.sinks.store import Dataset


class CatalogTable:
    """``<dataset>.<name>`` in the Spark catalogue.

    With a ``table_format`` that supports row-level merges (such as ``iceberg`` or
    ``delta``, whose connector the session must have), merges go through it.  Without
    one, the table is kept in the dataset's own store and the name is a view of its
    newest version.
    """

    def __init__(self, dataset: Dataset, name: str, table_format: str | None = None):
        self.dataset = dataset
        self.spark = dataset.spark
        self.stored = dataset.table(name)
        self.name = f"{dataset.name}.{name}"
        self.table_format = table_format

    def mark(self, cursor: str):
        """The greatest cursor merged so far, None before the first merge.

        A format with row-level merges keeps no mark beside its rows.  It needs none: every merge
        takes rows at or above the last mark, so the greatest stored cursor is the mark.
        """
        if self.table_format is None:
            return self.stored.mark()
        if not self.spark.catalog.tableExists(self.name):
            return None
        rows = self.read()
        return loads.cursor_instant(rows, cursor, rows.agg(F.max(loads.cursor_value(rows, cursor))).first()[0])

    def merge(self, rows: DataFrame, keys: Sequence[str], cursor: str, buckets: int | None = None) -> None:
        """Replace or insert whole rows by key; ``rows`` holds each key once."""
        if self.table_format is None:
            loads.merge_load(self.stored, rows, keys, cursor, buckets=buckets)
            if self.stored.exists():
                self.dataset.register(self.stored.name)
        elif not self.spark.catalog.tableExists(self.name):
            self._create(rows)
        else:
            self._matched(rows, keys).whenMatched().updateAll().whenNotMatched().insertAll().merge()

    def _create(self, rows: DataFrame) -> None:
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{self.dataset.name}`")
        writer = rows.writeTo(self.name).using(self.table_format)
        writer.replace() if self.spark.catalog.tableExists(self.name) else writer.create()

    def _matched(self, rows: DataFrame, keys: Sequence[str]):
        same_key = " AND ".join(f"{self.name}.`{k}` = batch.`{k}`" for k in keys)
        return rows.alias("batch").mergeInto(self.name, F.expr(same_key))

    def load(self, rows: DataFrame, mode: str, keys: Sequence[str] = (), cursor: str | None = None,
             tiebreak: str | None = None, load_id: str | None = None) -> loads.LoadResult:
        """Load a batch through the table format: ``replace``, or by key ``append`` or ``merge``.

        As in the plain store, a null key or cursor fails before anything changes, the
        newest row per key counts, and an append leaves stored keys as they are.  A load
        by key can be repeated without changing a row.
        """
        staged = None
        if mode == "replace":
            if cursor and not rows.where(F.col(cursor).isNull()).isEmpty():
                raise ValueError(f"{self.name}: rows with a null cursor")
            self._create(loads.with_load_id(rows, load_id))
        else:
            staged = loads.stage(self.stored, rows, keys, cursor, tiebreak, None, None)
            batch = loads.with_load_id(staged.rows, load_id)
            if mode == "merge" or not self.spark.catalog.tableExists(self.name):
                self.merge(batch, keys, cursor)
            else:
                self._matched(batch, keys).whenNotMatched().insertAll().merge()
        held = self.read().count()
        read, written = (staged.metrics["rows"], staged.metrics["written"]) if staged else (held, held)
        if staged:
            loads.discard(self.stored, staged.path)
        return loads.LoadResult(self.stored.name, mode, read, written, held,
                                self.mark(cursor) if cursor else None, load_id=load_id)

    def read(self) -> DataFrame:
        """The table's rows, read by its catalogue name."""
        return self.spark.table(self.name)
