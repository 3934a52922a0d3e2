"""Declarative ingestion: one ``TableSpec`` per table, one ``ingest`` call per run.

Each spec names a write mode and, for incremental tables, the key, cursor and
tie-break columns.  ``ingest`` resolves each table's frame when the run starts
(so schemas are those of the source at run time), applies adapters and column
lists, filters on the stored mark, loads through the table store and returns
one audit row per table.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.columns import drop_columns, select_columns
from sluice.functions.types import TypeRule, map_types
from sluice.operators import loads
from sluice.operators.limits import limited_rows
from sluice.sinks.catalog import CatalogTable
from sluice.sinks.store import Dataset
from sluice.sources.tables import TableSource

log = logging.getLogger(__name__)

MODES = ("replace", "append", "merge")

#: A table adapter reshapes a table's frame, given its name, before loading.
TableAdapter = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class TableSpec:
    """How one table is loaded.

    ``reader`` builds the source frame (default: the source table named
    ``source_table`` or ``name``); ``columns``/``exclude`` select columns;
    ``start``/``end`` bound the cursor range (a bounded range neither reads
    nor moves the stored mark); ``chunks`` and ``chunk_size`` limit the load
    to that many chunks of rows, also without moving the mark.  ``buckets``
    keeps a keyed table in that many hash buckets of its key, so merges
    rewrite only the buckets their batch touches.

    With a ``table_format`` that merges row by row, such as ``iceberg`` or ``delta``,
    the table is kept in that format and read by its catalogue name.  Its mark is its
    greatest cursor, so a bounded range must end at or below that, and appends need
    keys, so that a retry adds nothing twice.

    With ``type_columns`` a merge goes on after a column has changed its type: values of
    the new type get a column of their own (see ``separate_types``).
    """

    name: str
    mode: str = "append"
    keys: tuple[str, ...] = ()
    cursor: str | None = None
    tiebreak: str | None = None
    source_table: str | None = None
    reader: Callable[[TableSource], DataFrame] | None = None
    columns: tuple[str, ...] | None = None
    exclude: tuple[str, ...] = ()
    start: object = None
    end: object = None
    chunks: int | None = None
    chunk_size: int = 10
    adapters: tuple[TableAdapter, ...] = ()
    type_rule: TypeRule | None = None
    insert_only: bool = True
    buckets: int | None = None
    table_format: str | None = None
    type_columns: Mapping[str, Mapping[str, str]] | None = None

    def __post_init__(self):
        if self.mode not in MODES:
            raise ValueError(f"{self.name}: unknown write mode {self.mode!r}")
        if self.mode == "merge" and not self.keys:
            raise ValueError(f"{self.name}: a merge needs key columns")
        if self.mode == "merge" and not self.cursor:
            raise ValueError(f"{self.name}: a merge needs a cursor column")
        if self.buckets is not None and (not self.keys or self.buckets < 1):
            raise ValueError(f"{self.name}: buckets need key columns and a positive count")
        if self.table_format and (self.chunks is not None or self.mode == "append" and not self.keys):
            raise ValueError(f"{self.name}: a table format takes no chunks, and appends to it need key columns")
        if self.type_columns is not None and (self.mode != "merge" or self.table_format):
            raise ValueError(f"{self.name}: only merges into the plain store separate changed types")
        if self.cursor and self.cursor in self.exclude and self.mode != "replace":
            raise ValueError(f"{self.name}: the cursor column cannot be excluded")

    def frame(self, source: TableSource) -> DataFrame:
        """The source frame, reshaped by adapters, column lists and the type rule."""
        df = self.reader(source) if self.reader else source.read(self.source_table or self.name)
        for adapt in self.adapters:
            df = adapt(df, self.name)
        if self.columns is not None:
            df = select_columns(df, list(self.columns))
        if self.exclude:
            df = drop_columns(df, list(self.exclude))
        if self.type_rule is not None:
            df = map_types(df, self.type_rule)
        return df


AUDIT_SCHEMA = ("table_name string, write_mode string, rows_read bigint, rows_written bigint, "
                "rows_in_target bigint, cursor_mark string, status string, load_id string, "
                "error string")


class IngestError(RuntimeError):
    """A run in which at least one table failed; ``results`` holds every table's outcome."""

    def __init__(self, message: str, results: list[loads.LoadResult]):
        super().__init__(message)
        self.results = results


def load_table(source: TableSource, dataset: Dataset, spec: TableSpec,
               load_id: str | None = None, run_id: str | None = None) -> loads.LoadResult:
    """Load one table according to its spec."""
    if spec.table_format:
        return load_catalog_table(source, CatalogTable(dataset, spec.name, spec.table_format), spec, load_id)
    target = dataset.table(spec.name)
    df = spec.frame(source)
    bounded = spec.start is not None or spec.end is not None
    limited = spec.chunks is not None
    if bounded:
        df = loads.range_batch(df, spec.cursor, spec.start, spec.end)
    elif spec.cursor and spec.mode != "replace" and not limited:
        df = loads.cursor_batch(df, spec.cursor, target.mark())
    if limited:
        df = limited_rows(df, spec.chunks, spec.chunk_size)
    move_mark = not (bounded or limited)
    if spec.mode == "replace":
        return loads.replace_load(target, df, cursor=spec.cursor if move_mark else None,
                                  load_id=load_id, run_id=run_id, keys=spec.keys,
                                  buckets=spec.buckets)
    if spec.mode == "append":
        return loads.append_load(target, df, keys=spec.keys, cursor=spec.cursor,
                                 load_id=load_id, run_id=run_id, move_mark=move_mark,
                                 insert_only=spec.insert_only)
    return loads.merge_load(target, df, spec.keys, spec.cursor, spec.tiebreak,
                            load_id=load_id, run_id=run_id, move_mark=move_mark,
                            buckets=spec.buckets, type_columns=spec.type_columns)


def load_catalog_table(source: TableSource, target: CatalogTable, spec: TableSpec,
                       load_id: str | None = None) -> loads.LoadResult:
    """Load one table through a format with row-level merges."""
    df = spec.frame(source)
    mark = target.mark(spec.cursor) if spec.cursor and spec.mode != "replace" else None
    if spec.start is not None or spec.end is not None:
        if mark is None or spec.end is None or spec.end > mark:
            raise ValueError(f"{spec.name}: a range must end at or below the mark {mark}, which it would move")
        df = loads.range_batch(df, spec.cursor, spec.start, spec.end)
    elif spec.cursor:
        df = loads.cursor_batch(df, spec.cursor, mark)
    return target.load(df, spec.mode, spec.keys, spec.cursor, spec.tiebreak, load_id)


def _kept(dataset: Dataset, spec: TableSpec) -> tuple[int, object]:
    """The rows and the mark that a table has after a failed load."""
    if spec.table_format:
        table = CatalogTable(dataset, spec.name, spec.table_format)
        exists = dataset.spark.catalog.tableExists(table.name)
        return (table.read().count() if exists else 0), (table.mark(spec.cursor) if spec.cursor else None)
    kept = dataset.table(spec.name).current()
    return ((kept.rows or 0), kept.mark) if kept else (0, None)


def ingest(spark: SparkSession, source: TableSource, dataset: Dataset,
           specs: Sequence[TableSpec], tables: Iterable[str] | None = None,
           full_refresh: Iterable[str] | bool = (), stamp_load_id: bool = False,
           raise_on_failure: bool = True, audit_table: str | None = "_loads",
           parallel_tables: int = 4, run_id: str | None = None) -> DataFrame:
    """Load the chosen tables (all specs when ``tables`` is empty) and audit the run.

    Tables in ``full_refresh`` (or all, when it is True) reload in replace mode
    with no cursor filter and their mark reset to the greatest cursor loaded.
    Names without a spec are skipped with a warning; a name given twice loads
    once.  Up to ``parallel_tables`` tables load at once, each from its own
    thread, so Spark runs their jobs side by side.  The audit rows, in the
    order the tables were asked for, are kept as a table in the dataset; a
    failed table is recorded as 'failed', with no count of rows read, and, with ``raise_on_failure``, fails
    the run after the others have loaded.

    With ``run_id``, a retry of the same run skips every table that run
    already published (so even plain appends are never applied twice).
    """
    registry = {s.name: s for s in specs}
    wanted = list(dict.fromkeys(tables)) if tables else list(registry)
    forced = set(registry) if full_refresh is True else set(full_refresh or ())
    load_id = uuid.uuid4().hex if stamp_load_id else None
    chosen: list[TableSpec] = []
    for name in wanted:
        spec = registry.get(name)
        if spec is None:
            log.warning("table %s is not registered; skipped", name)
            continue
        chosen.append(replace(spec, mode="replace") if name in forced else spec)

    def run(spec: TableSpec) -> loads.LoadResult:
        try:
            table_run = f"{run_id}.{spec.name}" if run_id else None
            return load_table(source, dataset, spec, load_id=load_id, run_id=table_run)
        except Exception as exc:
            log.error("loading %s failed: %s", spec.name, exc)
            rows, mark = _kept(dataset, spec)
            return loads.LoadResult(spec.name, spec.mode, None, 0, rows, mark,
                                    status="failed", load_id=load_id, error=str(exc))

    # Tables are independent: their Spark jobs run side by side, each table's
    # own steps stay in order.
    workers = max(1, min(parallel_tables, len(chosen)))
    if workers == 1:
        results = [run(spec) for spec in chosen]
    else:
        with ThreadPoolExecutor(max_workers=workers, thread_name_prefix="ingest") as pool:
            results = list(pool.map(run, chosen))
    audit = audit_frame(spark, results)
    if audit_table:
        audit = _keep_audit(dataset, audit_table, audit)
    if raise_on_failure and any(r.status != "ok" for r in results):
        failed = [r.table_name for r in results if r.status != "ok"]
        raise IngestError(f"tables failed to load: {failed}", results)
    return audit


def audit_frame(spark: SparkSession, results: Sequence[loads.LoadResult]) -> DataFrame:
    """The audit rows of a run (one per table)."""
    rows = [(r.table_name, r.write_mode, r.rows_read, r.rows_written, r.rows_in_target,
             None if r.cursor_mark is None else str(r.cursor_mark), r.status, r.load_id, r.error)
            for r in results]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def _keep_audit(dataset: Dataset, name: str, audit: DataFrame) -> DataFrame:
    """Append the run's audit rows to the dataset's audit table; return the run's rows."""
    loads.append_load(dataset.table(name), audit.withColumn("loaded_at", F.current_timestamp()))
    return audit
