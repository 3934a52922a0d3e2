"""Write modes and incremental loads against the table store.

Every load follows the same order: read the stored mark, scan the source with
the cursor filter (pushed to the scan), stage or write the rows, check them,
and only then publish data and mark in one commit.  A failure at any step
leaves the previous version and mark readable and untouched.

* ``replace_load``  -- the target becomes exactly the given rows.
* ``append_load``   -- rows are added; with keys, only keys not yet stored.
* ``merge_load``    -- rows are upserted by key, the batch's newest per key.

Keyed loads stage their batch, one row per key, as a written table in the target's
folder, so the mark, the checks and the merge all come from one read of the source
even when it is a live database, and a lost executor never changes a count.  Keyed
tables may be kept in hash buckets of their key; merges then rewrite only the
buckets their batch touches.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.days import in_window, typed_lit
from sluice.operators.latest import latest_per_key
from sluice.operators.merge import append_new_keys, check_evolution, separate_types, upsert
from sluice.sinks.store import BUCKET_COLUMN, BucketLayout, StoredTable, bucket_of, by_bucket
from sluice.sources.tables import hadoop_fs, list_children


@dataclass
class LoadResult:
    """What one table's load did; the rows of the audit table."""

    table_name: str
    write_mode: str
    rows_read: int | None      # None for a table that failed
    rows_written: int
    rows_in_target: int
    cursor_mark: object = None
    status: str = "ok"
    version: int | None = None
    load_id: str | None = None
    error: str | None = None


class StopRun(RuntimeError):
    """Raised by a hook to stop a load before it publishes."""


def _key_nulls(keys: Sequence[str]):
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def with_load_id(df: DataFrame, load_id: str | None) -> DataFrame:
    return df if load_id is None else df.withColumn("_load_id", F.lit(load_id))


def _observe(df: DataFrame, name: str, cursor: str | None = None) -> tuple[DataFrame, Observation]:
    obs = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
    metrics = [F.lit(True).alias("observed")]
    if cursor:
        value = cursor_value(df, cursor)
        metrics += [F.max(value).alias("mark"), F.min(value).alias("least"),
                    F.sum(F.col(cursor).isNull().cast("long")).alias("null_cursor")]
    return df.observe(obs, *metrics), obs


def cursor_value(df: DataFrame, cursor: str) -> Column:
    """The cursor as it is brought to the driver: a zoned instant in microseconds since 1970 in UTC,
    so that the machine's own zone can't shift it."""
    zoned = isinstance(df.schema[cursor].dataType, T.TimestampType)
    return F.unix_micros(cursor) if zoned else F.col(cursor)


def cursor_instant(df: DataFrame, cursor: str, value):
    """The mark that a collected ``cursor_value`` stands for."""
    if value is None or not isinstance(df.schema[cursor].dataType, T.TimestampType):
        return value
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=value)


def _observed(obs: Observation, df: DataFrame, cursor: str | None) -> dict:
    """What was observed, with the cursor's greatest and least value as marks."""
    metrics = dict(obs.get)
    return metrics | {name: cursor_instant(df, cursor, metrics.get(name)) for name in ("mark", "least") if cursor}


def _written_rows(target: StoredTable, folder: str, schema: T.StructType) -> int:
    """Rows in a data folder just written, counted from the Parquet footers."""
    return target.spark.read.schema(schema).parquet(f"{target.path}/data/{folder}").count()


def _touched_buckets(batch: DataFrame, keys: Sequence[str], count: int) -> list[int]:
    """Bucket numbers a batch's keys fall into (at most ``count`` small integers)."""
    return sorted(r[0] for r in batch.select(bucket_of(keys, count).alias("b")).distinct().collect())


def _write_rows(target: StoredTable, df: DataFrame, layout: BucketLayout | None,
                keys: Sequence[str] = (), buckets: int | None = None):
    """Write rows as one folder, or into buckets; return (folder, {bucket: entry} or None)."""
    if layout is not None:
        keys, buckets = layout.keys, layout.count
    if buckets:
        folder, entries = target.write_buckets(df, keys, buckets)
        return folder, entries
    return target.write_data(df), None


def _check(metrics: dict, table: str) -> None:
    if metrics.get("null_key"):
        raise ValueError(f"{table}: {metrics['null_key']} rows with a null key")
    if metrics.get("null_cursor"):
        raise ValueError(f"{table}: {metrics['null_cursor']} rows with a null cursor")


def _already_published(target: StoredTable, run_id: str | None):
    if run_id is None:
        return None
    return next((c for c in reversed(target.versions()) if c.run_id == run_id), None)


def _mark_type(df: DataFrame, cursor: str | None) -> str | None:
    return df.schema[cursor].dataType.simpleString() if cursor else None


def cursor_batch(source: DataFrame, cursor: str, mark) -> DataFrame:
    """Rows with ``cursor >= mark`` (all rows when there is no mark yet).

    The bound is inclusive, so rows sharing the mark instant are read again:
    a merge upserts them idempotently and a keyed append skips stored keys.
    """
    if mark is None:
        return source
    return source.filter(F.col(cursor) >= typed_lit(mark, source.schema[cursor].dataType))


def replace_load(target: StoredTable, rows: DataFrame, cursor: str | None = None,
                 load_id: str | None = None, run_id: str | None = None,
                 mode_label: str = "replace", keys: Sequence[str] = (),
                 buckets: int | None = None) -> LoadResult:
    """Make the target equal to ``rows``; with a cursor, reset the mark to its max.

    With ``buckets`` (and ``keys``) the rows are laid out in hash buckets so
    later merges rewrite only the buckets they touch.
    """
    done = _already_published(target, run_id)
    if done is not None:
        return LoadResult(target.name, mode_label, 0, 0, done.rows or 0, done.mark,
                          version=done.version, load_id=load_id)
    if buckets and not keys:
        raise ValueError(f"{target.name}: bucketing needs key columns")
    rows = with_load_id(rows, load_id)
    observed, obs = _observe(rows, target.name, cursor)
    folder, entries = _write_rows(target, observed, None, keys, buckets)
    metrics = _observed(obs, rows, cursor)
    _check(metrics, target.name)
    count = _written_rows(target, folder, rows.schema)
    layout = BucketLayout(buckets, tuple(keys), {b: (e,) for b, e in entries.items()}) \
        if entries is not None else None
    commit = target.publish(layout.data() if layout else [folder], rows.schema,
                            mark=metrics.get("mark"), mark_type=_mark_type(rows, cursor),
                            rows=count, mode=mode_label, run_id=run_id,
                            extra={"buckets": layout.to_json()} if layout else None)
    return LoadResult(target.name, mode_label, count, count, count, commit.mark,
                      version=commit.version, load_id=load_id)


def append_load(target: StoredTable, rows: DataFrame, keys: Sequence[str] = (),
                cursor: str | None = None, load_id: str | None = None,
                run_id: str | None = None, move_mark: bool = True,
                insert_only: bool = True, scratch: str | None = None) -> LoadResult:
    """Add rows to the target.

    Without keys nothing is matched: every row is added, repeats included.
    With keys, a row is added only if its key is not stored yet, and repeats
    within the batch are added once.  For insert-only tables (a key's cursor
    never changes) only stored rows at or after the mark, or the batch's least
    cursor if that is lower, can collide with it, so only those are compared.  A retry with the
    same ``run_id`` after a successful publish adds nothing.
    """
    done = _already_published(target, run_id)
    previous = target.current()
    if done is not None:
        return LoadResult(target.name, "append", 0, 0, done.rows or 0, done.mark,
                          version=done.version, load_id=load_id)
    mark_type = _mark_type(rows, cursor)
    layout = target.layout(previous)
    if not keys:
        observed, obs = _observe(with_load_id(rows, load_id), target.name, cursor)
        folder, entries = _write_rows(target, observed, layout)
        metrics = _observed(obs, rows, cursor)
        _check(metrics, target.name)
        metrics["rows"] = _written_rows(target, folder, observed.schema)
        return _publish_append(target, previous, folder, entries, metrics, metrics["rows"],
                               rows if load_id is None else with_load_id(rows, load_id),
                               mark_type, move_mark, run_id, load_id)

    staged = stage(target, rows, keys, cursor, cursor, run_id, scratch,
                    buckets=layout.count if layout is not None else None)
    metrics, staging = staged.metrics, staged.path
    if metrics["rows"] == 0:
        discard(target, staging)
        return _unchanged(target, previous, "append", load_id)
    if previous is None and load_id is None:
        added = metrics["written"]
        data, _ = _adopt(target, staged, keys)
        result = _publish_append(target, None, data[0], None, metrics, added, staged.rows,
                                 mark_type, move_mark, run_id, load_id)
        discard(target, staging)
        return result
    if previous is not None:
        if layout is not None:
            stored = target.read_entries([e for b in sorted(staged.touched)
                                          for e in layout.entries.get(b, ())], previous.schema)
        else:
            stored = target.read(previous)
        if insert_only and cursor and previous.mark is not None and cursor in stored.columns:
            stored = stored.filter(F.col(cursor) >= typed_lit(min(metrics["least"], previous.mark),
                                                              stored.schema[cursor].dataType))
        new_rows = append_new_keys(stored, staged.rows, keys)
    else:
        new_rows = staged.rows
    new_rows = with_load_id(new_rows, load_id)
    folder, entries = _write_rows(target, new_rows, layout)
    added = _written_rows(target, folder, new_rows.schema)
    result = _publish_append(target, previous, folder, entries, metrics, added, new_rows,
                             mark_type, move_mark, run_id, load_id)
    discard(target, staging)
    return result


def _publish_append(target, previous, folder, entries, metrics, written, rows, mark_type,
                    move_mark, run_id, load_id) -> LoadResult:
    layout = target.layout(previous)
    extra = None
    if layout is not None:
        merged_entries = dict(layout.entries)
        for b, e in entries.items():
            merged_entries[b] = merged_entries.get(b, ()) + (e,)
        layout = BucketLayout(layout.count, layout.keys, merged_entries)
        data, extra = layout.data(), {"buckets": layout.to_json()}
    else:
        data = (list(previous.data) if previous else []) + [folder]
    schema = rows.schema
    if previous is not None:
        check_evolution(previous.schema, schema)
        names = {f.name for f in schema.fields}
        schema = T.StructType(list(schema.fields)
                              + [f for f in previous.schema.fields if f.name not in names])
    mark = previous.mark if previous else None
    if move_mark and metrics.get("mark") is not None:
        mark = metrics["mark"] if mark is None else max(mark, metrics["mark"])
    in_target = (previous.rows or 0) + written if previous else written
    commit = target.publish(data, schema, mark=mark,
                            mark_type=mark_type or (previous.mark_type if previous else None),
                            rows=in_target, mode="append", run_id=run_id, extra=extra)
    return LoadResult(target.name, "append", metrics["rows"], written, in_target,
                      commit.mark, version=commit.version, load_id=load_id)


@dataclass
class _Staged:
    """A batch staged for a keyed load."""

    rows: DataFrame            # newest row per key, without the bucket column
    metrics: dict              # rows read and written, greatest and least cursor
    path: str                  # staging folder
    buckets: int | None        # bucket count the newest rows are laid out in
    touched: set[int] | None   # buckets holding staged rows (bucketed only)


def stage(target: StoredTable, rows: DataFrame, keys, cursor, tiebreak, run_id, scratch,
           buckets=None) -> _Staged:
    """Write the batch's newest row per key as a table, and what the whole batch held.

    The source is read once and each key's row is written once.  The rows read, null
    cursors and the least cursor are counted per key along with its newest row, and
    summed up by the tasks that write; Spark counts each of those once, however often
    one is run again.  A null key or cursor is an error.  With ``buckets`` the rows are
    written in hash buckets, so the buckets a merge touches are known from the folders,
    and a first load can adopt them as they are.
    """
    run = re.sub(r"[^A-Za-z0-9_.-]", "_", run_id or "run")
    staging = f"{scratch or target.path + '/_staging'}/{run}-{uuid.uuid4().hex[:12]}"
    order = [c for c in (cursor, tiebreak) if c] or list(keys)
    value = cursor_value(rows, cursor) if cursor else F.lit(None)
    facts = [F.count(F.lit(1)).alias("__read"), F.min(value).alias("__least"),
             F.count_if(F.col(cursor).isNull() if cursor else F.lit(False)).alias("__null_cursors")]
    latest = latest_per_key(rows, keys, order, facts)
    if buckets:
        latest = by_bucket(latest, keys, buckets)
    obs = Observation(f"{target.name}-{uuid.uuid4().hex[:8]}")
    latest = latest.observe(
        obs, F.count(F.lit(1)).alias("written"), F.sum("__read").alias("rows"), F.max(value).alias("mark"),
        F.min("__least").alias("least"), F.sum("__null_cursors").alias("null_cursor"),
        F.sum(F.when(_key_nulls(keys), F.col("__read"))).alias("null_key")).drop("__read", "__least", "__null_cursors")
    writer = latest.write.mode("errorifexists")
    (writer.partitionBy(BUCKET_COLUMN) if buckets else writer).parquet(f"{staging}/latest")
    metrics = _observed(obs, rows, cursor)
    metrics |= {name: metrics.get(name) or 0 for name in ("rows", "written")}
    _check(metrics, target.name)
    touched = None
    if buckets:
        prefix = f"{BUCKET_COLUMN}="
        touched = {int(name[len(prefix):]) for name, is_dir
                   in list_children(target.spark, f"{staging}/latest")
                   if is_dir and name.startswith(prefix)}
    staged = target.spark.read.schema(rows.schema).parquet(f"{staging}/latest")
    if buckets:
        staged = staged.drop(BUCKET_COLUMN)
    return _Staged(staged, metrics, staging, buckets, touched)


def _adopt(target: StoredTable, staged: _Staged, keys) -> tuple[list[str], dict | None]:
    """Make the staged newest rows the table's first version as they are.

    The staged folder is renamed into the table's data (no rows are copied);
    returns the data entries and the commit's extra fields.
    """
    folder = target.adopt(f"{staged.path}/latest")
    if not staged.buckets:
        return [folder], None
    prefix = f"{BUCKET_COLUMN}="
    entries = {int(name[len(prefix):]): (f"{folder}/{name}",) for name, is_dir
               in list_children(target.spark, f"{target.path}/data/{folder}")
               if is_dir and name.startswith(prefix)}
    layout = BucketLayout(staged.buckets, tuple(keys), entries)
    return layout.data(), {"buckets": layout.to_json()}


def discard(target: StoredTable, staging: str) -> None:
    """Remove a staging folder this load created."""
    fs, jpath = hadoop_fs(target.spark, staging)
    fs.delete(jpath, True)


def _unchanged(target: StoredTable, previous, mode: str, load_id) -> LoadResult:
    rows = (previous.rows or 0) if previous else 0
    return LoadResult(target.name, mode, 0, 0, rows, previous.mark if previous else None,
                      version=previous.version if previous else None, load_id=load_id)


def merge_load(target: StoredTable, rows: DataFrame, keys: Sequence[str], cursor: str | None,
               tiebreak: str | None = None, load_id: str | None = None,
               run_id: str | None = None, move_mark: bool = True,
               on_staged: Callable[[DataFrame], None] | None = None,
               scratch: str | None = None, buckets: int | None = None,
               type_columns: Mapping[str, Mapping[str, str]] | None = None) -> LoadResult:
    """Upsert ``rows`` into the target by key; the batch's newest row per key wins.

    A batch row replaces the stored row whole (nulls included) or is inserted;
    other stored rows stay.  The new mark is the batch's greatest cursor
    (``move_mark=False`` keeps the stored one, as backfills need).  An empty
    batch changes nothing; a null key or cursor fails before anything changes.

    With ``buckets`` the target is kept in that many hash buckets of the key:
    only the buckets the batch
    touches are read and rewritten, the others are carried over to the new
    version as they are.  Without it (or when the layout changes) the whole
    target is rewritten.

    A column that changes its type is an error, unless ``type_columns`` is given, as
    ``separate_types`` takes it; an empty mapping lets it name the new columns itself.
    """
    if not keys:
        raise ValueError(f"{target.name}: a merge needs key columns")
    done = _already_published(target, run_id)
    if done is not None:
        return LoadResult(target.name, "merge", 0, 0, done.rows or 0, done.mark,
                          version=done.version, load_id=load_id)
    previous = target.current()
    if type_columns is not None:
        rows = separate_types(rows, previous.schema if previous else None, type_columns)
    staged = stage(target, rows, keys, cursor, tiebreak, run_id, scratch,
                    buckets=buckets)
    metrics, staging = staged.metrics, staged.path
    if on_staged is not None:
        on_staged(staged.rows)
    if metrics["rows"] == 0:
        discard(target, staging)
        return _unchanged(target, previous, "merge", load_id)
    written = metrics["written"]
    mark = previous.mark if previous else None
    if move_mark and cursor:
        mark = metrics["mark"]
    if previous is None and load_id is None:
        merged = staged.rows
        data, extra = _adopt(target, staged, keys)
        in_target = written
    else:
        batch = with_load_id(staged.rows, load_id)
        data, extra, merged, in_target = rewrite_merged(
            target, previous, batch, keys, staged.buckets,
            lambda stored, new: upsert(stored, new, keys), touched=staged.touched)
    commit = target.publish(data, merged.schema, mark=mark, mark_type=_mark_type(rows, cursor),
                            rows=in_target, mode="merge", run_id=run_id, extra=extra)
    discard(target, staging)
    return LoadResult(target.name, "merge", metrics["rows"], written, in_target, commit.mark,
                      version=commit.version, load_id=load_id)


def rewrite_merged(target: StoredTable, previous, batch: DataFrame, keys: Sequence[str],
                   buckets: int | None, combine, touched: set[int] | None = None
                   ) -> tuple[list[str], dict | None, DataFrame, int]:
    """Write the next version's data for a merge; nothing is published yet.

    ``combine(stored, batch)`` gives the merged rows of the stored rows it is
    handed.  On a table kept in ``buckets`` hash buckets of ``keys`` only the
    buckets the batch touches are read, combined and rewritten; the folders of
    the other buckets are carried over.  Otherwise the whole table is
    combined and rewritten (in buckets when ``buckets`` is given).  Returns
    the data entries, the commit's extra fields, the merged frame (for its
    schema) and the row count of the new version.  ``touched`` may name the
    batch's buckets when they are already known.
    """
    before = (previous.rows or 0) if previous is not None else 0
    layout = target.layout(previous)
    reuse = bool(buckets) and layout is not None and layout.count == buckets \
        and tuple(layout.keys) == tuple(keys)
    if reuse:
        if touched is None:
            touched = {0} if buckets == 1 else set(_touched_buckets(batch, keys, buckets))
        affected = target.read_entries([e for b in sorted(touched)
                                        for e in layout.entries.get(b, ())], previous.schema)
        merged = combine(affected, batch)
        replaced = before if set(layout.entries) <= touched else affected.count()
    else:
        merged = combine(target.read(previous), batch) if previous is not None else batch
        replaced = before
    folder, entries = _write_rows(target, merged, None, keys, buckets)
    in_target = before - replaced + _written_rows(target, folder, merged.schema)
    if entries is None:
        return [folder], None, merged, in_target
    kept = {b: e for b, e in layout.entries.items() if b not in touched} if reuse else {}
    layout = BucketLayout(buckets, tuple(keys), {**kept, **{b: (e,) for b, e in entries.items()}})
    return layout.data(), {"buckets": layout.to_json()}, merged, in_target


def range_batch(source: DataFrame, cursor: str, start, end) -> DataFrame:
    """Rows with ``start <= cursor < end``: a bounded backfill window."""
    return source.filter(in_window(source, cursor, start, end))
