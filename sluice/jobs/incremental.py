"""Incremental load jobs over the change logs of ``contents`` and ``content_attributes``.

The source tables are rebuilt from their change logs as they stood at given
instants (``snapshot_as_of``), so one change log yields the source at each run
of a multi-run scenario.  Runs load into a fresh dataset under the session's
shared folder; each job returns the target (or batch) it produced.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sluice.jobs.literals import local_ts, utc_ts
from sluice.operators import loads, quality
from sluice.operators.latest import arrived_before, snapshot_as_of
from sluice.operators.reconcile import reconcile
from sluice.plans.policy import CONTENT_BUCKETS
from sluice.session import scratch_dir
from sluice.sinks.store import Dataset, StoredTable
from sluice.sources.tables import ParquetSource

#: Default run instants of the two-run scenarios.
RUN_1 = dt.datetime(2024, 1, 1)
RUN_2 = dt.datetime(2025, 1, 1)
#: Default instants of the multi-run scenarios (the last one follows every arrival).
RUN_SERIES = (dt.datetime(2023, 1, 1), dt.datetime(2023, 7, 1), dt.datetime(2024, 1, 1),
              dt.datetime(2024, 7, 1), dt.datetime(2025, 1, 1), dt.datetime(2026, 6, 1))
#: Default backfill window below the mark: late changes arrive up to about 45 days late.
LATE_WINDOW = dt.timedelta(days=60)

CONTENTS = {"keys": ["content_id"], "cursor": "updated_at", "tiebreak": "change_seq"}
ATTRIBUTES = {"keys": ["content_id", "attr_name"], "cursor": "updated_at",
              "tiebreak": "attr_change_id"}


def _dataset(spark: SparkSession, job: str) -> Dataset:
    return Dataset(spark, scratch_dir(spark, job), "store")


def contents_at(source: ParquetSource, instant) -> DataFrame:
    """The contents table as of ``instant``, from its change log."""
    return snapshot_as_of(source.read("content_changes"), instant, **CONTENTS)


def attributes_at(source: ParquetSource, instant) -> DataFrame:
    """The content_attributes table as of ``instant``, from its change log."""
    return snapshot_as_of(source.read("content_attribute_changes"), instant, **ATTRIBUTES)


def _merge_run(target: StoredTable, rows: DataFrame, spec: dict, **kw) -> loads.LoadResult:
    batch = loads.cursor_batch(rows, spec["cursor"], target.mark())
    return loads.merge_load(target, batch, spec["keys"], spec["cursor"], spec["tiebreak"],
                            buckets=CONTENT_BUCKETS, **kw)


def contents_as_of(spark: SparkSession, source_dir: str, at=RUN_2) -> DataFrame:
    """Rebuild the contents table as it stood at ``at``."""
    return contents_at(ParquetSource(spark, source_dir), at)


def attributes_as_of(spark: SparkSession, source_dir: str, at=RUN_2) -> DataFrame:
    """Rebuild the content_attributes table as it stood at ``at``."""
    return attributes_at(ParquetSource(spark, source_dir), at)


def incremental_scan(spark: SparkSession, source_dir: str, t1=RUN_1, t2=RUN_2) -> DataFrame:
    """Run 2's batch: rows of contents at ``t2`` changed at or after run 1's mark."""
    source = ParquetSource(spark, source_dir)
    target = _dataset(spark, "incremental_scan").table("contents")
    _merge_run(target, contents_at(source, t1), CONTENTS)
    return loads.cursor_batch(contents_at(source, t2), "updated_at", target.mark())


def incremental_merge(spark: SparkSession, source_dir: str, t1=RUN_1, t2=RUN_2) -> DataFrame:
    """Target after two incremental merge runs of contents."""
    source = ParquetSource(spark, source_dir)
    target = _dataset(spark, "incremental_merge").table("contents")
    for instant in (t1, t2):
        _merge_run(target, contents_at(source, instant), CONTENTS)
    return target.read()


def incremental_merge_runs(spark: SparkSession, source_dir: str,
                           instants: Sequence = RUN_SERIES) -> DataFrame:
    """Target after incremental merge runs of contents at each instant in turn."""
    source = ParquetSource(spark, source_dir)
    target = _dataset(spark, "incremental_merge_runs").table("contents")
    for instant in instants:
        _merge_run(target, contents_at(source, instant), CONTENTS)
    return target.read()


def attributes_incremental_merge(spark: SparkSession, source_dir: str, t1=RUN_1,
                                 t2=RUN_2) -> DataFrame:
    """Target after two incremental merge runs of content_attributes (two-column key)."""
    source = ParquetSource(spark, source_dir)
    target = _dataset(spark, "attributes_incremental_merge").table("content_attributes")
    for instant in (t1, t2):
        _merge_run(target, attributes_at(source, instant), ATTRIBUTES)
    return target.read()


def merge_replay(spark: SparkSession, source_dir: str, t1=RUN_1, t2=RUN_2) -> DataFrame:
    """Target after runs at t1, t2 and a replay of t2; the replay must change nothing."""
    source = ParquetSource(spark, source_dir)
    target = _dataset(spark, "merge_replay").table("contents")
    _merge_run(target, contents_at(source, t1), CONTENTS)
    _merge_run(target, contents_at(source, t2), CONTENTS)
    mark = target.mark()
    _merge_run(target, contents_at(source, t2), CONTENTS)
    if target.mark() != mark:
        raise AssertionError("replaying a merge moved the mark")
    return target.read()


def restart_after_stop(spark: SparkSession, source_dir: str, t1=RUN_1, t2=RUN_2) -> DataFrame:
    """Run 2 stops after staging its batch; readers keep run 1; the restart finishes."""
    source = ParquetSource(spark, source_dir)
    target = _dataset(spark, "restart_after_stop").table("contents")
    _merge_run(target, contents_at(source, t1), CONTENTS)
    before = target.current()

    def stop(_staged: DataFrame) -> None:
        raise loads.StopRun("stopped before publishing")

    run_id = f"run2-{uuid.uuid4().hex[:8]}"
    try:
        _merge_run(target, contents_at(source, t2), CONTENTS, run_id=run_id, on_staged=stop)
    except loads.StopRun:
        pass
    after = target.current()
    if after.version != before.version or after.mark != before.mark:
        raise AssertionError("a stopped run changed the published target")
    _merge_run(target, contents_at(source, t2), CONTENTS, run_id=run_id)
    return target.read()


def full_refresh(spark: SparkSession, source_dir: str, t1=RUN_1, t2=RUN_2) -> DataFrame:
    """Incremental run at t1, then a forced full reload at t2 that resets the mark."""
    source = ParquetSource(spark, source_dir)
    target = _dataset(spark, "full_refresh").table("contents")
    _merge_run(target, contents_at(source, t1), CONTENTS)
    loads.replace_load(target, contents_at(source, t2), cursor="updated_at",
                       keys=CONTENTS["keys"], buckets=CONTENT_BUCKETS)
    return target.read()


def late_row_recovery(spark: SparkSession, source_dir: str, t1=RUN_1, t2=RUN_2,
                      window: dt.timedelta = LATE_WINDOW) -> DataFrame:
    """Incremental runs at t1 and t2, then a backfill of [m1 - window, m1) that keeps the mark."""
    source = ParquetSource(spark, source_dir)
    target = _dataset(spark, "late_row_recovery").table("contents")
    _merge_run(target, contents_at(source, t1), CONTENTS)
    m1 = target.mark()
    _merge_run(target, contents_at(source, t2), CONTENTS)
    m2 = target.mark()
    if m1 is not None:
        window_rows = loads.range_batch(contents_at(source, t2), "updated_at", m1 - window, m1)
        loads.merge_load(target, window_rows, CONTENTS["keys"], "updated_at", "change_seq",
                         move_mark=False, buckets=CONTENT_BUCKETS)
    if target.mark() != m2:
        raise AssertionError("a backfill moved the mark")
    return target.read()


def incremental_vs_full_reconcile(spark: SparkSession, source_dir: str, t1=RUN_1,
                                  t2=RUN_2) -> DataFrame:
    """Keys where the incrementally merged target differs from contents at t2."""
    target = incremental_merge(spark, source_dir, t1, t2)
    return reconcile(target, contents_at(ParquetSource(spark, source_dir), t2), ["content_id"])


def _append_run(target: StoredTable, rows: DataFrame, keys, cursor, **kw) -> loads.LoadResult:
    batch = loads.cursor_batch(rows, cursor, target.mark())
    return loads.append_load(target, batch, keys=keys, cursor=cursor, **kw)


def incremental_append(spark: SparkSession, source_dir: str, t1=RUN_1, t2=RUN_2) -> DataFrame:
    """Change log appended at t1 and t2, each change_seq stored once."""
    return incremental_append_runs(spark, source_dir, (t1, t2))


def incremental_append_runs(spark: SparkSession, source_dir: str,
                            instants: Sequence = RUN_SERIES) -> DataFrame:
    """Change log appended incrementally at each instant in turn."""
    source = ParquetSource(spark, source_dir)
    changes = source.read("content_changes")
    target = _dataset(spark, "incremental_append").table("content_changes")
    for instant in instants:
        _append_run(target, arrived_before(changes, instant), ["change_seq"], "updated_at")
    return target.read()


def genome_incremental_append(spark: SparkSession, source_dir: str, t1=RUN_1,
                              t2=RUN_2) -> DataFrame:
    """Genomes created before t1, then before t2, appended once each by upid."""
    source = ParquetSource(spark, source_dir)
    genome = source.read("genome")
    target = _dataset(spark, "genome_incremental_append").table("genome")
    for instant in (t1, t2):
        created_before = loads.range_batch(genome, "created", None, instant)
        _append_run(target, created_before, ["upid"], "created")
    return target.read()


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late each change log's rows arrive, and the backfill window that covers them."""
    source = ParquetSource(spark, source_dir)
    return quality.late_arrival_profile(source.read("content_changes"), "content_changes") \
        .unionByName(quality.late_arrival_profile(source.read("content_attribute_changes"),
                                                  "content_attribute_changes"))


BACKFILL_START = dt.datetime(2023, 1, 1)
BACKFILL_END = dt.datetime(2024, 1, 1)


def range_backfill(spark: SparkSession, source_dir: str, start=BACKFILL_START,
                   end=BACKFILL_END) -> DataFrame:
    """Family rows with start <= updated < end merged in, the saved mark untouched."""
    source = ParquetSource(spark, source_dir)
    target = _dataset(spark, "range_backfill").table("family")
    rows = loads.range_batch(source.read("family"), "updated", start, end)
    loads.merge_load(target, rows, ["rfam_acc"], "updated", move_mark=False)
    if target.mark() is not None:
        raise AssertionError("a backfill set the mark")
    return target.read() if target.exists() else rows.limit(0)


# Reference statements for DuckDB over the same tables.  Each multi-run
# scenario is spelled out as one statement: run i's batch, mark and target
# follow from run i-1's, exactly as the loads above compute them.

def _snapshot_sql(table: str, instant, keys: str, tiebreak: str) -> str:
    return (f"SELECT {keys}, * EXCLUDE ({keys}, arrived_at) FROM {table} "
            f"WHERE arrived_at < {utc_ts(instant)} "
            f"QUALIFY row_number() OVER (PARTITION BY {keys} "
            f"ORDER BY updated_at DESC, {tiebreak} DESC) = 1")


def _contents_sql(instant) -> str:
    return _snapshot_sql("content_changes", instant, "content_id", "change_seq")


def _attributes_sql(instant) -> str:
    return _snapshot_sql("content_attribute_changes", instant, "content_id, attr_name",
                         "attr_change_id")


_NO_MARK = "TIMESTAMP '0001-01-01 00:00:00'"


def _merge_runs_sql(snapshots: list[str], keys: str) -> str:
    """Target after merge runs over the given per-run source statements."""
    ctes = [f"t0 AS (SELECT * FROM ({snapshots[0]}) WHERE false)", f"m0 AS (SELECT {_NO_MARK} AS m)"]
    for i, snap in enumerate(snapshots, start=1):
        ctes.append(f"b{i} AS (SELECT * FROM ({snap}) WHERE updated_at >= (SELECT m FROM m{i - 1}))")
        ctes.append(f"m{i} AS (SELECT COALESCE(MAX(updated_at), (SELECT m FROM m{i - 1})) AS m FROM b{i})")
        ctes.append(f"t{i} AS (SELECT * FROM t{i - 1} WHERE ({keys}) NOT IN (SELECT ({keys}) FROM b{i}) "
                    f"UNION ALL BY NAME SELECT * FROM b{i})")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM t{len(snapshots)}"


def _append_runs_sql(instants) -> str:
    ctes = ["t0 AS (SELECT * FROM content_changes WHERE false)", f"m0 AS (SELECT {_NO_MARK} AS m)"]
    for i, instant in enumerate(instants, start=1):
        ctes.append(f"b{i} AS (SELECT * FROM content_changes WHERE arrived_at < {utc_ts(instant)} "
                    f"AND updated_at >= (SELECT m FROM m{i - 1}))")
        ctes.append(f"m{i} AS (SELECT COALESCE(MAX(updated_at), (SELECT m FROM m{i - 1})) AS m FROM b{i})")
        ctes.append(f"t{i} AS (SELECT * FROM t{i - 1} UNION ALL SELECT * FROM b{i} "
                    f"WHERE change_seq NOT IN (SELECT change_seq FROM t{i - 1}) "
                    f"QUALIFY row_number() OVER (PARTITION BY change_seq) = 1)")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM t{len(instants)}"


CONTENTS_AS_OF_SQL = _contents_sql(RUN_2)
ATTRIBUTES_AS_OF_SQL = _attributes_sql(RUN_2)

INCREMENTAL_SCAN_SQL = f"""
WITH s1 AS ({_contents_sql(RUN_1)}), s2 AS ({_contents_sql(RUN_2)})
SELECT * FROM s2
WHERE updated_at >= COALESCE((SELECT MAX(updated_at) FROM s1), {_NO_MARK})
"""

INCREMENTAL_MERGE_SQL = _merge_runs_sql([_contents_sql(RUN_1), _contents_sql(RUN_2)], "content_id")
MERGE_REPLAY_SQL = INCREMENTAL_MERGE_SQL
RESTART_AFTER_STOP_SQL = INCREMENTAL_MERGE_SQL
INCREMENTAL_MERGE_RUNS_SQL = _merge_runs_sql([_contents_sql(t) for t in RUN_SERIES], "content_id")
ATTRIBUTES_INCREMENTAL_MERGE_SQL = _merge_runs_sql(
    [_attributes_sql(RUN_1), _attributes_sql(RUN_2)], "content_id, attr_name")

FULL_REFRESH_SQL = _contents_sql(RUN_2)

LATE_ROW_RECOVERY_SQL = f"""
WITH merged AS ({INCREMENTAL_MERGE_SQL}),
m1 AS (SELECT MAX(updated_at) AS m FROM ({_contents_sql(RUN_1)})),
w AS (SELECT * FROM ({_contents_sql(RUN_2)})
      WHERE updated_at >= (SELECT m FROM m1) - INTERVAL {LATE_WINDOW.days} DAY
        AND updated_at < (SELECT m FROM m1))
SELECT * FROM merged WHERE content_id NOT IN (SELECT content_id FROM w)
UNION ALL BY NAME SELECT * FROM w
"""

INCREMENTAL_VS_FULL_RECONCILE_SQL = f"""
WITH t AS ({INCREMENTAL_MERGE_SQL}), s AS ({_contents_sql(RUN_2)})
SELECT COALESCE(t.content_id, s.content_id) AS content_id,
       CASE WHEN t.content_id IS NULL THEN 'missing'
            WHEN s.content_id IS NULL THEN 'extra'
            ELSE 'stale' END AS issue
FROM t FULL OUTER JOIN s ON t.content_id = s.content_id
WHERE t.content_id IS NULL OR s.content_id IS NULL
   OR (t.change_seq, t.account_id, t.title, t.status, t.feature_id, t.score, t.tags, t.updated_at)
      IS DISTINCT FROM
      (s.change_seq, s.account_id, s.title, s.status, s.feature_id, s.score, s.tags, s.updated_at)
"""

INCREMENTAL_APPEND_SQL = _append_runs_sql((RUN_1, RUN_2))
INCREMENTAL_APPEND_RUNS_SQL = _append_runs_sql(RUN_SERIES)

GENOME_INCREMENTAL_APPEND_SQL = f"SELECT * FROM genome WHERE created < {local_ts(RUN_2)}"

LATE_ARRIVAL_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE late_days > 1.0) AS late_rows,
       MAX(late_days) AS max_late_days, CAST(CEIL(GREATEST(MAX(late_days), 0.0)) AS INTEGER) AS backfill_days
FROM (SELECT (epoch_us(arrived_at) - epoch_us(CAST(updated_at AS TIMESTAMPTZ))) / 86400000000.0
             AS late_days FROM {t})""" for t in ("content_changes", "content_attribute_changes"))

RANGE_BACKFILL_SQL = (f"SELECT * FROM family WHERE updated >= {local_ts(BACKFILL_START)} "
                      f"AND updated < {local_ts(BACKFILL_END)}")
