"""Write modes and incremental loads against the table store, on built rows."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from sluice.operators import loads
from sluice.sinks.store import Dataset
from tests.conftest import rows_of

SCHEMA = "id bigint, name string, score double, tags array<string>, ts timestamp_ntz, seq bigint"
D = dt.datetime(2024, 1, 1)


def _day(n):
    return D + dt.timedelta(days=n)


def _rows(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


def _table(spark, workdir, name="t"):
    return Dataset(spark, workdir, "ds").table(name)


def _all(table):
    return sorted(table.read().collect())


def test_replace_is_atomic_and_keeps_old_version_on_failure(spark, workdir):
    t = _table(spark, workdir)
    loads.replace_load(t, _rows(spark, [(1, "a", 1.0, ["x"], _day(1), 1)]))
    before = _all(t)
    bad = _rows(spark, [(2, "b", 2.0, None, _day(2), 2)]).selectExpr(
        "id", "name", "score", "tags", "ts", "seq", "assert_true(id < 0) AS boom")
    with pytest.raises(Exception):
        loads.replace_load(t, bad)
    assert _all(t) == before
    loads.replace_load(t, _rows(spark, [(3, "c", None, [], _day(3), 3)]))
    assert [r["id"] for r in _all(t)] == [3]


def test_plain_append_keeps_repeats(spark, workdir):
    t = _table(spark, workdir)
    rows = [(1, "a", 1.0, None, _day(1), 1), (1, "a", 1.0, None, _day(1), 1)]
    loads.append_load(t, _rows(spark, rows))
    loads.append_load(t, _rows(spark, rows[:1]))
    assert len(_all(t)) == 3


def test_merge_batch_row_replaces_whole_row_and_mark_moves(spark, workdir):
    t = _table(spark, workdir)
    loads.merge_load(t, _rows(spark, [(1, "a", 1.0, ["x"], _day(1), 1),
                                      (2, "b", 2.0, ["y"], _day(2), 2)]), ["id"], "ts", "seq")
    assert t.mark() == _day(2)
    batch = loads.cursor_batch(_rows(spark, [(2, None, None, None, _day(3), 5),
                                             (2, "older", 9.0, None, _day(3), 4),
                                             (3, "c", float("nan"), [None], _day(4), 6),
                                             (1, "late", 0.0, None, _day(0), 7)]), "ts", t.mark())
    result = loads.merge_load(t, batch, ["id"], "ts", "seq")
    got = {r["id"]: r for r in t.read().collect()}
    assert got[2]["name"] is None and got[2]["seq"] == 5
    assert got[1]["name"] == "a"
    assert got[3]["tags"] == [None]
    assert t.mark() == _day(4)
    assert (result.rows_read, result.rows_written, result.rows_in_target) == (3, 2, 3)


def test_replay_changes_nothing(spark, workdir):
    t = _table(spark, workdir)
    rows = _rows(spark, [(1, "a", 1.0, None, _day(1), 1), (2, "b", 2.0, None, _day(2), 2)])
    loads.merge_load(t, rows, ["id"], "ts", "seq")
    first, mark = _all(t), t.mark()
    loads.merge_load(t, loads.cursor_batch(rows, "ts", t.mark()), ["id"], "ts", "seq")
    assert _all(t) == first and t.mark() == mark


def test_null_key_or_cursor_fails_before_any_change(spark, workdir):
    t = _table(spark, workdir)
    loads.merge_load(t, _rows(spark, [(1, "a", 1.0, None, _day(1), 1)]), ["id"], "ts", "seq")
    version = t.current().version
    for bad in ([(None, "n", 1.0, None, _day(5), 9)], [(4, "n", 1.0, None, None, 9)]):
        with pytest.raises(ValueError):
            loads.merge_load(t, _rows(spark, bad), ["id"], "ts", "seq")
        assert t.current().version == version and t.mark() == _day(1)


def test_empty_batch_changes_nothing(spark, workdir):
    t = _table(spark, workdir)
    loads.merge_load(t, _rows(spark, [(1, "a", 1.0, None, _day(1), 1)]), ["id"], "ts", "seq")
    version = t.current().version
    loads.merge_load(t, _rows(spark, []), ["id"], "ts", "seq")
    assert t.current().version == version and t.mark() == _day(1)


def test_merge_without_key_is_rejected(spark, workdir):
    with pytest.raises(ValueError):
        loads.merge_load(_table(spark, workdir), _rows(spark, []), [], "ts")


def test_schema_evolution_adds_columns_and_rejects_type_changes(spark, workdir):
    t = _table(spark, workdir)
    loads.merge_load(t, _rows(spark, [(1, "a", 1.0, None, _day(1), 1)]).drop("tags"),
                     ["id"], "ts", "seq")
    loads.merge_load(t, _rows(spark, [(2, "b", 2.0, ["t"], _day(2), 2)]), ["id"], "ts", "seq")
    assert t.read().columns == ["id", "name", "score", "tags", "ts", "seq"]
    got = {r["id"]: r["tags"] for r in t.read().collect()}
    assert got == {1: None, 2: ["t"]}
    version = t.current().version
    changed = _rows(spark, [(3, "c", 3.0, None, _day(3), 3)]).selectExpr(
        "id", "name", "CAST(score AS string) AS score", "tags", "ts", "seq")
    with pytest.raises(TypeError):
        loads.merge_load(t, changed, ["id"], "ts", "seq")
    assert t.current().version == version


def test_stopped_run_leaves_previous_version_and_restart_completes(spark, workdir):
    t = _table(spark, workdir)
    loads.merge_load(t, _rows(spark, [(1, "a", 1.0, None, _day(1), 1)]), ["id"], "ts", "seq")
    before = (t.current().version, t.mark(), _all(t))
    batch = _rows(spark, [(1, "b", 2.0, None, _day(2), 2), (2, "c", 3.0, None, _day(3), 3)])

    def stop(_):
        raise loads.StopRun("stop")

    with pytest.raises(loads.StopRun):
        loads.merge_load(t, batch, ["id"], "ts", "seq", run_id="r2", on_staged=stop)
    assert (t.current().version, t.mark(), _all(t)) == before
    loads.merge_load(t, batch, ["id"], "ts", "seq", run_id="r2")
    assert {r["id"]: r["name"] for r in t.read().collect()} == {1: "b", 2: "c"}
    loads.merge_load(t, batch, ["id"], "ts", "seq", run_id="r2")
    assert t.current().version == before[0] + 1


def test_keyed_append_adds_each_key_once_and_retry_adds_nothing(spark, workdir):
    t = _table(spark, workdir)
    rows = _rows(spark, [(1, "a", 1.0, None, _day(1), 1), (1, "a", 1.0, None, _day(1), 1),
                         (2, "b", 2.0, None, _day(2), 2)])
    loads.append_load(t, rows, keys=["id"], cursor="ts", run_id="a1")
    loads.append_load(t, rows, keys=["id"], cursor="ts", run_id="a1")
    assert sorted(r["id"] for r in t.read().collect()) == [1, 2]
    again = loads.cursor_batch(rows, "ts", t.mark())
    result = loads.append_load(t, again, keys=["id"], cursor="ts")
    assert result.rows_written == 0 and result.rows_read == 1
    assert sorted(r["id"] for r in t.read().collect()) == [1, 2]


def test_range_backfill_leaves_mark(spark, workdir):
    t = _table(spark, workdir)
    rows = _rows(spark, [(i, f"n{i}", 1.0, None, _day(i), i) for i in range(10)])
    loads.merge_load(t, loads.range_batch(rows, "ts", _day(5), None), ["id"], "ts", "seq")
    assert t.mark() == _day(9)
    loads.merge_load(t, loads.range_batch(rows, "ts", _day(2), _day(5)), ["id"], "ts", "seq",
                     move_mark=False)
    assert t.mark() == _day(9)
    assert sorted(r["id"] for r in t.read().collect()) == list(range(2, 10))


def test_full_refresh_resets_mark_and_removes_gone_rows(spark, workdir):
    t = _table(spark, workdir)
    loads.merge_load(t, _rows(spark, [(1, "a", 1.0, None, _day(9), 1)]), ["id"], "ts", "seq")
    loads.replace_load(t, _rows(spark, [(2, "b", 1.0, None, _day(3), 2)]), cursor="ts")
    assert t.mark() == _day(3)
    assert [r["id"] for r in t.read().collect()] == [2]


def test_load_ids_tag_each_load(spark, workdir):
    t = _table(spark, workdir)
    loads.append_load(t, _rows(spark, [(1, "a", 1.0, None, _day(1), 1)]), load_id="L1")
    loads.append_load(t, _rows(spark, [(2, "b", 1.0, None, _day(2), 2)]), load_id="L2")
    assert sorted((r["id"], r["_load_id"]) for r in t.read().collect()) == [(1, "L1"), (2, "L2")]
    assert t.read().columns[-1] == "_load_id"


def test_catalog_registration_reads_by_name(spark, workdir):
    ds = Dataset(spark, workdir, "catalog_test")
    loads.replace_load(ds.table("accounts"), _rows(spark, [(1, "a", 1.0, None, _day(1), 1)]))
    name = ds.register("accounts")
    assert spark.table(name).count() == 1
    loads.replace_load(ds.table("accounts"), _rows(spark, [(2, "b", 1.0, None, _day(1), 2),
                                                           (3, "c", 1.0, None, _day(1), 3)]))
    ds.register("accounts")
    assert sorted(r["id"] for r in spark.table(name).collect()) == [2, 3]


def _bucketed_rows(spark, n, day, tag):
    return _rows(spark, [(i, f"{tag}{i}", float(i), [tag], _day(day), day * 1000 + i)
                         for i in range(n)])


def test_bucketed_merge_rewrites_only_touched_buckets(spark, workdir):
    plain = _table(spark, workdir, "plain")
    bucketed = _table(spark, workdir, "bucketed")
    first = _bucketed_rows(spark, 200, 1, "a")
    loads.merge_load(plain, first, ["id"], "ts", "seq")
    loads.merge_load(bucketed, first, ["id"], "ts", "seq", buckets=16)
    layout = bucketed.layout(bucketed.current())
    assert layout.count == 16 and len(layout.entries) == 16
    batch = _rows(spark, [(3, None, None, None, _day(2), 9003), (500, "new", 1.0, [], _day(2), 9500)])
    loads.merge_load(plain, batch, ["id"], "ts", "seq")
    result = loads.merge_load(bucketed, batch, ["id"], "ts", "seq", buckets=16)
    after = bucketed.layout(bucketed.current())
    changed = {b for b in after.entries if after.entries[b] != layout.entries.get(b)}
    assert 1 <= len(changed) <= 2
    assert _all(bucketed) == _all(plain)
    assert result.rows_in_target == 201 == bucketed.current().rows
    assert bucketed.mark() == plain.mark()


def test_bucketed_table_keeps_evolution_and_appends(spark, workdir):
    t = _table(spark, workdir)
    loads.replace_load(t, _bucketed_rows(spark, 50, 1, "a").drop("tags"), keys=["id"], buckets=8)
    loads.merge_load(t, _rows(spark, [(1, "b", 2.0, ["t"], _day(3), 7)]), ["id"], "ts", "seq",
                     buckets=8)
    got = {r["id"]: r for r in t.read().collect()}
    assert got[1]["tags"] == ["t"] and got[2]["tags"] is None and len(got) == 50
    loads.append_load(t, _rows(spark, [(77, "c", 1.0, None, _day(4), 8),
                                       (1, "dup", 1.0, None, _day(4), 9)]), keys=["id"], cursor="ts")
    assert sorted(r["id"] for r in t.read().collect()) == sorted(list(range(50)) + [77])


def test_a_table_that_starts_small_keeps_its_buckets(spark, workdir):
    t = _table(spark, workdir)
    loads.merge_load(t, _bucketed_rows(spark, 2, 1, "a").repartition(8), ["id"], "ts", "seq", buckets=8)
    assert t.layout(t.current()).count == 8
    loads.merge_load(t, _bucketed_rows(spark, 400, 2, "b").repartition(8), ["id"], "ts", "seq", buckets=8)
    before = t.layout(t.current())
    assert before.count == 8 and len(before.entries) == 8
    files = [f for _, _, names in os.walk(t.path) for f in names if f.endswith(".parquet")]
    assert len(files) <= 2 * 8  # one for each bucket and load, not for each task
    loads.merge_load(t, _bucketed_rows(spark, 1, 3, "c"), ["id"], "ts", "seq", buckets=8)
    after = t.layout(t.current())
    assert sum(after.entries[b] != before.entries[b] for b in range(8)) == 1
    assert len(t.read().collect()) == 400


def test_appends_never_repeat_a_row(spark, workdir):
    t = _table(spark, workdir)
    rows = _rows(spark, [(i, "a", 1.0, None, _day(i), i) for i in range(1, 9)])
    loads.append_load(t, rows, keys=["id"], cursor="ts")
    below = rows.where("id between 2 and 4")
    loads.append_load(t, below, keys=["id"], cursor="ts", move_mark=False)
    loads.append_load(t, rows.limit(3), keys=["id"], cursor="ts", move_mark=False)
    assert sorted(r["id"] for r in t.read().collect()) == list(range(1, 9))
    plain = _table(spark, workdir, "plain")
    for run in ("r1", "r2", "r1"):
        loads.append_load(plain, below, run_id=run)
    assert plain.read().count() == 6


def test_a_registered_table_names_its_columns(spark, workdir):
    ds = Dataset(spark, workdir, "naming")
    t = ds.table("people")
    loads.append_load(t, spark.createDataFrame([(1, "a")], "id int, name string"))
    loads.append_load(t, spark.createDataFrame([("b", 2, 0.5)], "name string, id int, score double"))
    name = ds.register("people")
    assert sorted(map(tuple, spark.table(name).select("id", "name", "score").collect())) == [
        (1, "a", None), (2, "b", 0.5)]


def test_dataset_lists_loaded_tables_only(spark, workdir):
    ds = Dataset(spark, workdir, "listing")
    loads.replace_load(ds.table("b"), _rows(spark, [(1, "a", 1.0, None, _day(1), 1)]))
    loads.replace_load(ds.table("a"), _rows(spark, [(2, "b", 1.0, None, _day(1), 2)]))
    with pytest.raises(ValueError):
        loads.merge_load(ds.table("c"), _rows(spark, [(None, "x", 1.0, None, _day(1), 3)]),
                         ["id"], "ts", "seq")
    assert ds.table_names() == ["a", "b"]


def test_forced_refresh_keeps_the_bucket_layout(spark, workdir):
    t = _table(spark, workdir)
    loads.merge_load(t, _bucketed_rows(spark, 30, 1, "a"), ["id"], "ts", "seq", buckets=4)
    loads.replace_load(t, _bucketed_rows(spark, 10, 2, "b"), cursor="ts", keys=["id"], buckets=4)
    layout = t.layout(t.current())
    assert layout is not None and layout.count == 4
    assert sorted(r["id"] for r in t.read().collect()) == list(range(10))
    assert t.mark() == _day(2)


def test_a_racing_writer_cannot_overwrite_a_version(spark, workdir, monkeypatch):
    t = _table(spark, workdir)
    loads.replace_load(t, _rows(spark, [(1, "a", 1.0, None, _day(1), 1)]))
    stale = t.current()
    loads.replace_load(t, _rows(spark, [(2, "b", 1.0, None, _day(1), 2)]))
    monkeypatch.setattr(t, "current", lambda: stale)
    with pytest.raises(RuntimeError):
        t.publish(["elsewhere"], stale.schema)
    monkeypatch.undo()
    assert [r["id"] for r in t.read().collect()] == [2]


def test_catalog_view_of_a_bucketed_table(spark, workdir):
    ds = Dataset(spark, workdir, "catalog_buckets")
    loads.merge_load(ds.table("contents"), _bucketed_rows(spark, 25, 1, "a"), ["id"], "ts", "seq",
                     buckets=5)
    assert spark.table(ds.register("contents")).count() == 25


def test_first_load_adopts_staged_rows_and_leaves_no_staging(spark, workdir):
    t = _table(spark, workdir)
    rows = _bucketed_rows(spark, 30, 1, "a").unionByName(_bucketed_rows(spark, 30, 1, "a"))
    result = loads.merge_load(t, rows, ["id"], "ts", "seq", buckets=4)
    layout = t.layout(t.current())
    assert layout.count == 4 and sum(len(v) for v in layout.entries.values()) == len(layout.entries)
    assert (result.rows_read, result.rows_written, result.rows_in_target) == (60, 30, 30)
    assert t.read().count() == 30
    staging = os.path.join(workdir, "ds", "t", "_staging")
    assert not os.path.exists(staging) or os.listdir(staging) == []


def test_marks_of_zoned_cursors_do_not_depend_on_the_machine(spark, workdir, monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        rows = spark.sql("SELECT id, TIMESTAMP'2024-01-01 00:00:00Z' + make_interval(0, 0, 0, 0, cast(id AS int)) AS at "
                         "FROM range(10)")
        t = _table(spark, workdir)
        loads.append_load(t, rows.where("id < 5"), keys=["id"], cursor="at")
        assert t.mark() == dt.datetime(2024, 1, 1, 4, tzinfo=dt.timezone.utc)
        assert sorted(r["id"] for r in loads.cursor_batch(rows, "at", t.mark()).collect()) == list(range(4, 10))
    finally:
        monkeypatch.undo()
        time.tzset()


def test_a_merge_goes_on_after_a_column_has_changed_its_type(spark, workdir):
    target = Dataset(spark, workdir, "store").table("items")

    def merge(rows, kind, names):
        frame = spark.createDataFrame(rows, f"id bigint, code {kind}, at bigint")
        return loads.merge_load(target, frame, ["id"], "at", type_columns=names)

    names = {"code": {"string": "code_text"}}
    merge([(1, 10, 1), (2, 20, 1), (3, None, 1)], "bigint", names)
    merge([(2, "F20", 2), (4, None, 2)], "string", names)
    merge([(4, 40, 3)], "bigint", names)
    assert rows_of(target.read().select("id", "code", "code_text", "at")) == [(1, 10, None, 1), (2, None, "F20", 2), (3, None, None, 1), (4, 40, None, 3)]
    merge([(1, 1.5, 4)], "double", {})
    assert rows_of(target.read().where("id = 1").select("code", "code_double")) == [(None, 1.5)]
    with pytest.raises(TypeError, match="code"):
        merge([(1, 1.5, 5)], "double", None)


def test_an_empty_batch_changes_nothing_and_nulls_are_counted(spark, workdir):
    target = Dataset(spark, workdir, "store").table("items")
    rows = spark.createDataFrame([(1, 5), (1, 6), (2, 5)], "id bigint, at bigint")
    for buckets in (None, 4):
        assert loads.merge_load(target, rows.where("id > 5"), ["id"], "at", buckets=buckets).rows_read == 0
    first = loads.merge_load(target, rows, ["id"], "at", buckets=4)
    assert (first.rows_read, first.rows_written, first.cursor_mark) == (3, 2, 6)
    again = loads.merge_load(target, rows.where("id > 5"), ["id"], "at", buckets=4)
    assert (again.rows_read, again.version, again.cursor_mark) == (0, first.version, 6)
    for hidden in ("SELECT 1L AS id, CAST(NULL AS BIGINT) AS at", "SELECT CAST(NULL AS BIGINT), 9L"):
        with pytest.raises(ValueError, match="1 rows with a null"):
            loads.merge_load(target, rows.union(spark.sql(hidden)), ["id"], "at", buckets=4)
