"""Upkeep of loaded tables on small built rows."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace
from types import SimpleNamespace

import pytest

from sluice.operators.children import merge_with_children, read_children
from sluice.operators.deletions import live_rows, sync_table
from sluice.operators.history import version_history
from sluice.plans.churn import subscription_turns
from sluice.plans.ingest import TableSpec, ingest
from sluice.plans.policy import policy_ingest
from sluice.plans.referential import referential_load
from sluice.sinks.catalog import CatalogTable
from sluice.sinks.store import Dataset
from sluice.sources.tables import ParquetSource


def _day(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, day, hour)


def test_versions_start_only_where_a_value_changes(spark):
    nan = float("nan")
    rows = [("a", _day(1), 1, nan, None), ("a", _day(1, 5), 2, nan, None), ("a", _day(3), 3, nan, ["x"]),
            ("a", _day(3), 4, 1.0, ["x"]), ("a", _day(9), 5, 1.0, ["x"]), ("a", _day(10), 6, nan, None)]
    changes = spark.createDataFrame(rows + rows[:2], "k string, at timestamp_ntz, seq long, v double, tags array<string>")
    found = version_history(changes, ["k"], "at", "seq", ["v", "tags"]).orderBy("version").collect()
    assert [(r.version, r.seq, r.valid_from, r.valid_to, r.is_current) for r in found] == [
        (1, 1, _day(1), _day(3), False), (2, 4, _day(3), _day(10), False), (3, 6, _day(10), None, True)]


def test_touching_and_repeated_periods_are_one_stretch(spark):
    history = spark.createDataFrame(
        [(1, _day(1), _day(4)), (1, _day(4), _day(6)), (1, _day(4), _day(6)), (1, _day(2), _day(3)), (1, _day(8), None),
         (2, _day(5), _day(5)), (2, None, _day(9)), (3, _day(7), _day(2))],
        "account_id long, start_date timestamp_ntz, end_date timestamp_ntz")
    found = subscription_turns(history, _day(20)).orderBy("at").collect()
    assert [tuple(r) for r in found] == [(1, _day(1), True, False, False), (1, _day(6), False, False, True),
                                         (1, _day(8), False, True, False)]


def test_a_deleted_key_stays_away_until_a_newer_change(spark, workdir):
    changes = spark.createDataFrame(
        [(1, 10, "old", _day(1), _day(1)), (2, 10, "late", _day(2), _day(6)), (3, 10, "back", _day(7), _day(8)),
         (4, 11, "kept", _day(1), _day(1))],
        "change_seq long, id long, title string, updated_at timestamp_ntz, arrived_at timestamp")
    deletions = spark.createDataFrame([(1, 10, _day(2), _day(3)), (2, 99, _day(2), _day(3))],
                                      "delete_seq long, id long, deleted_at timestamp_ntz, arrived_at timestamp")
    dataset = Dataset(spark, workdir, "store")
    seen = []
    for until in (_day(2), _day(5), _day(7), _day(7), _day(9)):
        sync_table(dataset, "contents", changes, deletions, until, ["id"], buckets=4)
        seen.append(sorted((r.id, r.title) for r in live_rows(dataset, "contents").collect()))
    assert seen == [[(10, "old"), (11, "kept")], [(11, "kept")], [(11, "kept")], [(11, "kept")],
                    [(10, "back"), (11, "kept")]]
    assert [r.id for r in dataset.table("contents_removed").read().collect()] == [10]


def test_a_format_with_row_level_merges_does_the_merge_itself():
    calls = []

    class Recorder:
        def __getattr__(self, name):
            return lambda *args: calls.append((name, *map(str, args))) or self

    table = CatalogTable(SimpleNamespace(name="lake", table=lambda name: None, spark=SimpleNamespace(
        catalog=SimpleNamespace(tableExists=lambda name: True))), "contents", "iceberg")
    from sluice.sinks import catalog
    original, catalog.F = catalog.F, SimpleNamespace(expr=str)
    try:
        table.merge(Recorder(), ["content_id"], "updated_at")
    finally:
        catalog.F = original
    assert calls == [("alias", "batch"), ("mergeInto", "lake.contents", "lake.contents.`content_id` = batch.`content_id`"),
                     ("whenMatched",), ("updateAll",), ("whenNotMatched",), ("insertAll",), ("merge",)]


def test_a_merged_table_without_a_declared_key_fails_before_anything_is_written(spark, workdir):
    spark.createDataFrame([("contents", "UNIQUE", "title", 1)],
                          "table_name string, constraint_type string, column_name string, position int") \
        .write.parquet(f"{workdir}/source/table_constraints.parquet")
    with pytest.raises(ValueError, match="contents: a merge needs key columns"):
        policy_ingest(spark, ParquetSource(spark, f"{workdir}/source"), f"{workdir}/lake", env="dev")
    assert Dataset(spark, f"{workdir}/lake", "churn_dev").table_names() == []


def test_loads_hand_their_merges_to_the_table_format(spark, workdir, monkeypatch):
    # No format with row-level merges is installed here: Parquet stands in for one, and merges are recorded.
    merges = []

    class Recorder:
        def __init__(self, batch, table):
            self.calls = [table, sorted(map(tuple, batch.select("id", "at").collect()))]

        def __getattr__(self, name):
            return lambda *args: self.calls.append(name) or (merges.append(self.calls) if name == "merge" else self)

    monkeypatch.setattr(type(spark.range(1)), "mergeInto", lambda batch, table, condition: Recorder(batch, table))
    name = f"lake_{os.path.basename(workdir).replace('-', '_')}"
    dataset, source = Dataset(spark, workdir, name), f"{workdir}/source/items.parquet"
    merge = TableSpec("items", mode="merge", keys=("id",), cursor="at", table_format="parquet")

    def load(rows, spec):
        spark.createDataFrame(rows, "id int, at int").write.mode("overwrite").parquet(source)
        return ingest(spark, ParquetSource(spark, f"{workdir}/source"), dataset, [spec], raise_on_failure=False).first()

    first = load([(1, 5), (1, 7), (2, 6)], merge)
    assert (first.status, first.rows_read, first.rows_written, first.rows_in_target, first.cursor_mark) == ("ok", 3, 2, 2, "7")
    assert load([(1, 6), (3, 7), (3, 9)], merge).rows_read == 2
    load([(4, 8)], replace(merge, mode="append"))
    assert merges == [
        [f"{name}.items", [(3, 9)], "whenMatched", "updateAll", "whenNotMatched", "insertAll", "merge"],
        [f"{name}.items", [(4, 8)], "whenNotMatched", "insertAll", "merge"]]
    for rows, spec in (([(None, 9)], merge), ([(1, 5)], replace(merge, start=1, end=9))):
        failed = load(rows, spec)
        assert (failed.status, failed.rows_read, failed.rows_in_target, failed.cursor_mark) == ("failed", None, 2, "7")
    assert len(merges) == 2
    assert load([(8, 1), (8, 1)], replace(merge, name="all", source_table="items", mode="replace")).rows_in_target == 2


def test_rows_without_a_parent_are_held_back_with_those_that_refer_to_them(spark, workdir):
    declared = spark.createDataFrame(
        [("a", "a_pk", "PRIMARY KEY", "a_id", 1), ("b", "b_pk", "PRIMARY KEY", "b_id", 1), ("b", "b_a", "FOREIGN KEY", "a_id", 1),
         ("c", "c_b", "FOREIGN KEY", "b_id", 1), ("c", "c_a", "FOREIGN KEY", "a_id", 1)],
        "table_name string, constraint_name string, constraint_type string, column_name string, position int")
    tables = {"c": spark.createDataFrame([(1, 10), (9, 11), (None, None), (1, 11)], "a_id int, b_id int"),
              "b": spark.createDataFrame([(10, 1), (11, 9), (12, None)], "b_id int, a_id int"),
              "a": spark.createDataFrame([(1,), (2,)], "a_id int")}
    dataset = Dataset(spark, workdir, "store")
    report = sorted(tuple(r) for r in referential_load(dataset, tables, declared).collect())
    assert report == [("b", "b_a", "a", 9, 1, 1), ("c", "c_a", "a", 9, 1, 2), ("c", "c_b", "b", 11, 2, 2)]
    stored = {n: {tuple(r) for r in dataset.table(n).read().collect()} for n in ("b", "c", "b_held_back", "c_held_back")}
    assert stored == {"b": {(10, 1), (12, None)}, "b_held_back": {(11, 9)},
                      "c": {(1, 10), (None, None)}, "c_held_back": {(9, 11), (1, 11)}}
    circle = declared.union(spark.createDataFrame([("a", "a_b", "FOREIGN KEY", "b_id", 1)], declared.schema))
    with pytest.raises(ValueError, match="cycle"):
        referential_load(dataset, tables, circle)


def test_child_rows_follow_their_parent_also_when_a_run_stops_between_the_tables(spark, workdir, monkeypatch):
    dataset = Dataset(spark, workdir, "store")

    def merge(*rows):
        batch = spark.createDataFrame(rows, "id int, at int, seq int, tags array<string>")
        merge_with_children(dataset, "items", "items_tags", batch, ["id"], "at", "seq", "tags", "tag", buckets=3)

    def tags():
        return sorted(map(tuple, read_children(dataset, "items", "items_tags").select("id", "position", "tag", "seq").collect()))

    merge((1, 1, 1, ["a", None, "a"]), (2, 1, 2, ["b"]), (3, 1, 3, None), (4, 1, 4, []), (2, 0, 9, ["old"]))
    first = [(1, 1, "a", 1), (1, 2, None, 1), (1, 3, "a", 1), (2, 1, "b", 2)]
    assert tags() == first
    with monkeypatch.context() as stopped:
        def fail(*args, **kwargs):
            raise RuntimeError("stopped")
        stopped.setattr("sluice.operators.children.upsert", fail)
        with pytest.raises(RuntimeError, match="stopped"):
            merge((1, 2, 5, []), (3, 2, 6, ["c"]))
    assert tags() == first and dataset.table("items").mark() == 1
    merge((1, 2, 5, []), (4, 2, 7, ["d", "e"]))
    merge()
    assert tags() == [(2, 1, "b", 2), (4, 1, "d", 7), (4, 2, "e", 7)]
    assert dataset.table("items").mark() == 2 and "tags" not in dataset.table("items").read().columns
    with pytest.raises(ValueError, match="null cursor"):
        merge((1, None, 8, ["x"]))
