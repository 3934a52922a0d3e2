"""Streaming loads over change logs split into files, with restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sluice.operators.latest import latest_per_key
from sluice.plans.report import first_upgrade_report
from sluice.sinks.store import Dataset
from sluice.sources.tables import ParquetSource
from sluice.streaming import changelog
from sluice.streaming.upgrades import upgrade_stream
from tests.conftest import data_dir, rows_of


def _split(spark, df, folder, column, parts):
    """Write ``df`` as one Parquet file per slice of ``column`` (a stream's input files)."""
    bounds = df.agg(F.min(column), F.max(column)).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    for i in range(parts):
        low = bounds[0] + i * step
        df.filter((F.col(column) >= low) & (F.col(column) < low + step)).coalesce(1) \
          .write.parquet(os.path.join(folder, f"slice{i}"))


def _stage_files(folder, staged, upto):
    """Move the first ``upto`` slices' files into the watched folder, in reverse arrival order."""
    os.makedirs(folder, exist_ok=True)
    for i in reversed(range(upto)):
        src = os.path.join(staged, f"slice{i}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"s{i}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(src, name), target)


@pytest.mark.parametrize("buckets", [None, 4])
def test_merge_stream_restart_equals_newest_per_key(spark, workdir, buckets):
    changes = ParquetSource(spark, data_dir("odd")).read("content_changes")
    staged = os.path.join(workdir, "staged")
    watched = os.path.join(workdir, "watched")
    _split(spark, changes, staged, "change_seq", 4)
    target = Dataset(spark, workdir, "store").table("contents")
    checkpoint = os.path.join(workdir, "checkpoint")
    for upto in (2, 4, 4):
        _stage_files(watched, staged, upto)
        stream = spark.readStream.schema(changes.schema).option("maxFilesPerTrigger", 1) \
            .parquet(watched).drop("arrived_at")
        changelog.merge_stream(stream, target, ["content_id"], ["updated_at", "change_seq"],
                               checkpoint, buckets=buckets)
    expected = latest_per_key(changes.drop("arrived_at"), ["content_id"],
                              ["updated_at", "change_seq"])
    got = target.read().select(*expected.columns)
    layout = target.layout(target.current())
    assert (layout.count if layout else None) == buckets
    assert got.count() == expected.count() == target.current().rows
    assert got.exceptAll(expected).count() == 0


def test_append_stream_adds_each_change_once_across_restarts(spark, workdir):
    changes = ParquetSource(spark, data_dir("odd")).read("content_changes")
    staged = os.path.join(workdir, "staged")
    watched = os.path.join(workdir, "watched")
    _split(spark, changes, staged, "change_seq", 3)
    target = Dataset(spark, workdir, "store").table("history")
    checkpoint = os.path.join(workdir, "checkpoint")
    for upto in (1, 3):
        _stage_files(watched, staged, upto)
        stream = spark.readStream.schema(changes.schema).option("maxFilesPerTrigger", 1) \
            .parquet(watched)
        changelog.append_stream(stream, target, ["change_seq"], checkpoint, cursor="updated_at")
    got = target.read()
    assert got.count() == changes.select("change_seq").distinct().count()
    assert got.groupBy("change_seq").count().filter("count > 1").count() == 0


def test_copy_stream_keeps_repeats_and_never_doubles(spark, workdir):
    flows = ParquetSource(spark, data_dir("odd")).read("network_flows")
    staged = os.path.join(workdir, "staged")
    watched = os.path.join(workdir, "watched")
    _split(spark, flows, staged, "stime", 3)
    out = os.path.join(workdir, "out")
    checkpoint = os.path.join(workdir, "checkpoint")
    for upto in (2, 3, 3):
        _stage_files(watched, staged, upto)
        stream = spark.readStream.schema(flows.schema).option("maxFilesPerTrigger", 1) \
            .parquet(watched)
        changelog.copy_stream(stream, out, checkpoint)
    back = spark.read.parquet(out)
    assert back.count() == flows.count()
    assert back.exceptAll(flows).count() == 0 and flows.exceptAll(back).count() == 0


def test_a_replayed_micro_batch_changes_no_row(spark, workdir):
    # A restart replays the last batch id when the crash came after publishing.
    changes = ParquetSource(spark, data_dir("sf0.001")).read("content_changes")
    store = Dataset(spark, workdir, "store")
    handler = changelog.append_handler(store.table("history"), ["change_seq"], cursor="updated_at")
    merge = changelog.merge_handler(store.table("contents"), ["content_id"], ["updated_at", "change_seq"])
    handler(changes, 0)
    merge(changes.drop("arrived_at"), 0)
    before = rows_of(store.table("history").read()), rows_of(store.table("contents").read())
    handler(changes, 0)
    merge(changes.drop("arrived_at"), 0)
    assert (rows_of(store.table("history").read()), rows_of(store.table("contents").read())) == before
    assert len(before[0]) == changes.select("change_seq").distinct().count()


def test_two_streams_fill_one_table(spark, workdir):
    # Each stream has its own checkpoint, so both count their batches from 0.
    changes = ParquetSource(spark, data_dir("sf0.001")).read("content_changes")
    store = Dataset(spark, workdir, "store")
    for part in (0, 1):
        rows = changes.where(f"content_id % 2 = {part}")
        changelog.append_handler(store.table("history"), ["change_seq"], cursor="updated_at")(rows, 0)
        changelog.merge_handler(store.table("contents"), ["content_id"], ["updated_at", "change_seq"])(rows, 0)
    assert store.table("history").read().count() == changes.select("change_seq").distinct().count()
    assert store.table("contents").read().count() == changes.select("content_id").distinct().count()


def test_a_batch_with_a_null_key_or_cursor_fails_before_anything_is_written(spark, workdir):
    rows = ParquetSource(spark, data_dir("sf0.001")).read("content_changes").drop("arrived_at")
    store = Dataset(spark, workdir, "store")
    handlers = [changelog.append_handler(store.table("history"), ["change_seq"], cursor="updated_at"),
                changelog.merge_handler(store.table("contents"), ["content_id"], ["updated_at", "change_seq"])]
    for handler, table, key in zip(handlers, ("history", "contents"), ("change_seq", "content_id")):
        handler(rows, 0)
        before = store.table(table).current().version
        no_cursor = rows.limit(1).withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))
        for broken in (no_cursor, rows.limit(5).union(no_cursor), rows.withColumn(key, F.lit(None).cast("bigint"))):
            with pytest.raises(ValueError, match="null"):
                handler(broken, 1)
        handler(rows.limit(0), 1)
        assert store.table(table).current().version == before


def test_upgrade_stream_keeps_the_report_current_across_restarts(spark, workdir):
    source = ParquetSource(spark, data_dir("odd"))
    history, accounts, plans = (source.read(n) for n in ("accounts_subscription", "accounts", "subscriptions"))
    staged, watched = os.path.join(workdir, "staged"), os.path.join(workdir, "watched")
    _split(spark, history, staged, "account_subscription_id", 4)
    target = Dataset(spark, workdir, "store").table("first_upgrades")
    for upto in (1, 3, 3, 4):
        _stage_files(watched, staged, upto)
        stream = spark.readStream.schema(history.schema).option("maxFilesPerTrigger", 1).parquet(watched)
        upgrade_stream(stream, accounts, plans, target, os.path.join(workdir, "checkpoint"))
        arrived = spark.read.schema(history.schema).parquet(watched)
        report = first_upgrade_report(accounts, arrived, plans).drop("hizo_upgrade")
        assert rows_of(target.read()) == rows_of(report)
