"""Declarative ingestion: specs, audits, environments and forced refreshes."""

from __future__ import annotations

import datetime as dt
import logging

import pytest

from sluice.jobs import loading
from sluice.plans.ingest import IngestError, TableSpec, ingest
from sluice.plans.policy import environment, environment_dataset, policy_ingest
from sluice.sinks.store import Dataset
from sluice.sources.tables import ParquetSource
from tests.conftest import data_dir, rows_of

T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2025, 1, 1)


def _audit(df):
    return {r["table_name"]: r for r in df.collect()}


def test_unknown_environment_is_rejected():
    with pytest.raises(ValueError):
        environment("staging")


def test_unregistered_tables_are_skipped_with_a_warning(spark, workdir, caplog):
    source = ParquetSource(spark, data_dir("sf0.001"))
    with caplog.at_level(logging.WARNING):
        audit = policy_ingest(spark, source, workdir, T2, env="dev",
                              tables=["subscriptions", "not_a_table"])
    assert list(_audit(audit)) == ["subscriptions"]
    assert "not_a_table" in caplog.text


def test_forced_refresh_replaces_and_resets_the_mark(spark, workdir):
    source = ParquetSource(spark, data_dir("sf0.001"))
    policy_ingest(spark, source, workdir, T1, env="dev", tables=["contents"])
    dataset = environment_dataset(spark, workdir, "churn", "dev")
    first = dataset.table("contents").current()
    audit = _audit(policy_ingest(spark, source, workdir, T2, env="dev", tables=["contents"],
                                 full_refresh=["contents"]))
    after = dataset.table("contents").current()
    assert audit["contents"]["write_mode"] == "replace"
    assert after.mode == "replace" and after.version == first.version + 1
    expected = loading.snapshot_as_of(source.read("content_changes"), T2, ["content_id"],
                                      "updated_at", "change_seq")
    assert dataset.table("contents").read().count() == expected.count()
    assert after.mark == expected.agg({"updated_at": "max"}).first()[0]


def test_replaced_tables_equal_their_source(spark, workdir):
    source = ParquetSource(spark, data_dir("sf0.001"))
    dataset = Dataset(spark, workdir, "copies")
    specs = [TableSpec("subscriptions", mode="replace"),
             TableSpec("accounts", mode="replace", keys=("account_id",), buckets=4)]
    for _ in range(2):
        audit = _audit(ingest(spark, source, dataset, specs))
        for name in ("subscriptions", "accounts"):
            assert audit[name]["status"] == "ok"
            assert rows_of(dataset.table(name).read()) == rows_of(source.read(name))


def test_local_starts_empty_each_run_while_dev_keeps_state(spark, workdir):
    source = ParquetSource(spark, data_dir("sf0.001"))
    for env, runs, factor in (("local", 2, 1), ("dev", 2, 2)):
        for _ in range(runs):
            dataset = environment_dataset(spark, workdir, "catalogue", env)
            assert dataset.name.endswith("_" + env)
            ingest(spark, source, dataset, [TableSpec("subscriptions", mode="append")])
        assert dataset.table("subscriptions").read().count() == factor * 12


def test_failed_table_is_audited_and_others_load(spark, workdir):
    source = ParquetSource(spark, data_dir("odd"))
    dataset = Dataset(spark, workdir, "mixed")
    specs = [TableSpec("subscriptions", mode="replace"),
             TableSpec("accounts", mode="merge", keys=("account_id",), cursor="updated_at")]
    with pytest.raises(IngestError) as err:
        ingest(spark, source, dataset, specs)
    status = {r.table_name: r.status for r in err.value.results}
    assert status == {"subscriptions": "ok", "accounts": "failed"}
    assert not dataset.table("accounts").exists()
    assert dataset.table("subscriptions").read().count() == 12
    kept = dataset.table("_loads").read()
    assert sorted(r["status"] for r in kept.collect()) == ["failed", "ok"]


def test_mixed_mode_on_odd_rows_fails_only_the_tables_with_null_cursors(spark):
    audit = _audit(loading.mixed_mode_ingest(spark, data_dir("odd")))
    assert audit["accounts"]["rows_in_target"] == 0
    assert audit["subscriptions"]["rows_in_target"] == 12
    assert audit["contents"]["rows_read"] > 0


def test_limited_loads_take_whole_chunks_and_keep_the_mark(spark):
    family = ParquetSource(spark, data_dir("sf0.01")).read("family")
    got = loading.limited_column_drop_load(spark, data_dir("sf0.01"))
    assert got.count() == 10 and "updated" not in got.columns
    assert got.exceptAll(family.drop("updated")).count() == 0
    genomes = loading.limited_load(spark, data_dir("sf0.01"))
    assert genomes.count() == 20 and genomes.select("upid").distinct().count() == 20


def test_spec_rejects_inconsistent_settings():
    with pytest.raises(ValueError):
        TableSpec("t", mode="merge", cursor="ts")
    with pytest.raises(ValueError):
        TableSpec("t", mode="merge", keys=("id",))
    with pytest.raises(ValueError):
        TableSpec("t", mode="upsert")
    with pytest.raises(ValueError):
        TableSpec("t", mode="append", cursor="ts", exclude=("ts",))


def test_a_retried_run_never_applies_a_table_twice(spark, workdir):
    source = ParquetSource(spark, data_dir("sf0.001"))
    dataset = Dataset(spark, workdir, "retry")
    specs = [TableSpec("subscriptions", mode="append"),
             TableSpec("genome", mode="append", keys=("upid",), cursor="created"),
             TableSpec("family", mode="replace")]
    for _ in range(2):
        ingest(spark, source, dataset, specs, run_id="nightly/2025-01-01")
    assert dataset.table("subscriptions").read().count() == 12
    assert [v.mode for v in dataset.table("family").versions()] == ["replace"]
    ingest(spark, source, dataset, specs, run_id="nightly/2025-01-02")
    assert dataset.table("subscriptions").read().count() == 24
