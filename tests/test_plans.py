"""Physical plans: filters and column lists reach the scan, no Python runs per row."""

from __future__ import annotations

import datetime as dt

from sluice.jobs import loading, reporting, scans
from sluice.operators import loads
from sluice.operators.limits import latest_in_range
from sluice.sources.tables import ParquetSource
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_runs_without_python_workers(spark):
    plan = _plan(reporting.first_upgrade_report(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_report_filters_plan_names_at_the_scan_and_prunes_columns(spark):
    plan = _plan(reporting.first_upgrade_report(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(subscription_name), EqualTo(subscription_name,Empresarial)" in plan
    assert "ReadSchema: struct<account_id:bigint,subscription_id:bigint,start_date:timestamp_ntz>" in plan


def test_cursor_filter_is_pushed_to_the_scan(spark):
    accounts = ParquetSource(spark, data_dir("sf0.001")).read("accounts")
    plan = _plan(loads.cursor_batch(accounts, "updated_at", dt.datetime(2025, 1, 1)))
    assert "GreaterThanOrEqual(updated_at,2025-01-01T00:00)" in plan


def test_projection_reads_only_the_listed_columns(spark):
    plan = _plan(scans.select_columns(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<account_id:bigint,account_name:string,created_at:timestamp_ntz>" in plan


def test_top_k_is_taken_per_task(spark):
    family = ParquetSource(spark, data_dir("sf0.001")).read("family")
    plan = _plan(latest_in_range(family, "updated", dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1), 10, ["rfam_acc"]))
    assert "TakeOrderedAndProject" in plan


def test_newest_row_per_key_is_aggregated_before_the_shuffle(spark):
    plan = _plan(loading.snapshot_as_of(
        ParquetSource(spark, data_dir("sf0.001")).read("content_changes"), dt.datetime(2025, 1, 1),
        ["content_id"], "updated_at", "change_seq"))
    assert "partial_max_by" in plan
