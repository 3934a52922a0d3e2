"""The report's rounding, filter, null and grouping rules on small built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sluice.functions.days import fractional_day_diff, inclusive_day_count, round_days, year_before
from sluice.plans import report

ACCOUNTS = "account_id bigint, account_name string, created_at timestamp_ntz, updated_at timestamp_ntz"
HISTORY = ("account_subscription_id bigint, account_id bigint, subscription_id bigint, "
           "start_date timestamp_ntz, end_date timestamp_ntz")
PLANS = "subscription_id bigint, subscription_name string"

T0 = dt.datetime(2024, 3, 10, 0, 0)


def _plans(spark):
    # Look-alike plan names that are different plans; 7 ends in a combining accent.
    return spark.createDataFrame([
        (1, "Empresarial"), (2, "empresarial"), (3, "Empresarial "), (4, "Empresarial Anual"),
        (5, "Básico"), (6, None), (7, "Empresarial\u0301")], PLANS)


def _report(spark, accounts, history):
    return {r["id_cuenta"]: r for r in report.first_upgrade_report(
        spark.createDataFrame(accounts, ACCOUNTS), spark.createDataFrame(history, HISTORY),
        _plans(spark)).collect()}


def test_day_counts_round_half_away_from_zero(spark):
    h = dt.timedelta(hours=1)
    cases = {  # account -> (start offset from creation, expected inclusive day count)
        1: (dt.timedelta(0), 1),
        2: (dt.timedelta(hours=11, minutes=59, seconds=59), 1),
        3: (dt.timedelta(days=2, hours=12), 4),
        4: (-12 * h, 0),
        5: (12 * h, 2),
        6: (dt.timedelta(days=-3), -2),
        7: (dt.timedelta(hours=2), 1),
    }
    accounts = [(a, f"acct {a}", T0, T0) for a in cases]
    history = [(100 + a, a, 1, T0 + off, None) for a, (off, _) in cases.items()]
    got = _report(spark, accounts, history)
    assert {a: got[a]["dias_desde_creacion_hasta_upgrade"] for a in cases} == \
        {a: want for a, (_, want) in cases.items()}


def test_not_a_calendar_difference(spark):
    created = dt.datetime(2024, 3, 10, 23, 0)
    got = _report(spark, [(1, "late", created, created)],
                  [(10, 1, 1, dt.datetime(2024, 3, 11, 1, 0), None)])
    assert got[1]["dias_desde_creacion_hasta_upgrade"] == 1


def test_only_the_exact_plan_name_counts(spark):
    accounts = [(a, "x", T0, T0) for a in range(1, 8)]
    history = [(10 + a, a, a, T0, None) for a in range(1, 8)]
    got = _report(spark, accounts, history)
    assert set(got) == {1}


def test_earliest_start_ended_periods_and_repeats(spark):
    accounts = [(1, "a", T0, T0)]
    history = [(10, 1, 1, T0 + dt.timedelta(days=5), T0 + dt.timedelta(days=6)),
               (11, 1, 1, T0 + dt.timedelta(days=3), T0 + dt.timedelta(days=4)),
               (12, 1, 1, T0 + dt.timedelta(days=3), T0 + dt.timedelta(days=4)),
               (13, 1, 5, T0 + dt.timedelta(days=1), None)]
    row = _report(spark, accounts, history)[1]
    assert row["fecha_primer_upgrade_a_empresarial"] == T0 + dt.timedelta(days=3)
    assert row["dias_desde_creacion_hasta_upgrade"] == 4
    assert row["hizo_upgrade"] == "Sí"


def test_nulls_keep_the_row_with_a_null_count(spark):
    accounts = [(1, "no creation", None, T0), (2, "no start", T0, T0)]
    history = [(10, 1, 1, T0, None), (11, 2, 1, None, None), (12, None, 1, T0, None),
               (13, 2, None, T0, None)]
    got = _report(spark, accounts, history)
    assert got[1]["dias_desde_creacion_hasta_upgrade"] is None
    assert got[2]["fecha_primer_upgrade_a_empresarial"] is None
    assert got[2]["dias_desde_creacion_hasta_upgrade"] is None
    assert set(got) == {1, 2}


def test_one_id_with_two_names_gives_two_rows(spark):
    accounts = [(1, "Ana", T0, T0), (1, "ANA ", T0, T0), (1, "Ana", T0, T0)]
    rows = report.first_upgrade_report(
        spark.createDataFrame(accounts, ACCOUNTS),
        spark.createDataFrame([(10, 1, 1, T0, None)], HISTORY), _plans(spark)).collect()
    assert sorted(r["nombre_cuenta"] for r in rows) == ["ANA ", "Ana"]


def test_sql_statement_equals_dataframe_plan(spark):
    accounts = spark.createDataFrame([(a, f"n{a}", T0, T0) for a in range(1, 6)], ACCOUNTS)
    history = spark.createDataFrame(
        [(10 + a, a, 1 + a % 3, T0 + dt.timedelta(hours=7 * a), None) for a in range(1, 6)], HISTORY)
    plans = _plans(spark)
    by_sql = report.sql_over_frames(spark, accounts, history, plans)
    by_api = report.first_upgrade_report(accounts, history, plans)
    assert sorted(by_sql.collect()) == sorted(by_api.collect())
    assert by_sql.schema == by_api.schema


def test_fractional_days_have_no_zone_shift(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 9, 12, 0), dt.datetime(2024, 3, 11, 12, 0))],
        "a timestamp_ntz, b timestamp_ntz")
    diff = fractional_day_diff("a", "b")
    row = df.select(diff.alias("d"), round_days(diff).alias("r"),
                    inclusive_day_count(diff).alias("i")).first()
    assert (row["d"], row["r"], row["i"]) == (2.0, 2, 3)
    half = spark.createDataFrame([(-0.5,), (2.5,), (0.4999,)], "d double")
    assert [r[0] for r in half.select(round_days(F.col("d"))).collect()] == [-1, 3, 0]


def test_year_before_steps_back_from_leap_day():
    assert year_before(dt.datetime(2024, 2, 29, 12)) == dt.datetime(2023, 2, 28, 12)
    assert year_before(dt.datetime(2025, 6, 30)) == dt.datetime(2024, 6, 30)


def test_day_counts_ignore_the_session_zone(spark):
    # Across a daylight-saving change in a zone that has one, wall-clock
    # instants still differ by whole days.
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2024, 4, 6, 12, 0), dt.datetime(2024, 4, 8, 12, 0)),
             (dt.datetime(2024, 9, 7, 0, 0), dt.datetime(2024, 9, 8, 12, 0))],
            "a timestamp_ntz, b timestamp_ntz")
        got = [r[0] for r in df.select(fractional_day_diff("a", "b")).collect()]
        accounts = spark.createDataFrame([(1, "a", dt.datetime(2024, 9, 7), dt.datetime(2024, 9, 7))],
                                         ACCOUNTS)
        history = spark.createDataFrame([(10, 1, 1, dt.datetime(2024, 9, 8, 12, 0), None)], HISTORY)
        by_sql = report.sql_over_frames(spark, accounts, history, _plans(spark)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [2.0, 1.5]
    assert by_sql["dias_desde_creacion_hasta_upgrade"] == 3


def test_monthly_rollup_counts_accounts_once_and_keeps_null_month(spark):
    accounts = spark.createDataFrame([
        (1, "a", T0, T0), (1, "A", T0, T0), (2, "b", T0, T0), (3, "c", None, T0)], ACCOUNTS)
    history = spark.createDataFrame([
        (10, 1, 1, dt.datetime(2024, 3, 12), None), (11, 2, 1, dt.datetime(2024, 4, 1), None),
        (12, 3, 1, None, None)], HISTORY)
    rows = report.first_upgrade_report(accounts, history, _plans(spark))
    got = {r["month"]: (r["accounts"], r["avg_days"])
           for r in report.upgrades_per_month(rows).collect()}
    assert got == {dt.date(2024, 3, 1): (1, 3.0), dt.date(2024, 4, 1): (1, 23.0), None: (1, None)}
