"""Column lists, type rules, input checks and key profiles."""

from __future__ import annotations

import decimal
import json

import pytest
from pyspark.sql import functions as F

from sluice.functions import columns, types
from sluice.jobs import scans
from sluice.operators import quality
from sluice.operators.reconcile import reconcile
from sluice.sources.tables import ParquetSource, check_name
from tests.conftest import data_dir, duck


def test_column_lists_in_every_form(spark):
    accounts = ParquetSource(spark, data_dir("sf0.001")).read("accounts")
    want = ["account_id", "account_name", "created_at"]
    for spec in ("account_id,account_name , created_at", want, tuple(want)):
        assert columns.select_columns(accounts, spec).columns == want
    assert columns.select_columns(accounts, "*").columns == accounts.columns
    with pytest.raises(KeyError):
        columns.select_columns(accounts, "account_id, nope")


def test_names_are_validated_not_pasted(spark):
    with pytest.raises(ValueError):
        check_name("accounts; drop table x")
    source = ParquetSource(spark, data_dir("sf0.001"))
    with pytest.raises(KeyError):
        source.read_many(["accounts", "missing_table"])
    with pytest.raises(KeyError):
        source.read("missing_table")


def test_allow_list_applies_only_to_listed_tables(spark):
    adapt = columns.allow_list_adapter(json.dumps({"family": ["rfam_acc", "description"]}))
    source = ParquetSource(spark, data_dir("sf0.001"))
    assert adapt(source.read("family"), "family").columns == ["rfam_acc", "description"]
    assert adapt(source.read("genome"), "genome").columns == source.read("genome").columns
    with pytest.raises(KeyError):
        columns.allow_list_adapter({"genome": ["nope"]})(source.read("genome"), "genome")


def test_floats_to_decimal_rounds_half_away_and_nulls_nan(spark):
    df = spark.createDataFrame([(0.0000000005,), (-0.0000000005,), (float("nan"),), (None,),
                                (19.990000000000002,)], "x double")
    got = [r[0] for r in types.floats_to_decimal(df).collect()]
    assert got == [decimal.Decimal("1E-9"), decimal.Decimal("-1E-9"), None, None,
                   decimal.Decimal("19.990000000")]
    assert types.floats_to_decimal(df).schema["x"].dataType.simpleString() == "decimal(38,9)"
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            for big in (1e40, float("inf"), 1e29):
                with pytest.raises(Exception):
                    types.floats_to_decimal(spark.createDataFrame([(big,)], "x double")).collect()
        finally:
            spark.conf.set("spark.sql.ansi.enabled", "true")


def test_doubles_stay_bit_identical(spark):
    features = ParquetSource(spark, data_dir("sf0.01")).read("premium_features")
    kept = types.doubles_as_double(features)
    assert kept.schema == features.schema
    assert kept.exceptAll(features).count() == 0
    as_decimal = features.withColumn("price", F.col("price").cast("decimal(30,12)"))
    assert types.doubles_as_double(as_decimal).schema["price"].dataType.simpleString() == "double"


def test_arrays_become_json_text(spark):
    df = spark.createDataFrame([(["a", None, "ñ \"q\""],), ([],), (None,)], "tags array<string>")
    got = [r[0] for r in types.arrays_to_json(df).collect()]
    assert [json.loads(g) if g is not None else None for g in got] == [["a", None, "ñ \"q\""], [], None]


def test_input_check_counts_on_built_rows(spark):
    rows = [(1, "a", 1), (1, "a", 1), (1, "b", None), (None, "a", 2), (2, None, 3), (3, "c", 4)]
    df = spark.createDataFrame(rows, "id bigint, name string, ts bigint")
    got = {r["reason"]: r["bad_rows"] for r in
           quality.merge_input_check(df, "t", ["id", "name"], "ts").collect()}
    assert got == {"null_key": 2, "null_cursor": 1, "repeated_key": 1}


def test_key_profile_is_within_two_percent(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    for row in scans.approx_key_profile(spark, folder).collect():
        keys = row["key_columns"].split(",")
        not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        exact, count = con.execute(
            f"SELECT COUNT(DISTINCT ({', '.join(keys)})) FILTER (WHERE {not_null}), COUNT(*) "
            f"FROM {row['table_name']}").fetchone()
        assert row["row_count"] == count
        assert abs(row["approx_distinct_keys"] - exact) <= 0.02 * exact


def test_preview_is_five_source_rows(spark):
    history = ParquetSource(spark, data_dir("sf0.001")).read("accounts_subscription")
    preview = scans.preview_rows(spark, data_dir("sf0.001"))
    assert preview.count() == 5 and preview.exceptAll(history).count() == 0


def test_ranged_reads_are_whole_whatever_the_bounds(spark):
    folder = data_dir("odd")
    whole = ParquetSource(spark, folder).read("content_changes")
    for lower, upper, n in ((0, 10, 3), (5_000, 6_000, 1), (None, None, 16)):
        got = scans.scan_partitioned(spark, folder, lower=lower, upper=upper, num_ranges=n)
        assert got.count() == whole.count()
        assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0


def test_reader_batch_size_does_not_change_rows(spark):
    folder = data_dir("odd")
    key = "spark.sql.parquet.columnarReaderBatchSize"
    previous = spark.conf.get(key)
    try:
        rows_small = scans.scan_parquet(spark, folder, batch_rows=7).collect()
        rows_large = scans.scan_parquet(spark, folder, batch_rows=131_072).collect()
    finally:
        spark.conf.set(key, previous)
    assert sorted(map(repr, rows_small)) == sorted(map(repr, rows_large))


def test_hot_keys_rank_counts_with_stable_ties(spark):
    rows = [(7,)] * 6 + [(1,)] * 3 + [(2,)] * 3 + [(None,)] * 3 + [(9,)]
    df = spark.createDataFrame(rows, "k bigint")
    got = [(r["key_value"], r["rows"], r["rank"]) for r in
           quality.hot_keys(df, "t", ["k"], k=3).orderBy("rank").collect()]
    assert got == [("7", 6, 1), (None, 3, 2), ("1", 3, 3)]
    share = quality.hot_keys(df, "t", ["k"], k=1).first()["share"]
    assert share == 6 / 16


def test_reconcile_compares_null_nan_and_lists_exactly(spark):
    schema = "id bigint, title string, score double, tags array<string>"
    target = spark.createDataFrame([
        (1, None, float("nan"), ["a", None]),   # equal: null, NaN and list with a null
        (2, "x", 1.0, ["a"]),                     # stale: list differs
        (3, "y", 2.0, None),                      # extra
        (5, "z", 0.0, []),                        # stale: text differs
    ], schema)
    source = spark.createDataFrame([
        (1, None, float("nan"), ["a", None]),
        (2, "x", 1.0, ["a", "b"]),
        (4, "w", 3.0, None),                      # missing
        (5, "Z", 0.0, []),
    ], schema)
    got = {r["id"]: r["issue"] for r in reconcile(target, source, ["id"]).collect()}
    assert got == {2: "stale", 3: "extra", 4: "missing", 5: "stale"}
