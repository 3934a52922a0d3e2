"""Report CSV dialect, single-file naming, publishing and CSV load files."""

from __future__ import annotations

import datetime as dt
import os
import re

from sluice.jobs import reporting
from sluice.plans import publish, report
from sluice.sinks.csv_files import read_load_files, write_load_files, write_single_csv
from sluice.sources.tables import ParquetSource
from tests.conftest import data_dir, rows_of

RUN = dt.datetime(2025, 3, 4, 5, 6, 7)
HEADER = ("ID CUENTA,Nombre Cuenta,Fecha creación cuenta,Fecha primer upgrade a Empresarial,"
          "Hizo upgrade,Días desde creación hasta upgrade")


def _tricky(spark):
    # Made-up account names covering separators, quotes, line breaks and padding.
    rows = [
        (1, 'Comma, "Quoted" Ltd', dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 2, 12, 0, 0, 500000), "Sí", 3),
        (2, "  padded  ", dt.datetime(2024, 1, 1, 12, 0), None, "Sí", None),
        (3, "line\nbreak", None, dt.datetime(2024, 1, 5), "Sí", None),
        (4, "", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), "Sí", 1),
        (5, None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), "Sí", 1),
        (6, "Ñandú é", dt.datetime(2024, 1, 1), dt.datetime(2023, 12, 31, 12), "Sí", 0),
    ]
    return spark.createDataFrame(rows, publish.report_schema())


def test_single_file_header_dialect_and_round_trip(spark, workdir):
    rows = _tricky(spark)
    uri = publish.write_csv_report(rows, workdir, "reporte", RUN)
    assert uri.endswith("/reporte_20250304_050607.csv")
    assert sorted(os.listdir(workdir)) == ["reporte_20250304_050607.csv"]
    text = open(os.path.join(workdir, "reporte_20250304_050607.csv"), encoding="utf-8").read()
    lines = text.split("\n")
    assert lines[0] == HEADER
    assert '"Comma, ""Quoted"" Ltd"' in text
    assert "2024-01-02 12:00:00.500000" in text and "2024-01-01 00:00:00," in text
    assert ",  padded  ," in text
    assert '\n4,"",' in text and "\n5,,2024" in text
    back = publish.read_published_report(spark, uri)
    assert sorted(back.collect()) == sorted(rows.collect())


def test_failed_write_returns_no_name_and_leaves_no_file(spark, workdir):
    rows = _tricky(spark)
    assert publish.write_csv_report(rows, workdir, "r", RUN) is not None
    assert publish.write_csv_report(rows, workdir, "r", RUN) is None
    assert [n for n in os.listdir(workdir) if n.endswith(".csv")] == ["r_20250304_050607.csv"]


def test_report_etl_publishes_under_prefix(spark, workdir):
    source = ParquetSource(spark, data_dir("sf0.001"))
    destination = os.path.join(workdir, "bucket", "reportes")
    uri = publish.report_etl(source, destination, "reporte_upgrades", run_start=RUN)
    assert uri == f"{destination}/reporte_upgrades_20250304_050607.csv"
    back = publish.read_published_report(spark, uri)
    expected = report.first_upgrade_report(*publish.extract_report_tables(source))
    assert sorted(back.collect()) == sorted(expected.collect())
    assert os.listdir(destination) == ["reporte_upgrades_20250304_050607.csv"]


def test_empty_report_is_header_only(spark, workdir):
    empty = spark.createDataFrame([], publish.report_schema())
    uri = publish.write_csv_report(empty, workdir, "empty", RUN)
    assert open(uri, encoding="utf-8").read() == HEADER + "\n"


def test_load_files_round_trip_exactly(spark, workdir):
    flows = ParquetSource(spark, data_dir("odd")).read("network_flows")
    folder = write_load_files(flows, os.path.join(workdir, "files"))
    back = read_load_files(spark, folder, flows.schema)
    assert back.schema == flows.schema
    assert back.exceptAll(flows).count() == 0 and flows.exceptAll(back).count() == 0


def test_load_files_keep_null_apart_from_empty_text(spark, workdir):
    df = spark.createDataFrame([("",), (None,), (" a, \"b\" ",), ("\\N-like",)], "s string")
    back = read_load_files(spark, write_load_files(df, os.path.join(workdir, "f")), df.schema)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_report_job_publishes_nothing_when_a_stage_fails(spark, workdir):
    destination = os.path.join(workdir, "reportes")
    source = ParquetSource(spark, data_dir("sf0.001"), tables=("accounts", "subscriptions"))
    try:
        publish.report_etl(source, destination, "r", run_start=RUN)
        raise AssertionError("a missing table must fail the job")
    except KeyError:
        pass
    assert not os.path.exists(destination) or not [
        n for n in os.listdir(destination) if n.endswith(".csv")]


def test_failed_publish_raises_and_never_overwrites(spark, workdir):
    rows = _tricky(spark)
    first = publish.publish_report(rows, workdir, "p", RUN)
    try:
        publish.publish_report(rows, workdir, "p", RUN)
        raise AssertionError("publishing over an existing report must fail")
    except FileExistsError:
        pass
    assert [n for n in os.listdir(workdir) if n.endswith(".csv")] == [os.path.basename(first)]


def test_failed_write_keeps_its_staged_copy_and_publishes_nothing(spark, workdir):
    failing = _tricky(spark).where("assert_true(id_cuenta < 0) IS NULL")
    try:
        publish.publish_report(failing, workdir, "f", RUN)
        raise AssertionError("a failing computation must fail the publish")
    except Exception as exc:
        assert not isinstance(exc, AssertionError)
    names = os.listdir(workdir)
    assert not [n for n in names if n.endswith(".csv")]
    assert [n for n in names if n.startswith("_writing-")]


def test_publish_job_reports_uri_and_row_count(spark):
    row = reporting.publish_report(spark, data_dir("sf0.001")).first()
    expected = reporting.first_upgrade_report(spark, data_dir("sf0.001")).count()
    assert row["row_count"] == expected
    assert re.search(r"/reportes/reporte_upgrades_\d{8}_\d{6}\.csv$", row["uri"])


def test_texts_like_the_null_marker_and_instants_of_any_zone_stay_exact(spark, workdir):
    rows = spark.sql(r"""SELECT * FROM VALUES (1, r'\N', TIMESTAMP_NTZ'2024-09-08 00:30:00'),
        (2, r'\\N', TIMESTAMP_NTZ'2024-09-08 00:30:00.5'), (3, NULL, NULL), (4, '', NULL), (5, r'\', NULL) t(id, text, at)""")
    back = read_load_files(spark, write_load_files(rows, f"{workdir}/load"), rows.schema)
    assert rows_of(back) == rows_of(rows)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Santiago")  # has no 00:30 on that day
        path = write_single_csv(rows.select("id", "at"), workdir, "report.csv")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    lines = spark.read.text(path).collect()
    assert {"1,2024-09-08 00:30:00", "2,2024-09-08 00:30:00.500000"} <= {r["value"] for r in lines}
