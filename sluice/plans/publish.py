"""Report files: write the report as one CSV, publish it, and the whole report job.

The report job reads only the columns the report needs from the three source
tables, computes the report as one lazy plan, and writes a single CSV named
``<prefix>_YYYYMMDD_HHMMSS.csv`` (from the run's start time) directly under
the destination, which may be any Hadoop file-system URI (a local folder,
``hdfs://``, ``s3a://``...).  Stages run in order and the first failure stops
the job before anything is published.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sluice.functions.columns import select_columns
from sluice.plans import report
from sluice.sinks.csv_files import read_report_csv, report_file_name, write_single_csv
from sluice.sources.tables import TableSource

log = logging.getLogger(__name__)

DEFAULT_PREFIX = "reporte_upgrades"


def write_csv_report(rows: DataFrame, folder: str, prefix: str = DEFAULT_PREFIX,
                     run_start: dt.datetime | None = None) -> str | None:
    """Write report rows as one CSV file with display headings; its URI, or None on failure."""
    run_start = run_start or dt.datetime.now()
    try:
        return write_single_csv(rows, folder, report_file_name(prefix, run_start),
                                report.REPORT_HEADINGS)
    except Exception as exc:
        log.error("writing the report failed: %s", exc)
        return None


def publish_report(rows: DataFrame, destination: str, prefix: str = DEFAULT_PREFIX,
                   run_start: dt.datetime | None = None) -> str:
    """Put the report file under ``destination``; return its full URI.

    Errors are raised, never reported as success; nothing is left under the
    final file name when publishing fails.
    """
    run_start = run_start or dt.datetime.now()
    return write_single_csv(rows, destination, report_file_name(prefix, run_start),
                            report.REPORT_HEADINGS)


def extract_report_tables(source: TableSource) -> list[DataFrame]:
    """The three report tables with only the columns the report uses."""
    return [select_columns(source.read(name), cols)
            for name, cols in report.REPORT_INPUT_COLUMNS.items()]


def report_etl(source: TableSource, destination: str, prefix: str = DEFAULT_PREFIX,
               plan: str = report.DEFAULT_PLAN, run_start: dt.datetime | None = None) -> str:
    """Extract, compute the first-upgrade report, write and publish it; return the URI."""
    run_start = run_start or dt.datetime.now()
    accounts, history, plans = extract_report_tables(source)
    rows = report.first_upgrade_report(accounts, history, plans, plan)
    return publish_report(rows, destination, prefix, run_start)


def read_published_report(spark: SparkSession, uri: str) -> DataFrame:
    """A published report file read back under the report's column names and types."""
    return read_report_csv(spark, uri, report_schema())


def report_schema() -> T.StructType:
    """Names and types of the report's columns."""
    return T.StructType([
        T.StructField("id_cuenta", T.LongType()),
        T.StructField("nombre_cuenta", T.StringType()),
        T.StructField("fecha_creacion_cuenta", T.TimestampNTZType()),
        T.StructField("fecha_primer_upgrade_a_empresarial", T.TimestampNTZType()),
        T.StructField("hizo_upgrade", T.StringType()),
        T.StructField("dias_desde_creacion_hasta_upgrade", T.LongType()),
    ])
