"""CSV files: the single-file report and CSV load files for bulk copies.

Report files follow one dialect: comma separators, one header line, fields
with commas, quotes or line breaks quoted with inner quotes doubled, text
written exactly as stored (no trimming), null as an empty field, and instants
as ``yyyy-MM-dd HH:mm:ss`` with six fractional digits only when the instant
has a fractional second.

A single file needs a single writer: the report is computed in parallel and
staged as Parquet first, so the one task that writes the file only streams
finished rows.  Load files for bulk copies are written in parallel instead.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sources.tables import hadoop_fs, list_children

_REPORT_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "", "emptyValue": '""', "lineSep": "\n",
}


#: Stand-in for a quoted empty field while reading a file whose null marker is
#: the empty field itself; it is turned back into empty text after parsing.
_EMPTY_TEXT = "\u0000empty\u0000"


def _reading(options: dict) -> dict:
    """Options for reading files written with ``options``: a quoted empty field
    is read as empty text, so the writer's empty-value spelling is not reused."""
    return {k: v for k, v in options.items() if k != "emptyValue"}


def report_file_name(prefix: str, run_start: dt.datetime) -> str:
    """``<prefix>_YYYYMMDD_HHMMSS.csv`` for a run starting at ``run_start``."""
    return f"{prefix}_{run_start.strftime('%Y%m%d_%H%M%S')}.csv"


def _instant_text(column: Column) -> Column:
    """The wall-clock time as written, with six digits of a fraction or none."""
    text = column.cast("string")
    return F.when(F.contains(text, F.lit(".")), F.rpad(text, 26, "0")).otherwise(text)


def _as_text(df: DataFrame, headings: Mapping[str, str]) -> DataFrame:
    cols = []
    for field in df.schema.fields:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            column = _instant_text(column)
        cols.append(column.cast("string").alias(headings.get(field.name, field.name)))
    return df.select(*cols)


def write_single_csv(df: DataFrame, folder: str, file_name: str,
                     headings: Mapping[str, str] | None = None) -> str:
    """Write ``df`` as exactly one CSV file ``<folder>/<file_name>``; return its URI.

    The file appears under its final name only once complete: Spark writes
    into a new working folder beside it, and the finished part file is then
    renamed.  On failure no file of that name exists; the working folder
    (created by this call) is removed only after success, so a failed run
    leaves its staged rows for inspection.
    """
    spark = df.sparkSession
    folder = folder.rstrip("/")
    work = f"{folder}/_writing-{uuid.uuid4().hex[:12]}"
    final = f"{folder}/{file_name}"
    fs, jfinal = hadoop_fs(spark, final)
    if fs.exists(jfinal):
        raise FileExistsError(final)
    staged = f"{work}/rows"
    df.write.parquet(staged)
    rows = spark.read.schema(df.schema).parquet(staged)
    text = _as_text(rows, headings or {})
    text.coalesce(1).write.options(**_REPORT_OPTIONS).csv(f"{work}/csv")
    parts = [n for n, is_dir in list_children(spark, f"{work}/csv")
             if not is_dir and n.startswith("part-")]
    if len(parts) > 1:
        raise RuntimeError(f"expected one CSV part, found {len(parts)}")
    if parts:
        _, jpart = hadoop_fs(spark, f"{work}/csv/{parts[0]}")
    else:
        # No rows: Spark wrote no part, so the file is the header line alone.
        _, jpart = hadoop_fs(spark, f"{work}/header.csv")
        out = fs.create(jpart, False)
        out.write(bytearray((",".join(text.columns) + "\n").encode("utf-8")))
        out.close()
    if not fs.rename(jpart, jfinal):
        raise RuntimeError(f"could not place {final}")
    # A checksummed local file system moves the part's hidden checksum along.
    _, jcrc = hadoop_fs(spark, f"{folder}/.{file_name}.crc")
    if fs.exists(jcrc):
        fs.delete(jcrc, False)
    _, jwork = hadoop_fs(spark, work)
    fs.delete(jwork, True)
    return final


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report file back with the given column names and types.

    Columns are taken by position (the header holds display headings) and
    parsed from text, so types are declared, never guessed.
    """
    text_schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(schema))])
    raw = (spark.read.schema(text_schema).options(**_reading(_REPORT_OPTIONS))
           .option("emptyValue", _EMPTY_TEXT).option("multiLine", "true")
           .option("mode", "FAILFAST").csv(path))
    cols = []
    for i, field in enumerate(schema.fields):
        text = F.col(f"c{i}")
        text = F.when(text == F.lit(_EMPTY_TEXT), F.lit("")).otherwise(text)
        cols.append(text.cast(field.dataType).alias(field.name))
    return raw.select(*cols)


#: Load-file dialect: like the report's, plus a null marker so null and empty
#: text stay apart, and infinities spelled as Java prints them.
_LOAD_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N", "emptyValue": '""', "nanValue": "NaN",
    "positiveInf": "Infinity", "negativeInf": "-Infinity",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX", "lineSep": "\n",
}


def _each_text(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to its text columns."""
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f"`{f.name}`") for f in df.schema.fields])


def write_load_files(df: DataFrame, folder: str) -> str:
    """Write CSV load files in parallel (one per task) into a new folder.

    Text that starts with a backslash gets one more, so that none reads as the null marker.
    """
    marked = _each_text(df, lambda text: F.when(text.startswith("\\"), F.concat(F.lit("\\"), text)).otherwise(text))
    marked.write.mode("errorifexists").options(**_LOAD_OPTIONS).csv(folder)
    return folder


def read_load_files(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read CSV load files with the schema declared by their source."""
    rows = (spark.read.schema(schema).options(**_reading(_LOAD_OPTIONS)).option("multiLine", "true")
            .option("mode", "FAILFAST").csv(folder))
    return _each_text(rows, lambda text: F.when(text.startswith("\\"), F.substring(text, F.lit(2), F.length(text))).otherwise(text))
