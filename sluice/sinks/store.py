"""A destination dataset of versioned Parquet tables with their cursor marks.

Plain Parquet cannot be overwritten while it is being read, and a load must
publish its rows and its incremental mark together.  Each table therefore keeps

    <dataset>/<table>/data/<version folder>/   Parquet written by Spark
    <dataset>/<table>/_commits/<n>.json       which folders form version n,
                                              its schema, mark and row count

A load writes new data folders first and then creates the next commit file in
one atomic rename.  Readers always use the newest commit, so a load that stops
half-way leaves the previous version (and its mark) intact; its folders are
simply never referenced.  Only one writer per table is assumed; a second
writer racing for the same commit number fails instead of overwriting.
Where a table format with row-level merge (Delta, Iceberg) is installed, its
``MERGE INTO`` is the better tool for very large targets.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sources.tables import check_name, hadoop_fs, list_children

_COMMIT_DIGITS = 12

#: Partition column of bucketed tables; it names folders and is not stored in rows.
BUCKET_COLUMN = "_bucket"


def bucket_of(keys, count: int) -> Column:
    """Bucket number of each row: a 64-bit hash of its key columns, modulo ``count``."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(count)).cast("int")


@dataclass(frozen=True)
class BucketLayout:
    """Which data folders hold each bucket of a bucketed table.

    Rows are spread over ``count`` buckets by a hash of ``keys``; a merge
    rewrites only the buckets its batch keys fall into and carries the
    folders of all other buckets over to the next version unchanged.
    """

    count: int
    keys: tuple[str, ...]
    entries: dict[int, tuple[str, ...]]

    def to_json(self) -> dict:
        return {"count": self.count, "keys": list(self.keys),
                "entries": {str(b): list(e) for b, e in sorted(self.entries.items())}}

    @classmethod
    def from_json(cls, doc: dict) -> "BucketLayout":
        return cls(int(doc["count"]), tuple(doc["keys"]),
                   {int(b): tuple(e) for b, e in doc["entries"].items()})

    def data(self) -> list[str]:
        return [e for b in sorted(self.entries) for e in self.entries[b]]


@dataclass(frozen=True)
class Commit:
    """One published version of a table."""

    version: int
    data: tuple[str, ...]
    schema: T.StructType
    mark: object = None
    mark_type: str | None = None
    rows: int | None = None
    mode: str | None = None
    run_id: str | None = None
    extra: dict = field(default_factory=dict)


def _mark_to_text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    return str(value)


def _mark_from_text(text: str | None, type_name: str | None):
    if text is None:
        return None
    if type_name in ("timestamp_ntz", "timestamp"):
        return dt.datetime.fromisoformat(text)
    if type_name == "date":
        return dt.date.fromisoformat(text)
    if type_name in ("bigint", "int", "smallint", "tinyint"):
        return int(text)
    if type_name in ("double", "float"):
        return float(text)
    return text


def by_bucket(df: DataFrame, keys, count: int) -> DataFrame:
    """Rows with their bucket number, brought together by it before they are written.

    Each bucket then has one file, or several where it is large, however many
    tasks the rows come from.
    """
    return df.withColumn(BUCKET_COLUMN, bucket_of(keys, count)).hint("rebalance", BUCKET_COLUMN)


class StoredTable:
    """A table inside a dataset: versions, current rows and cursor mark."""

    def __init__(self, spark: SparkSession, path: str, name: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name
        self._commits: dict[int, Commit] = {}

    # -- reading -----------------------------------------------------------
    def _commit_names(self) -> list[int]:
        found = []
        for entry, is_dir in list_children(self.spark, f"{self.path}/_commits"):
            if not is_dir and entry.endswith(".json") and entry[:-5].isdigit():
                found.append(int(entry[:-5]))
        return sorted(found)

    def _read_text(self, path: str) -> str:
        fs, jpath = hadoop_fs(self.spark, path)
        stream = fs.open(jpath)
        try:
            jvm = self.spark.sparkContext._jvm
            return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def commit_at(self, version: int) -> Commit:
        """A published version (commit files never change once published)."""
        if version not in self._commits:
            self._commits[version] = self._load_commit(version)
        return self._commits[version]

    def _load_commit(self, version: int) -> Commit:
        doc = json.loads(self._read_text(f"{self.path}/_commits/{version:0{_COMMIT_DIGITS}d}.json"))
        return Commit(version=doc["version"], data=tuple(doc["data"]),
                      schema=T.StructType.fromJson(json.loads(doc["schema"])),
                      mark=_mark_from_text(doc.get("mark"), doc.get("mark_type")),
                      mark_type=doc.get("mark_type"), rows=doc.get("rows"),
                      mode=doc.get("mode"), run_id=doc.get("run_id"),
                      extra=doc.get("extra") or {})

    def versions(self) -> list[Commit]:
        """Every published version, oldest first."""
        return [self.commit_at(v) for v in self._commit_names()]

    def current(self) -> Commit | None:
        """The newest published version, or None for a table never loaded."""
        versions = self._commit_names()
        return self.commit_at(versions[-1]) if versions else None

    def exists(self) -> bool:
        return self.current() is not None

    @staticmethod
    def layout(commit: Commit | None) -> BucketLayout | None:
        """The bucket layout of a version, or None for an unbucketed table."""
        if commit is None or "buckets" not in (commit.extra or {}):
            return None
        return BucketLayout.from_json(commit.extra["buckets"])

    def read_entries(self, entries, schema: T.StructType) -> DataFrame:
        """Rows of the given data folders, read with ``schema``."""
        paths = [f"{self.path}/data/{e}" for e in entries]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def mark(self):
        """The stored incremental mark (None when never set)."""
        commit = self.current()
        return commit.mark if commit else None

    def read(self, commit: Commit | None = None) -> DataFrame:
        """The rows of a version (the newest by default)."""
        commit = commit or self.current()
        if commit is None:
            raise KeyError(f"table {self.name} has never been loaded")
        paths = [f"{self.path}/data/{d}" for d in commit.data]
        if not paths:
            return self.spark.createDataFrame([], commit.schema)
        return self.spark.read.schema(commit.schema).parquet(*paths)

    # -- writing -----------------------------------------------------------
    def new_data_folder(self) -> str:
        """A fresh folder name for data of the next version."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"{stamp}-{uuid.uuid4().hex[:12]}"

    def write_data(self, df: DataFrame, folder: str | None = None) -> str:
        """Write rows into a new data folder (not yet visible to readers)."""
        folder = folder or self.new_data_folder()
        df.write.mode("errorifexists").parquet(f"{self.path}/data/{folder}")
        return folder

    def adopt(self, path: str) -> str:
        """Move a folder of rows written for this table into its data; the new folder name."""
        folder = self.new_data_folder()
        fs, source = hadoop_fs(self.spark, path)
        _, data_root = hadoop_fs(self.spark, f"{self.path}/data")
        fs.mkdirs(data_root)
        _, target = hadoop_fs(self.spark, f"{self.path}/data/{folder}")
        if not fs.rename(source, target):
            raise RuntimeError(f"could not move {path} into {self.name}")
        return folder

    def write_buckets(self, df: DataFrame, keys, count: int) -> tuple[str, dict[int, str]]:
        """Write rows partitioned into hash buckets; the folder and each bucket's entry."""
        folder = self.new_data_folder()
        path = f"{self.path}/data/{folder}"
        by_bucket(df, keys, count) \
          .write.mode("errorifexists").partitionBy(BUCKET_COLUMN).parquet(path)
        prefix = f"{BUCKET_COLUMN}="
        return folder, {int(name[len(prefix):]): f"{folder}/{name}"
                        for name, is_dir in list_children(self.spark, path)
                        if is_dir and name.startswith(prefix)}

    def publish(self, data: list[str], schema: T.StructType, mark=None,
                mark_type: str | None = None, rows: int | None = None,
                mode: str | None = None, run_id: str | None = None,
                extra: dict | None = None) -> Commit:
        """Make a new version visible: data folders and mark in one atomic step."""
        previous = self.current()
        version = previous.version + 1 if previous else 1
        doc = {"version": version, "data": list(data), "schema": schema.json(),
               "mark": _mark_to_text(mark), "mark_type": mark_type, "rows": rows,
               "mode": mode, "run_id": run_id, "extra": extra or {},
               "published_at": dt.datetime.now(dt.timezone.utc).isoformat()}
        final = f"{self.path}/_commits/{version:0{_COMMIT_DIGITS}d}.json"
        staging = f"{self.path}/_commits/.{version}-{uuid.uuid4().hex}.tmp"
        fs, jstaging = hadoop_fs(self.spark, staging)
        out = fs.create(jstaging, False)
        try:
            out.write(bytearray(json.dumps(doc).encode("utf-8")))
        finally:
            out.close()
        _, jfinal = hadoop_fs(self.spark, final)
        if not fs.rename(jstaging, jfinal):
            fs.delete(jstaging, False)
            raise RuntimeError(f"concurrent load of {self.name}: version {version} already exists")
        return self.commit_at(version)


class Dataset:
    """A destination namespace: one folder holding many stored tables."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.name = check_name(name, "dataset")
        self.path = f"{root.rstrip('/')}/{self.name}"

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{check_name(name)}", name)

    def table_names(self) -> list[str]:
        return [n for n, is_dir in list_children(self.spark, self.path)
                if is_dir and self.table(n).exists()]

    def _branches(self, stored: StoredTable, commit: Commit) -> list[str]:
        """One SELECT for each set of columns that the version's folders hold, columns by name."""
        alike: dict[tuple[str, ...], list[str]] = {}
        columns: dict[str, tuple[str, ...]] = {}
        for entry in commit.data:
            load = entry.split("/")[0]
            if load not in columns:
                columns[load] = tuple(sorted(self.spark.read.parquet(f"{stored.path}/data/{load}").columns))
            alike.setdefault(columns[load], []).append(entry)
        return ["SELECT {} FROM parquet.`{}/data/{{{}}}`".format(
            ", ".join(f"CAST({f'`{f.name}`' if f.name in held else 'NULL'} AS {f.dataType.simpleString()}) AS `{f.name}`"
                      for f in commit.schema.fields), stored.path, ",".join(entries))
                for held, entries in alike.items()]

    def register(self, table: str, catalog_database: str | None = None) -> str:
        """Expose the table's current version in the Spark catalog as ``db.table``.

        The catalog entry is a view over the exact data folders of the newest
        version, so readers by name never see unpublished folders.
        """
        database = check_name(catalog_database or self.name, "database")
        stored = self.table(table)
        commit = stored.current()
        if commit is None:
            raise KeyError(f"table {table} has never been loaded")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.path}/_catalog'")
        if commit.data:
            body = " UNION ALL ".join(self._branches(stored, commit))
        else:
            cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                             for f in commit.schema.fields)
            body = f"SELECT {cols} WHERE 1 = 0"
        self.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{table}` AS {body}")
        return f"{database}.{table}"
