"""Source databases as sets of named tables.

A source hands out lazy DataFrames, so column lists and cursor filters applied
later reach the scan (Parquet pushdown, or the JDBC ``WHERE`` clause).  Two
kinds exist: a folder holding one Parquet table per name, and a JDBC database.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_$]*$")


def check_name(name: str, what: str = "table") -> str:
    """Reject names that could smuggle text into a path or statement."""
    if not isinstance(name, str) or not _NAME.match(name):
        raise ValueError(f"invalid {what} name: {name!r}")
    return name


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system object and ``Path`` for a URI (local, HDFS, S3A...)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of each entry directly under a folder; [] if absent."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted((st.getPath().getName(), st.isDirectory()) for st in fs.listStatus(jpath))


class TableSource:
    """A database seen as named tables."""

    def names(self) -> list[str]:
        raise NotImplementedError

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        raise NotImplementedError

    def primary_keys(self, name: str) -> tuple[str, ...]:
        """The columns of the table's declared primary key in their order; none if it declares none."""
        raise NotImplementedError

    def read_ranges(self, name: str, column: str, lower: int | None, upper: int | None,
                    num_ranges: int) -> DataFrame:
        """Read a table split into ``num_ranges`` parallel ranges of a numeric column.

        Bounds only decide where the ranges split; rows outside them are read
        by the first and last range, so the result is always the whole table.
        Missing bounds are taken from the column's range in the source.
        """
        raise NotImplementedError

    def read_many(self, names) -> dict[str, DataFrame]:
        """Frames for a chosen subset of tables; an unknown name is an error."""
        known = set(self.names())
        missing = [n for n in names if n not in known]
        if missing:
            raise KeyError(f"tables not in source: {missing}")
        return {n: self.read(n) for n in names}


@dataclass
class ParquetSource(TableSource):
    """A folder with one Parquet table per name: ``<root>/<name>.parquet``.

    A named schema is a sub-folder, ``<root>/<schema>/<name>.parquet``.  Each
    table may be one file or a folder of part files.  When the folder is shared
    with other databases, ``tables`` names the ones that belong to this source.
    """

    spark: SparkSession
    root: str
    suffix: str = ".parquet"
    tables: tuple[str, ...] | None = None

    def path(self, name: str, schema: str | None = None) -> str:
        check_name(name)
        base = self.root.rstrip("/")
        if schema:
            base = f"{base}/{check_name(schema, 'schema')}"
        return f"{base}/{name}{self.suffix}"

    def names(self) -> list[str]:
        found = [n[: -len(self.suffix)] for n, _ in list_children(self.spark, self.root)
                 if n.endswith(self.suffix) and not n.startswith(("_", "."))]
        if self.tables is not None:
            found = [n for n in found if n in set(self.tables)]
        return found

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        if self.tables is not None and name not in self.tables:
            raise KeyError(f"table not in source: {name}")
        path = self.path(name, schema)
        fs, jpath = hadoop_fs(self.spark, path)
        if not fs.exists(jpath):
            raise KeyError(f"table not in source: {name}")
        return self.spark.read.parquet(path)

    def primary_keys(self, name: str) -> tuple[str, ...]:
        """Read from the table ``table_constraints``, one row per column of a constraint."""
        declared = self.read("table_constraints").where(
            (F.col("table_name") == name) & (F.col("constraint_type") == "PRIMARY KEY"))
        return tuple(r[0] for r in declared.orderBy("position").select("column_name").collect())

    def read_ranges(self, name: str, column: str, lower: int | None, upper: int | None,
                    num_ranges: int) -> DataFrame:
        # Parquet is splittable: Spark already reads each file in parallel
        # splits, so ranges add nothing but repeated scans.  The column is
        # still checked so a bad request fails the same way for every source.
        df = self.read(name)
        if column not in df.columns:
            raise KeyError(f"no column {column!r} in {name}")
        if num_ranges < 1:
            raise ValueError("num_ranges must be at least 1")
        return df


def quote_mark(url: str) -> str:
    """What a database quotes names with: a backtick in MySQL and MariaDB, else a double quote."""
    return "`" if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'


def _quote(identifier: str, quote: str) -> str:
    return quote + identifier.replace(quote, quote * 2) + quote


@dataclass
class JdbcSource(TableSource):
    """A JDBC database (PostgreSQL, MySQL...).

    ``options`` are Spark JDBC options (``user``, ``password``, ``driver``,
    ``fetchsize``, ``sslmode`` in the URL...).  Names are validated and quoted,
    never pasted into statement text.
    """

    spark: SparkSession
    url: str
    options: dict = field(default_factory=dict)
    schema: str | None = None

    @property
    def quote(self) -> str:
        return quote_mark(self.url)

    def _table(self, name: str, schema: str | None = None) -> str:
        schema = schema or self.schema
        qualified = _quote(check_name(name), self.quote)
        if schema:
            qualified = f"{_quote(check_name(schema, 'schema'), self.quote)}.{qualified}"
        return qualified

    def _reader(self):
        reader = self.spark.read.format("jdbc").option("url", self.url)
        reader = reader.option("preferTimestampNTZ", "true")
        for key, value in self.options.items():
            reader = reader.option(key, value)
        return reader

    def _metadata(self, list_rows, column: str, order: str) -> list[str]:
        """One column of what ``list_rows`` asks of the database's own catalogue, sorted by ``order``."""
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for key in ("user", "password"):
            if key in self.options:
                props.setProperty(key, str(self.options[key]))
        if "driver" in self.options:
            jvm.java.lang.Class.forName(self.options["driver"])
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            rs = list_rows(conn)
            found = []
            while rs.next():
                found.append((rs.getObject(order), rs.getString(column)))
            return [name for _, name in sorted(found)]
        finally:
            conn.close()

    def names(self) -> list[str]:
        """Table names from the database's own catalogue (JDBC metadata)."""
        types = self.spark.sparkContext._gateway.new_array(self.spark.sparkContext._jvm.java.lang.String, 1)
        types[0] = "TABLE"
        return self._metadata(lambda conn: conn.getMetaData().getTables(conn.getCatalog(), self.schema, "%", types),
                              "TABLE_NAME", "TABLE_NAME")

    def primary_keys(self, name: str) -> tuple[str, ...]:
        """Key columns from the database's own catalogue (JDBC metadata)."""
        return tuple(self._metadata(
            lambda conn: conn.getMetaData().getPrimaryKeys(conn.getCatalog(), self.schema, check_name(name)),
            "COLUMN_NAME", "KEY_SEQ"))

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        return self._reader().option("dbtable", self._table(name, schema)).load()

    def read_ranges(self, name: str, column: str, lower: int | None, upper: int | None,
                    num_ranges: int) -> DataFrame:
        quoted = _quote(check_name(column, "column"), self.quote)
        if lower is None or upper is None:
            # One aggregate statement, run by the database.
            bounds = (self._reader().option(
                "query", f"SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {self._table(name)}")
                .load().first())
            lower = bounds["lo"] if lower is None else lower
            upper = bounds["hi"] if upper is None else upper
        if lower is None or upper is None or lower >= upper:
            return self.read(name)
        return (self._reader().option("dbtable", self._table(name))
                .option("partitionColumn", quoted)
                .option("lowerBound", str(lower)).option("upperBound", str(upper))
                .option("numPartitions", str(num_ranges)).load())
