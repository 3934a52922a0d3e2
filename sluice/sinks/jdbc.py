"""A JDBC database as a destination for loaded tables.

Rows are written by the executors in parallel batches (``batchsize``), one
connection per task; ``numPartitions`` caps concurrent connections.  Table
names are validated and quoted.  ``column_types`` declares target column
types (``createTableColumnTypes``), for databases whose default mapping of
strings is unsuitable.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from sluice.sources.tables import _quote, check_name, quote_mark

WRITE_MODES = {"replace": "overwrite", "append": "append"}


@dataclass
class JdbcTarget:
    """A database reached by JDBC, written table by table."""

    url: str
    options: dict = field(default_factory=dict)
    schema: str | None = None

    @property
    def quote(self) -> str:
        return quote_mark(self.url)

    def table(self, name: str) -> str:
        qualified = _quote(check_name(name), self.quote)
        if self.schema:
            qualified = f"{_quote(check_name(self.schema, 'schema'), self.quote)}.{qualified}"
        return qualified

    def write(self, df: DataFrame, name: str, mode: str = "append",
              column_types: dict[str, str] | None = None, max_connections: int | None = None) -> None:
        """Write ``df`` into table ``name``; ``mode`` is 'replace' or 'append'."""
        if mode not in WRITE_MODES:
            raise ValueError(f"unknown write mode {mode!r}")
        writer = df.write.format("jdbc").option("url", self.url).option("dbtable", self.table(name))
        for key, value in self.options.items():
            writer = writer.option(key, value)
        if mode == "replace":
            # Keep the table's definition (and grants) and replace its rows.
            writer = writer.option("truncate", "true")
        if column_types:
            declared = ", ".join(f"{_quote(check_name(c, 'column'), self.quote)} {t}"
                                 for c, t in column_types.items())
            writer = writer.option("createTableColumnTypes", declared)
        if max_connections:
            writer = writer.option("numPartitions", str(max_connections))
        writer.mode(WRITE_MODES[mode]).save()
