"""JDBC source: identifiers are validated and quoted, ranged reads get Spark's
partitioning options.  Spark's reader is replaced by a recorder, so no
database is needed; what Spark does with the options is Spark's own."""

from __future__ import annotations

import pytest

from sluice.sinks.jdbc import JdbcTarget
from sluice.sources.tables import JdbcSource


class _Reader:
    """Records options the way ``spark.read.format('jdbc')`` receives them."""

    def __init__(self, log, bounds=(5, 905)):
        self.options = {}
        self.log = log
        self.bounds = bounds

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        self.log.append(dict(self.options))
        return self

    def first(self):
        return {"lo": self.bounds[0], "hi": self.bounds[1]}


def _source(log, **kw):
    # Made-up connection details for the test; nothing connects to them.
    source = JdbcSource(spark=None, url="jdbc:postgresql://db:5432/crm?sslmode=require",
                        options={"user": "reader", "fetchsize": "10000"}, **kw)
    source._reader = lambda: _Reader(log).option("url", source.url)
    return source


def test_table_names_are_quoted_with_schema():
    log = []
    _source(log, schema="public").read("accounts")
    assert log[-1]["dbtable"] == '"public"."accounts"'


def test_bad_names_never_reach_statements():
    log = []
    with pytest.raises(ValueError):
        _source(log).read('accounts"; drop table x; --')
    with pytest.raises(ValueError):
        _source(log).read_ranges("accounts", "id) or (1=1", 0, 10, 2)
    assert log == []


def test_ranged_read_sets_partitioning_options():
    log = []
    _source(log).read_ranges("unsw_flow", "stime", 100, 900, 8)
    opts = log[-1]
    assert opts["partitionColumn"] == '"stime"'
    assert (opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("100", "900", "8")
    assert opts["dbtable"] == '"unsw_flow"'


def test_missing_bounds_come_from_one_aggregate_statement():
    log = []
    _source(log).read_ranges("unsw_flow", "stime", None, None, 4)
    assert log[0]["query"] == 'SELECT MIN("stime") AS lo, MAX("stime") AS hi FROM "unsw_flow"'
    assert (log[1]["lowerBound"], log[1]["upperBound"]) == ("5", "905")


class _Writer:
    def __init__(self, log):
        self.log = log
        self.options = {}

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def mode(self, mode):
        self.options["mode"] = mode
        return self

    def save(self):
        self.log.append(dict(self.options))


class _Frame:
    def __init__(self, log):
        self.write = _Writer(log)


def test_jdbc_target_replaces_by_truncating_and_declares_types():
    log = []
    # Made-up connection details for the test; nothing connects to them.
    target = JdbcTarget("jdbc:postgresql://db:5432/lake", {"batchsize": "5000"}, schema="staging")
    target.write(_Frame(log), "unsw_flow", "replace", column_types={"srcip": "VARCHAR(64)"},
                 max_connections=16)
    opts = log[-1]
    assert opts["dbtable"] == '"staging"."unsw_flow"' and opts["mode"] == "overwrite"
    assert opts["truncate"] == "true" and opts["numPartitions"] == "16"
    assert opts["createTableColumnTypes"] == '"srcip" VARCHAR(64)'
    with pytest.raises(ValueError):
        target.write(_Frame(log), "unsw_flow", "merge")


def test_names_are_quoted_the_way_the_database_reads_them():
    # Made-up addresses for the test; nothing connects to them.
    mysql = JdbcSource(spark=None, url="jdbc:mysql://db:3306/rfam")
    assert mysql._table("family") == "`family`"
    assert JdbcTarget("jdbc:mariadb://db/rfam", schema="rfam").table("family") == "`rfam`.`family`"
    assert JdbcTarget("jdbc:postgresql://db/crm").table("accounts") == '"accounts"'


class _Rows:
    """A JDBC result set over a list of dicts."""

    def __init__(self, rows):
        self.rows = iter(rows)

    def next(self):
        self.row = next(self.rows, None)
        return self.row is not None

    def getObject(self, column):
        return self.row[column]

    getString = getObject


def test_primary_keys_come_from_metadata_in_their_declared_order():
    class Connection:
        asked = []

        def getMetaData(self):
            return self

        def getCatalog(self):
            return "crm"

        def getPrimaryKeys(self, *names):
            self.asked.append(names)
            return _Rows([{"COLUMN_NAME": "attr_name", "KEY_SEQ": 2}, {"COLUMN_NAME": "content_id", "KEY_SEQ": 1}])

        def close(self):
            self.asked.append("closed")

    from types import SimpleNamespace as Ns
    connection = Connection()
    java = Ns(util=Ns(Properties=lambda: None), sql=Ns(DriverManager=Ns(getConnection=lambda url, props: connection)))
    spark = Ns(sparkContext=Ns(_jvm=Ns(java=java)))
    source = JdbcSource(spark=spark, url="jdbc:postgresql://db/crm", schema="public")
    assert source.primary_keys("content_attributes") == ("content_id", "attr_name")
    assert connection.asked == [("crm", "public", "content_attributes"), "closed"]
