"""Command line: ``python -m sluice <command>``, or ``spark-submit sluice/__main__.py <command>``.

    report  --source DIR --destination URI [--prefix P] [--plan NAME]
    ingest  --source DIR --root URI --at INSTANT [--env local|dev|prod]
            [--tables a,b] [--full-refresh a,b | --full-refresh-all] [--run-id NAME]

Sources are folders of ``<table>.parquet``; destinations and dataset roots
may be any Hadoop file-system URI.  ``ingest`` prints the run's audit rows.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys
from pathlib import Path

from pyspark.sql import SparkSession

from sluice.plans.policy import ENVIRONMENTS, policy_ingest
from sluice.plans.publish import DEFAULT_PREFIX, report_etl
from sluice.plans.report import DEFAULT_PLAN
from sluice.session import build_session
from sluice.sources.tables import JdbcSource, ParquetSource, TableSource


def _names(text: str | None) -> list[str]:
    return [n.strip() for n in text.split(",") if n.strip()] if text else []


def open_source(spark: SparkSession, where: str, options_file: str | None = None) -> TableSource:
    """The tables of a database, for a ``jdbc:`` URL, or else of a folder of Parquet tables."""
    if not where.startswith("jdbc:"):
        return ParquetSource(spark, where)
    options = json.loads(Path(options_file).read_text()) if options_file else {}
    return JdbcSource(spark, where, options, schema=options.pop("schema", None))


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="sluice", description=__doc__.splitlines()[0])
    commands = top.add_subparsers(dest="command", required=True)
    rep = commands.add_parser("report", help="compute and publish the first-upgrade report")
    rep.add_argument("--destination", required=True)
    rep.add_argument("--prefix", default=DEFAULT_PREFIX)
    rep.add_argument("--plan", default=DEFAULT_PLAN)
    ing = commands.add_parser("ingest", help="load the registered tables for one environment")
    for command in (rep, ing):
        command.add_argument("--source", required=True, help="a folder of Parquet tables, or a database's jdbc: URL")
        command.add_argument("--source-options", default=None,
                             help="JSON file with the database's schema, user, password and other JDBC options")
    ing.add_argument("--root", required=True)
    ing.add_argument("--at", default=None, type=dt.datetime.fromisoformat,
                     help="read contents from their change logs as of this time, not by table name")
    ing.add_argument("--env", default="local", choices=sorted(ENVIRONMENTS))
    ing.add_argument("--tables", default=None, help="comma-separated; all registered when empty")
    ing.add_argument("--run-id", default=None,
                     help="name of the run; a retry with the same name skips finished tables")
    ing.add_argument("--table-format", default=None,
                     help="keep the tables in this format of the session's catalogue, such as iceberg")
    forced = ing.add_mutually_exclusive_group()
    forced.add_argument("--full-refresh", default=None, help="comma-separated tables to reload")
    forced.add_argument("--full-refresh-all", action="store_true")
    return top


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session()
    source = open_source(spark, args.source, args.source_options)
    if args.command == "report":
        print(report_etl(source, args.destination, args.prefix, args.plan))
        return 0
    refresh = True if args.full_refresh_all else _names(args.full_refresh)
    audit = policy_ingest(spark, source, args.root, args.at, env=args.env,
                          tables=_names(args.tables), full_refresh=refresh, run_id=args.run_id,
                          table_format=args.table_format)
    for row in audit.collect():
        print(row.asDict())
    return 0


if __name__ == "__main__":
    sys.exit(main())
