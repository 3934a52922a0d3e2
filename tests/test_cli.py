"""The command line runs the report job and the policy load."""

from __future__ import annotations

import json
import os

import pytest

from sluice.__main__ import main, open_source, parser
from tests.conftest import data_dir


def test_report_command_publishes_one_file(spark, workdir, capsys):
    destination = os.path.join(workdir, "reportes")
    assert main(["report", "--source", data_dir("sf0.001"), "--destination", destination]) == 0
    uri = capsys.readouterr().out.strip().splitlines()[-1]
    assert uri.startswith(destination) and uri.endswith(".csv")
    assert [n for n in os.listdir(destination) if n.endswith(".csv")] == [os.path.basename(uri)]


def test_ingest_command_prints_the_audit(spark, workdir, capsys):
    argv = ["ingest", "--source", data_dir("sf0.001"), "--root", workdir, "--at",
            "2025-01-01T00:00:00", "--env", "dev", "--tables", "subscriptions,contents",
            "--full-refresh", "contents"]
    assert main(argv) == 0
    out = capsys.readouterr().out
    assert "'table_name': 'subscriptions'" in out and "'write_mode': 'replace'" in out


def test_unknown_environment_is_refused():
    with pytest.raises(SystemExit):
        parser().parse_args(["ingest", "--source", "s", "--root", "r", "--at", "2025-01-01",
                             "--env", "staging"])


def test_a_jdbc_url_names_a_database(spark, workdir):
    options = os.path.join(workdir, "options.json")
    with open(options, "w") as file:  # made-up credentials
        json.dump({"user": "reader", "password": "made-up", "schema": "crm"}, file)
    source = open_source(spark, "jdbc:postgresql://db/crm", options)
    assert (source.url, source.schema) == ("jdbc:postgresql://db/crm", "crm")
    assert source.options == {"user": "reader", "password": "made-up"}
