"""Every job that has a reference statement returns exactly its rows.

Each job in ``sluice.jobs`` with a ``<NAME>_SQL`` constant beside it is run on
the small test tables and on the odd tables (nulls, repeats, repeated keys),
and compared with DuckDB running that statement over the same files: same
column names, same multiset of rows.
"""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import data_dir, duck, rows_of, sql_rows

MODULES = ["reporting", "churn", "activity", "incremental", "upkeep", "loading", "scans", "streams"]


def _cases():
    cases = []
    for module_name in MODULES:
        module = importlib.import_module(f"sluice.jobs.{module_name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and attr.isupper():
                name = attr[:-4].lower()
                if callable(getattr(module, name, None)):
                    cases.append((module_name, name))
    return sorted(cases)


CASES = _cases()


def test_every_job_module_has_statements():
    assert len(CASES) >= 70


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module_name,name", CASES)
def test_job_matches_reference_sql(spark, module_name, name, folder):
    module = importlib.import_module(f"sluice.jobs.{module_name}")
    source = data_dir(folder)
    df = getattr(module, name)(spark, source)
    con = duck(source)
    sql = getattr(module, f"{name.upper()}_SQL")
    expected_cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert df.columns == expected_cols
    assert rows_of(df) == sql_rows(con, sql)
