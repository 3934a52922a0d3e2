"""Policy-driven loads: a registry of tables and modes, per environment.

Reference tables (accounts, plan history, plan catalogue) are replaced on
every run; content tables are merged on their ``updated_at`` cursor unless a
full refresh is forced.  Each environment writes its own dataset (suffix
``_local``, ``_dev`` or ``_prod``) and keeps its own marks there; ``local``
starts from an empty dataset on every run.  The table format does not depend
on the write mode.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.latest import snapshot_as_of
from sluice.plans.ingest import TableSpec, ingest
from sluice.sinks.store import Dataset
from sluice.sources.tables import TableSource

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Environment:
    """Where one environment's dataset lives and whether each run starts empty."""

    name: str
    suffix: str
    fresh_each_run: bool


ENVIRONMENTS = {
    "local": Environment("local", "_local", True),
    "dev": Environment("dev", "_dev", False),
    "prod": Environment("prod", "_prod", False),
}


def environment(name: str) -> Environment:
    """The named environment; unknown names are rejected, never sent to production."""
    if name not in ENVIRONMENTS:
        raise ValueError(f"unknown environment {name!r}; expected one of {sorted(ENVIRONMENTS)}")
    return ENVIRONMENTS[name]


def environment_dataset(spark: SparkSession, root: str, base: str, env: str,
                        run_id: str | None = None) -> Dataset:
    """The environment's dataset; a fresh-each-run environment gets a new folder per run."""
    chosen = environment(env)
    if chosen.fresh_each_run:
        run_id = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S") + \
            "-" + uuid.uuid4().hex[:8]
        root = f"{root.rstrip('/')}/runs/{run_id}"
    return Dataset(spark, root, base + chosen.suffix)


def change_log_reader(log_table: str, instant, keys, cursor, tiebreak) -> Callable[[TableSource], DataFrame]:
    """A reader that rebuilds a table from its change log as of ``instant``."""

    def read(source: TableSource) -> DataFrame:
        return snapshot_as_of(source.read(log_table), instant, keys, cursor, tiebreak)

    return read


#: Hash buckets of the merged content tables: a merge rewrites those that its batch
#: touches.  Fixed, so that a table that starts small keeps its layout as it grows;
#: a table of terabytes wants about one bucket for each 256 MB it will hold.
CONTENT_BUCKETS = 16


def content_registry(instant, buckets: int | None = CONTENT_BUCKETS) -> list[TableSpec]:
    """The five registered tables; contents come from their change logs as of ``instant``."""
    return [
        TableSpec("accounts", mode="replace"),
        TableSpec("accounts_subscription", mode="replace"),
        TableSpec("subscriptions", mode="replace"),
        TableSpec("contents", mode="merge", keys=("content_id",), cursor="updated_at",
                  tiebreak="change_seq", buckets=buckets,
                  reader=change_log_reader("content_changes", instant, ["content_id"],
                                           "updated_at", "change_seq")),
        TableSpec("content_attributes", mode="merge", keys=("content_id", "attr_name"),
                  cursor="updated_at", tiebreak="attr_change_id", buckets=buckets,
                  reader=change_log_reader("content_attribute_changes", instant,
                                           ["content_id", "attr_name"], "updated_at",
                                           "attr_change_id")),
    ]


def database_registry(source: TableSource) -> list[TableSpec]:
    """The registered tables read by their own names, merged on the keys that the database declares.

    A merged table without a declared primary key is an error.
    """
    return [replace(spec, reader=None, tiebreak=None, keys=source.primary_keys(spec.name))
            if spec.mode == "merge" else spec for spec in content_registry(None)]


def policy_ingest(spark: SparkSession, source: TableSource, root: str, instant=None,
                  env: str = "local", tables: Iterable[str] | None = None,
                  full_refresh: Iterable[str] | bool = (), base: str = "churn",
                  run_id: str | None = None, table_format: str | None = None) -> DataFrame:
    """Load the registered tables for one environment and return the run's audit.

    With an ``instant``, contents are rebuilt from their change logs as of then; without one, all
    tables are read by name and merged on the keys that the source declares.
    A retry with the same ``run_id`` reuses that run's dataset (for ``local``)
    and skips the tables the first attempt already published.

    With a ``table_format`` all tables are kept in it, under the dataset's name in the
    catalogue; an environment that starts empty on every run then replaces them all.
    """
    dataset = environment_dataset(spark, root, base, env, run_id)
    specs = database_registry(source) if instant is None else content_registry(instant)
    if table_format:
        specs = [replace(spec, table_format=table_format, buckets=None) for spec in specs]
        full_refresh = True if environment(env).fresh_each_run else full_refresh
    return ingest(spark, source, dataset, specs, tables=tables,
                  full_refresh=full_refresh, run_id=run_id)
