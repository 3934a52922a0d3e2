"""Loads in the order of declared foreign keys; rows whose parent is missing are held back."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators import loads
from sluice.sinks.store import Dataset

REPORT = ("table_name string, constraint_name string, referenced_table string, missing_key bigint, "
          "held_rows bigint, load_step int")


@dataclass(frozen=True)
class ForeignKey:
    """A column whose values are keys of the table ``parent``."""

    name: str
    table: str
    column: str
    parent: str


def foreign_keys(constraints: DataFrame, tables: Mapping[str, DataFrame]) -> list[ForeignKey]:
    """The foreign keys among ``tables``, from one row per column of each declared constraint.

    A foreign key refers to the table whose primary key has exactly its columns.
    """
    columns: dict[tuple[str, str, str], list[str]] = defaultdict(list)
    for r in constraints.orderBy("position").collect():  # a database's schema, not its data
        columns[r["table_name"], r["constraint_name"], r["constraint_type"]].append(r["column_name"])
    parents = {frozenset(c): table for (table, _, kind), c in columns.items() if kind == "PRIMARY KEY"}
    found = []
    for (table, name, kind), own in columns.items():
        if kind == "FOREIGN KEY" and table in tables:
            parent = parents.get(frozenset(own))
            if parent not in tables or len(own) != 1:
                raise ValueError(f"{table}.{name}: no loaded table has the one-column primary key {own}")
            found.append(ForeignKey(name, table, own[0], parent))
    return found


def referential_load(dataset: Dataset, tables: Mapping[str, DataFrame], constraints: DataFrame) -> DataFrame:
    """Load ``tables`` parents first, and return the missing parents with the rows that each held back.

    A row is held back if one of its foreign keys is not null and not among the loaded keys
    of the table it refers to; so are, in turn, rows that refer to it.  Held-back rows go
    to the table ``<name>_held_back``.  ``load_step`` is one more than the highest among the
    tables referred to.  Tables that refer to each other in a circle are an error.

    References are counted per value before they are compared with the loaded keys, so a
    parent that much of a table refers to is one row there.
    """
    keys = foreign_keys(constraints, tables)
    parents = {name: {k.parent for k in keys if k.table == name} for name in tables}
    steps: dict[str, int] = {}
    reports = []
    for name in TopologicalSorter(parents).static_order():
        steps[name] = 1 + max((steps[p] for p in parents[name]), default=-1)
        own = [k for k in keys if k.table == name]
        if not own:
            loads.replace_load(dataset.table(name), tables[name])
            continue
        arrived = dataset.table(f"{name}_arrived")
        loads.replace_load(arrived, tables[name])
        rows, held = arrived.read(), F.lit(False)
        for key in own:
            known = dataset.table(key.parent).read().select(F.col(key.column).alias("missing_key"))
            missing = dataset.table(f"{name}_missing_{key.column}")
            loads.replace_load(missing, rows.where(F.col(key.column).isNotNull())
                               .groupBy(F.col(key.column).alias("missing_key")).agg(F.count("*").alias("held_rows"))
                               .join(known, "missing_key", "left_anti"))
            reports.append(missing.read().select(
                F.lit(name).alias("table_name"), F.lit(key.name).alias("constraint_name"),
                F.lit(key.parent).alias("referenced_table"), F.col("missing_key").cast("bigint").alias("missing_key"),
                "held_rows", F.lit(steps[name]).alias("load_step")))
            flag = f"_held_by_{key.column}"
            rows = rows.join(missing.read().select(F.col("missing_key").alias(key.column), F.lit(True).alias(flag)),
                             key.column, "left")
            held |= F.coalesce(flag, F.lit(False))
        columns = tables[name].columns
        loads.replace_load(dataset.table(name), rows.where(~held).select(columns))
        loads.replace_load(dataset.table(f"{name}_held_back"), rows.where(held).select(columns))
    return reduce(DataFrame.unionByName, reports, dataset.spark.createDataFrame([], REPORT))
