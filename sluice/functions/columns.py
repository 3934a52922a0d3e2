"""Column lists: parse, project, drop and per-table allow-lists."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_columns(columns: str | Sequence[str] | None) -> list[str] | None:
    """'*' (or None) -> None meaning all; 'a, b' / ['a', 'b'] / ('a', 'b') -> names.

    Spaces around names in a comma-separated string are ignored; names are
    otherwise taken exactly.
    """
    if columns is None:
        return None
    if isinstance(columns, str):
        if columns.strip() == "*":
            return None
        names = [part.strip() for part in columns.split(",")]
    else:
        names = list(columns)
    if not names or any(not isinstance(n, str) or not n for n in names):
        raise ValueError(f"bad column list: {columns!r}")
    return names


def _col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def select_columns(df: DataFrame, columns: str | Sequence[str] | None = "*") -> DataFrame:
    """Project onto a column list in the order given; unknown names are errors."""
    names = parse_columns(columns)
    if names is None:
        return df
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"unknown columns: {missing}")
    return df.select(*[_col(n) for n in names])


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove columns; a name the table lacks is an error."""
    missing = [n for n in columns if n not in df.columns]
    if missing:
        raise KeyError(f"unknown columns: {missing}")
    return df.drop(*columns)


def parse_allow_list(spec: str | Mapping[str, Sequence[str]] | None) -> dict[str, list[str]]:
    """A per-table column allow-list from JSON text or a mapping."""
    if spec is None:
        return {}
    if isinstance(spec, str):
        spec = json.loads(spec)
    if not isinstance(spec, Mapping):
        raise ValueError("column allow-list must be a JSON object")
    return {str(t): list(cols) for t, cols in spec.items()}


def allow_list_adapter(spec) -> Callable[[DataFrame, str], DataFrame]:
    """Table adapter applying a per-table allow-list; other tables load whole."""
    allow = parse_allow_list(spec)

    def adapt(df: DataFrame, table: str) -> DataFrame:
        return select_columns(df, allow[table]) if table in allow else df

    return adapt


def drop_adapter(table: str, columns: Sequence[str]) -> Callable[[DataFrame, str], DataFrame]:
    """Table adapter removing columns from one named table only."""

    def adapt(df: DataFrame, name: str) -> DataFrame:
        return drop_columns(df, columns) if name == table else df

    return adapt
