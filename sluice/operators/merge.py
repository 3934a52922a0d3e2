"""Set logic of the write modes, as DataFrame plans.

``upsert`` is the key-based merge (the batch row wins); ``newest_wins`` only
lets a row replace a stored one with a greater ordering tuple, which makes it
safe to apply to replayed or late batches.  Both touch only the target rows
whose keys occur in the batch: the untouched rows flow through an anti join,
which Spark runs as a broadcast hash join when the batch keys are small
enough (decided at run time from their measured size) and as a sort-merge
join otherwise.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sluice.operators.latest import latest_per_key


def _compatible(old: T.DataType, new: T.DataType) -> bool:
    if old == new:
        return True
    if isinstance(old, T.ArrayType) and isinstance(new, T.ArrayType):
        return _compatible(old.elementType, new.elementType)
    if isinstance(old, T.StructType) and isinstance(new, T.StructType):
        return ([f.name for f in old.fields] == [f.name for f in new.fields]
                and all(_compatible(a.dataType, b.dataType) for a, b in zip(old.fields, new.fields)))
    if isinstance(old, T.MapType) and isinstance(new, T.MapType):
        return _compatible(old.keyType, new.keyType) and _compatible(old.valueType, new.valueType)
    return False


def check_evolution(target: T.StructType, batch: T.StructType) -> None:
    """Allow new columns; reject a column whose type changed."""
    old = {f.name: f.dataType for f in target.fields}
    bad = [f"{f.name}: {old[f.name].simpleString()} -> {f.dataType.simpleString()}"
           for f in batch.fields if f.name in old and not _compatible(old[f.name], f.dataType)]
    if bad:
        raise TypeError("incompatible column types: " + ", ".join(bad))


def separate_types(batch: DataFrame, stored: T.StructType | None,
                   names: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Give values whose column has changed its type a column of their own.

    No value is converted, so none is lost.  ``names`` holds, for a column and a type,
    the column that takes such values: ``{"code": {"string": "code_text"}}``.  A type that
    it doesn't name but that the ``stored`` column can't hold goes to a column named
    after both, like ``code_string``.  Once merged, a row has a null in the columns of
    all types but its own.
    """
    held = {f.name: f.dataType for f in stored.fields} if stored is not None else {}
    renamed = {}
    for field in batch.schema.fields:
        kind = field.dataType.simpleString()
        if kind in names.get(field.name, {}):
            renamed[field.name] = names[field.name][kind]
        elif field.name in held and not _compatible(held[field.name], field.dataType):
            renamed[field.name] = "_".join([field.name, *re.findall(r"\w+", kind)])
    taken = set(renamed.values()) & set(batch.columns)
    if taken:
        raise ValueError(f"columns for changed types exist already: {', '.join(sorted(taken))}")
    return batch.withColumnsRenamed(renamed)


def evolved_columns(target: T.StructType, batch: T.StructType) -> list[str]:
    """Column order after a merge: the target's, with each new batch column placed
    right after the column that precedes it in the batch."""
    names = [f.name for f in target.fields]
    previous = None
    for field in batch.fields:
        if field.name not in names:
            names.insert(names.index(previous) + 1 if previous in names else 0, field.name)
        previous = field.name
    return names


def _align(df: DataFrame, names: list[str]) -> DataFrame:
    return df.select(*[f"`{n}`" for n in names])


def upsert(target: DataFrame, batch_latest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each batch row replaces its key's target row whole, or is inserted.

    ``batch_latest`` must hold at most one row per key.  New batch columns are
    added (null in untouched rows); a changed column type is an error.
    """
    check_evolution(target.schema, batch_latest.schema)
    names = evolved_columns(target.schema, batch_latest.schema)
    kept = target.join(batch_latest.select(*keys), list(keys), "left_anti")
    merged = kept.unionByName(batch_latest, allowMissingColumns=True)
    return _align(merged, names)


def newest_wins(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                order_by: Sequence[str]) -> DataFrame:
    """Merge where a row replaces the stored one only if its ordering is greater.

    Rows of the target whose keys are not in the batch pass through untouched;
    for the others the newest of stored and incoming rows is kept, so replays,
    repeats and late rows never move a key backwards.
    """
    check_evolution(target.schema, batch.schema)
    names = evolved_columns(target.schema, batch.schema)
    batch_keys = batch.select(*keys).distinct()
    untouched = target.join(batch_keys, list(keys), "left_anti")
    touched = target.join(batch_keys, list(keys), "left_semi")
    contest = latest_per_key(touched.unionByName(batch, allowMissingColumns=True), keys, order_by)
    return _align(untouched.unionByName(contest, allowMissingColumns=True), names)


def append_new_keys(existing_keys: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key is not among ``existing_keys`` (one row per key)."""
    deduped = batch.dropDuplicates(list(keys))
    return deduped.join(existing_keys.select(*keys), list(keys), "left_anti")
