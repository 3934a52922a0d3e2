"""Intermediate tables that outlive the executors which computed them."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame

from sluice.session import scratch_dir
from sluice.sources.tables import hadoop_fs

#: The folders written so far by the innermost ``settled`` call.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written once as Parquet in the shared folder, and read back.

    Later steps start from the files, so a lost executor costs no earlier step,
    and what Python has worked out is never worked out twice.
    """
    folder = scratch_dir(frame.sparkSession, purpose)
    if _on_the_way.get() is not None:
        _on_the_way.get().append(folder)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def settled(make: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """What ``make`` returns, written; the tables that were written on the way to it are removed."""
    token = _on_the_way.set([])
    try:
        frame, folders = make(), _on_the_way.get()
        spark = frame.sparkSession
    finally:
        _on_the_way.reset(token)
    result = written(frame, purpose)
    for folder in folders:
        fs, path = hadoop_fs(spark, folder)
        fs.delete(path, True)
    return result
