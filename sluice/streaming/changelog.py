"""Change logs read as streams and applied to stored tables.

Each micro-batch is applied with ``foreachBatch`` to a table of the store, and
published as one commit.  Spark's checkpoint records which source files each
batch covered, so a restarted query resumes where the last finished batch
ended; a batch that was published but not yet recorded in the checkpoint is
applied again, which changes no row as both ways work by key.  Several streams,
each with its own checkpoint, may feed one table one after another.

* ``merge_stream``  -- newest change per key wins; late and repeated rows
  never move a key backwards, so the result does not depend on batch
  boundaries or arrival order.
* ``append_stream`` -- each key is added once.
* ``copy_stream``   -- rows copied to a folder with Spark's exactly-once file
  sink, repeats in the source kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.days import typed_lit
from sluice.operators.latest import latest_per_key
from sluice.operators.loads import cursor_instant, cursor_value, rewrite_merged
from sluice.operators.merge import append_new_keys, newest_wins
from sluice.sinks.store import StoredTable
from sluice.sources.tables import hadoop_fs


def read_table_stream(spark: SparkSession, source_dir: str, name: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream of files.

    A table stored as a folder of part files is streamed from that folder; a
    table stored as a single file is streamed from its parent folder, limited
    to that file name.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    fs, jpath = hadoop_fs(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def run_stream(stream: DataFrame, checkpoint: str, handler=None, sink_path: str | None = None,
               output_mode: str = "append") -> None:
    """Process what has arrived since the checkpoint, through ``handler`` or into the folder ``sink_path``."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
              .trigger(availableNow=True))
    if handler is not None:
        query = writer.foreachBatch(handler).start()
    else:
        query = writer.format("parquet").option("path", sink_path).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _batch_facts(batch: DataFrame, keys: Sequence[str], cursor: str | None):
    """The number of rows of a micro-batch, and its least and greatest cursor.

    A null key or cursor is an error, as in batch loads: such a row could be neither
    matched nor put in order, and the stream would never read it again.
    """
    needed = [*keys, *([cursor] if cursor else [])]
    value = cursor_value(batch, cursor) if cursor else F.lit(None)
    facts = batch.agg(F.count("*").alias("rows"), F.min(value).alias("least"), F.max(value).alias("greatest"),
                      *[F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(needed)]).first()
    missing = {c: facts[f"null_{i}"] for i, c in enumerate(needed) if facts[f"null_{i}"]}
    if missing:
        raise ValueError(f"a batch of {facts['rows']} rows has nulls in keys or cursor: {missing}")
    return facts


def merge_handler(target: StoredTable, keys: Sequence[str], order_by: Sequence[str],
                  buckets: int | None = None):
    """The per-micro-batch function of ``merge_stream``: ``(batch, batch_id) -> None``.

    A batch that is applied again after a restart leaves the rows as they are.  One with
    a null key or cursor fails before anything is written, so its rows are read again.
    """

    def combine(stored: DataFrame, newest: DataFrame) -> DataFrame:
        return newest_wins(stored, newest, keys, order_by)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        facts = _batch_facts(batch, keys, order_by[0])
        if not facts["rows"]:
            return
        newest = latest_per_key(batch, keys, order_by)
        mark = cursor_instant(newest, order_by[0], facts["greatest"])
        previous = target.current()
        data, extra, merged, rows = rewrite_merged(target, previous, newest, keys, buckets, combine)
        if previous is not None and previous.mark is not None:
            mark = max(mark, previous.mark)
        target.publish(data, merged.schema, mark=mark,
                       mark_type=newest.schema[order_by[0]].dataType.simpleString(),
                       rows=rows, mode="merge", extra=extra)

    return apply


def merge_stream(stream: DataFrame, target: StoredTable, keys: Sequence[str],
                 order_by: Sequence[str], checkpoint: str,
                 buckets: int | None = None) -> StoredTable:
    """Apply a change stream to ``target``: per key, the greatest ``order_by`` wins.

    With ``buckets`` the target is kept in hash buckets of ``keys`` and each
    micro-batch rewrites only the buckets it touches.
    """
    run_stream(stream, checkpoint, merge_handler(target, keys, order_by, buckets))
    return target


def append_handler(target: StoredTable, keys: Sequence[str], cursor: str | None = None):
    """The per-micro-batch function of ``append_stream``: ``(batch, batch_id) -> None``.

    A batch with a null key or cursor fails before anything is written.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        facts = _batch_facts(batch, keys, cursor)
        if not facts["rows"]:
            return
        previous = target.current()
        if previous is None:
            new_rows = batch.dropDuplicates(list(keys))
        else:
            stored = target.read(previous)
            if cursor is not None:
                low = cursor_instant(batch, cursor, facts["least"])
                stored = stored.filter(F.col(cursor) >= typed_lit(low, stored.schema[cursor].dataType))
            new_rows = append_new_keys(stored, batch, keys)
        folder = target.write_data(new_rows)
        added = target.spark.read.schema(new_rows.schema).parquet(
            f"{target.path}/data/{folder}").count()
        data = list(previous.data) if previous else []
        target.publish(data + [folder], new_rows.schema,
                       rows=(previous.rows if previous else 0) + added, mode="append")

    return apply


def append_stream(stream: DataFrame, target: StoredTable, keys: Sequence[str],
                  checkpoint: str, cursor: str | None = None) -> StoredTable:
    """Append each key of a stream once.

    With ``cursor`` (for rows whose cursor never changes), only stored rows at
    or after the batch's smallest cursor can repeat a batch key, so only those
    are compared.
    """
    run_stream(stream, checkpoint, append_handler(target, keys, cursor))
    return target


def copy_stream(stream: DataFrame, folder: str, checkpoint: str) -> str:
    """Copy a stream into a Parquet folder, each source row exactly once."""
    run_stream(stream, checkpoint, sink_path=folder)
    return folder
