"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Two fingerprints are linked if they differ in at most ``distance`` bits.  To find
the links, each fingerprint is cut by a fixed set of bit masks; the masks are
built so that for any ``distance`` bits at least one mask avoids them all.  Two
linked fingerprints therefore agree under some mask, with certainty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.components import components
from sluice.sinks.intermediate import written

SEED = 42
#: Shingles counted at a time, to bound the memory for a long text.
AT_ONCE = 1 << 16
#: Fingerprints of one bucket that are compared in one block.
BLOCK = 4096


def simhash(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint: a bit is set if it is set in over half the shingles' hashes.

    A-Z count as a-z, words end at ASCII white space, and repeated shingles count
    each time.  A text of fewer words is one shingle; one of no words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, AT_ONCE):
        bits = np.unpackbits(hashes[at:at + AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """The SimHash of each whole text, as a signed 64-bit integer."""
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return F.pandas_udf(hashed, "bigint")(text)


def covering_masks(distance: int) -> list[int]:
    """Masks of 64 bits such that any ``distance`` bit positions are all outside one of them.

    Position i is given a vector of distance + 1 bits.  Each non-zero vector v
    makes the mask of the positions whose own vector has an odd overlap with v.
    ``distance`` vectors leave room for a v that overlaps evenly with all of them.
    """
    size = distance + 1
    return [sum(1 << i for i in range(64) if (v & (i % (1 << size))).bit_count() % 2) for v in range(1, 1 << size)]


def bucket_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is linked within one bucket, one fewer than prints at most.

    Each print found takes its neighbours out of those still to be found, so copies
    of one text cost one comparison each, not one for each pair.
    """
    left, right, apart = [], [], prints
    while len(apart):
        found, apart = [apart[0]], apart[1:]
        while found and len(apart):
            at = found.pop()
            near = np.bitwise_count(apart ^ at) <= distance
            new, apart = apart[near], apart[~near]
            left.append(np.full(len(new), at, prints.dtype))
            right.append(new)
            found.extend(new.tolist())
    return (np.concatenate(left), np.concatenate(right)) if left else (prints[:0],) * 2


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) that join all distinct fingerprints in ``prints`` at most ``distance`` apart.

    Not every pair within a bucket is returned, but enough to connect what is
    connected.  A bucket beyond ``BLOCK`` fingerprints is dealt out as blocks, and
    every two blocks meet in a task of their own.  The buckets are shuffled to their
    fingerprints, never broadcast: there may be many times more than fingerprints.
    """
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in covering_masks(distance)])
    keyed = (prints.select("fingerprint", F.posexplode(masks).alias("mask", "bits"))
             .select("mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("bits"), "fingerprint"))
    size = F.col("count")
    shared = keyed.groupBy("mask", "bits").count().where(size > 1).select(
        "mask", "bits", F.when(size > BLOCK, F.ceil(2 * size / BLOCK)).otherwise(1).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(other, own).alias("i"), F.greatest(other, own).alias("j")))
    dealt = (keyed.join(shared.hint("merge"), ["mask", "bits"])
             .select("mask", "bits", F.explode(meets).alias("pair"), "fingerprint")
             .select("mask", "bits", "pair.i", "pair.j", "fingerprint"))
    key = ["mask", "bits", "i", "j"]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compares within each run of rows with equal keys; the last run waits for the next batch."""
        kept = None
        for batch in batches:
            columns = [batch[c].to_numpy() for c in (*key, "fingerprint")]
            columns = columns if kept is None else [np.concatenate(x) for x in zip(kept, columns)]
            new = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns[:-1]], axis=0)) + 1
            last = new[-1] if len(new) else 0
            yield from pairs(columns[-1][:last], np.r_[0, new[:-1]] if last else new)
            kept = [c[last:] for c in columns]
        if kept is not None:
            yield from pairs(kept[-1], np.zeros(1, int))

    def pairs(prints: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        prints = prints.view(np.uint64)
        sizes = np.diff(np.r_[starts, len(prints)])
        a, b = prints[starts[sizes == 2]], prints[starts[sizes == 2] + 1]
        near = np.bitwise_count(a ^ b) <= distance
        found = [(a[near], b[near])]
        for at, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            found.append(bucket_links(prints[at:at + size], distance))
        a, b = (np.concatenate(x) for x in zip(*found))
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], names=["a", "b"])

    return dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(linked, "a bigint, b bigint").distinct()


def grouped(prints: DataFrame, distance: int) -> DataFrame:
    """``prints`` with ``group``: the same number for all fingerprints that a chain of links joins."""
    groups = components(links(prints, distance)).toDF("fingerprint", "group")
    return prints.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (bigint) and ``component_id`` of each document.

    Documents are in one component if a chain of fingerprints, each at most
    ``distance`` bits from the next, joins them; ``component_id`` is the smallest
    ``doc_id`` in it.  Null and empty texts have fingerprint 0 and are linked like
    any other.  Repeated rows come back as often as they occur; a row without an id
    has the component of its fingerprint, or null if no document with an id is there.
    Documents of equal fingerprint count as one node, so copies add no links.
    """
    hashed = written(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle)
                                 .alias("fingerprint")), "fingerprints")
    groups = grouped(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), distance)
    groups = written(groups, "groups")
    least = written(groups.groupBy("group").agg(F.min("first_id").alias("component_id")), "least-ids")
    return (hashed.join(groups.join(least, "group").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                            shingle: int = 4, distance: int = 4) -> DataFrame:
    """One whole row of ``docs`` for each group of near-duplicates, as ``near_duplicates`` links them.

    The row of the smallest ``doc_id`` stays, and one without an id only where no
    other is in the group.  Ids need not be unique: texts that are no near-duplicates
    all stay, whatever their ids.  Rows are found again by a hash of id and text, so
    that no text needs to be written on the way.
    """
    key = F.xxhash64(doc_id, text)
    order = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), key.alias("key"))
    hashed = written(docs.select(order.alias("first"), fingerprint(F.col(text), shingle).alias("fingerprint")),
                     "fingerprints")
    groups = grouped(hashed.groupBy("fingerprint").agg(F.min("first").alias("first")), distance)
    kept = groups.groupBy("group").agg(F.min("first").alias("first")).select(F.col("first.key").alias("__key"))
    rows = docs.withColumn("__key", key).join(kept, "__key", "left_semi")
    return rows.dropDuplicates(["__key", doc_id, text]).select(*docs.columns)
