"""Packing of tokenized documents into sequences of one length, by minimum bin slack.

Pieces of equal length are interchangeable, so a plan needs only how many
pieces there are of each length: a table no longer than the sequence length,
whatever the corpus holds.  For each kind of sequence, subset sums kept as the
bits of one integer find the fullest combination of the lengths still there;
it is then taken out as often as the counts allow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.llm.bpe import Tokenizer, encoder, groups
from sluice.sinks.intermediate import written


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The lengths whose sum comes closest to ``room`` without passing it.

    ``reached[i]`` has bit ``s`` set if the first ``i`` packets of pieces can sum
    to ``s``.  A length's pieces are offered in packets of 1, 2, 4, ... pieces, so
    that every number of them up to the count can be chosen.  Longer pieces come
    first, and going back prefers sums that later, shorter ones did not touch.
    """
    packets, reached = [], [1]
    full = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, packet = min(counts[length], room // length), 1
        while left > 0:
            packet = min(packet, left)
            packets.append((length, packet))
            reached.append(reached[-1] | (reached[-1] << (length * packet)) & full)
            left, packet = left - packet, packet * 2
        if reached[-1] >> room:
            break
    total, chosen = reached[-1].bit_length() - 1, {}
    for i in range(len(packets), 0, -1):
        if not reached[i - 1] >> total & 1:
            length, packet = packets[i - 1]
            chosen[length] = chosen.get(length, 0) + packet
            total -= length * packet
    return chosen


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Kinds of sequences as (how many, pieces of each length), until no piece is left.

    Each sequence starts from the longest piece left, which is the hardest to
    place.  Every kind uses up a length or brings its count below what the kind
    takes, so the number of kinds follows the capacity, not the corpus.
    """
    counts, kinds = {k: v for k, v in counts.items() if v}, []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = fullest({k: v for k, v in counts.items() if v and k <= capacity - longest}, capacity - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(counts[k] // n for k, n in chosen.items())
        kinds.append((times, chosen))
        for k, n in chosen.items():
            counts[k] -= times * n
            if not counts[k]:
                del counts[k]
    return kinds


def token_pieces(docs: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's tokens and an end token, cut where they pass ``capacity``.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it),
    ``length``, ``token_ids`` (little-endian unsigned 32-bit) and the piece's
    ``rank`` among those of its length in ``part``.  Of a long document the first
    piece takes what does not fill a sequence.  A null or empty text is one piece
    that holds the end token alone.
    """
    definition = tokenizer.definition
    key = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = (f"doc_id {key.schema['doc_id'].dataType.simpleString()}, piece int, start bigint, length bigint, "
              "token_ids binary, part int, rank bigint")
    end = np.uint32(end_id).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, part, seen = encoder(definition.value), TaskContext.get().partitionId(), {}
        for batch in batches:
            done = 0
            for group in groups(batch["text"].to_pylist()):
                rows = []
                for row, ids in enumerate(model.encode(group), done):
                    ids += end
                    size = len(ids) // 4
                    at = 0
                    for piece in range(-(-size // capacity)):
                        to = at + ((size - 1) % capacity + 1 if piece == 0 else capacity)
                        rank = seen.get(to - at, 0)
                        seen[to - at] = rank + 1
                        rows.append((row, piece, at, to - at, ids[4 * at:4 * to], part, rank))
                        at = to
                done += len(group)
                row, *others = zip(*rows)
                types = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row)), *[pa.array(x, t) for x, t in zip(others, types)]],
                    names=["doc_id", "piece", "start", "length", "token_ids", "part", "rank"])

    return key.mapInArrow(cut, schema)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Gives every row of ``pieces`` its ``sequence_id`` and ``offset``.

    ``pieces`` has ``length``, ``part`` and ``rank`` as ``token_pieces`` makes them,
    and any further columns.  It is written once, so that ranks stay as they are
    when a task is repeated.  The driver sees one count per length.
    """
    pieces = written(pieces, "pieces")
    sizes = pieces.groupBy("part", "length").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(sizes.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")),
                     "piece-ranks")  # a short table by now, so Spark can join it without moving the pieces
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}

    places: dict[int, list[tuple[int, int, int, int]]] = {}
    taken, sequence = dict.fromkeys(counts, 0), 0
    for times, chosen in plan(counts, capacity):
        offset = 0
        for length, n in chosen.items():
            places.setdefault(length, []).append((taken[length], n, sequence, offset))
            taken[length] += times * n
            offset += n * length
        sequence += times
    shared = pieces.sparkSession.sparkContext.broadcast({k: np.array(v).T for k, v in places.items()})

    def placed(length: pd.Series, position: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"sequence_id": 0, "offset": 0}, index=length.index, dtype="int64")
        for size, rows in length.groupby(length).groups.items():
            first, n, sequence, offset = shared.value[size]
            at = position.loc[rows].to_numpy()
            kind = np.searchsorted(first, at, "right") - 1
            step = at - first[kind]
            out.loc[rows, "sequence_id"] = sequence[kind] + step // n[kind]
            out.loc[rows, "offset"] = offset[kind] + step % n[kind] * size
        return out

    place = F.pandas_udf(placed, "sequence_id bigint, offset bigint")
    return (pieces.join(starts, ["part", "length"])
            .withColumn("place", place("length", F.col("earlier") + F.col("rank")))
            .select(*[c for c in pieces.columns if c not in ("part", "rank")], "place.*"))


def pack_documents(docs: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int = 1024) -> DataFrame:
    """Packs all documents into few sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``token_ids``
    (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``, its place there.
    A sequence is the ``token_ids`` of its pieces, joined in order of ``offset``.
    Repeated documents are packed as often as they occur; no documents give no rows.
    Other columns of ``docs`` are left out.
    """
    return pack(token_pieces(docs, tokenizer, end_id, capacity), capacity)
