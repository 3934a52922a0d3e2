"""How the tokens of two vocabularies overlap, within each document and across a corpus.

Both tokenizers encode each whole text.  Where a token of each ends at the same
byte and the next ones begin with a blank, the text is cut: on either side, tokens
can only overlap their own side's.  What lies between two cuts is a window, known by
its token ids alone, and as words repeat, most windows have been aligned before.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from sentencepiece import SentencePieceProcessor

from sluice.llm.bpe import encoder, groups
from sluice.sinks.intermediate import written

#: Links of the windows that a worker remembers before it starts afresh (about 80 MB).
MOST_KNOWN = 1_000_000
#: Characters of the documents whose links are looked up together.
CHUNK_CHARS = 1_000_000
#: Stands between blanks in a piece vocabulary.
MARK = "▁"


def piece_bytes(pieces: SentencePieceProcessor, i: int) -> bytes:
    """The bytes that a piece stands for."""
    piece = pieces.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace(MARK, " ").encode()


def summed(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``."""
    total = np.r_[0, np.cumsum(values, dtype=np.int64)]
    ends = np.cumsum(sizes, dtype=np.int64)
    return total[ends] - total[ends - sizes]


def packed(numbers: np.ndarray) -> bytes:
    """Numbers from 0 in as few bytes each as the largest needs, after a byte that says how many."""
    kind = np.min_scalar_type(numbers.max(initial=0))
    return bytes([kind.itemsize]) + numbers.astype(kind.newbyteorder("<")).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1)


class Aligner:
    """Tokens of a byte-level BPE vocabulary (A) and of a piece vocabulary (B), side by side."""

    def __init__(self, vocabulary: bytes, pieces: bytes):
        self.a, self.b = encoder(vocabulary), SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = self.a.bytes_of
        self.b_bytes = [piece_bytes(self.b, i) for i in range(self.b.get_piece_size())]
        self.a_size, self.b_size = (np.fromiter(map(len, x), np.int64, len(x)) for x in (self.a_bytes, self.b_bytes))
        # Each id as it is listed within a group, and at its side's end there.
        self.a_listed, self.b_listed = (np.array([[f"{i}{mark}" for i in range(n)] for mark in marks], object)
                                        for n, marks in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;")))
        self.forget()

    def forget(self) -> None:
        #: Number of each window known, by its ids of A and B.
        self.known: dict[tuple[bytes, bytes], int] = {}
        #: By that number: the groups' ids, how many there are, and where its links end in ``links``.
        self.listed: list[str] = []
        self.groups, self.link_ends = np.zeros(0, np.int64), np.zeros(1, np.int64)
        self.links = np.zeros(0, np.int64)

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], bytes]:
        """Each text's ids of A and B, and the joined bytes of all texts that have any."""
        spaced = [" " + t if t else "" for t in texts]
        a = [np.frombuffer(x, "<u4") for g in groups(spaced) for x in self.a.encode_plain(g)]
        b = [np.array(x, "<u4") for x in self.b.encode(texts, num_threads=1)]
        data = []
        for i, text in enumerate(spaced):
            whole = text.encode()
            if all(b"".join(map(of.__getitem__, ids[i].tolist())) == whole
                   for of, ids in ((self.a_bytes, a), (self.b_bytes, b))):
                data.append(whole)
            else:
                a[i], b[i] = a[i][:0], b[i][:0]
        return a, b, b"".join(data)

    def add(self, windows: list[tuple[bytes, bytes]]) -> None:
        """Aligns new windows side by side.

        Every end of a token, on either side, closes the overlap of exactly two tokens,
        so the sorted ends of both sides give the links.
        """
        a, b = (np.frombuffer(b"".join(side), "<u4").astype(np.int64) for side in zip(*windows))
        n_a, n_b = (np.fromiter(map(len, side), np.int64, len(windows)) // 4 for side in zip(*windows))
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        last = a_end[np.cumsum(n_a) - 1]
        ends, shared = np.union1d(a_end, b_end), np.intersect1d(a_end, b_end, assume_unique=True)
        links = a[np.searchsorted(a_end, ends)] * len(self.b_bytes) + b[np.searchsorted(b_end, ends)]
        a_group, b_group = np.searchsorted(shared, a_end), np.searchsorted(shared, b_end)
        listed = np.concatenate([self.a_listed[(shared[a_group] == a_end).astype(int), a],
                                 self.b_listed[(shared[b_group] == b_end).astype(int), b]])
        listed = listed[np.argsort(np.r_[2 * a_group, 2 * b_group + 1], kind="stable")].tolist()
        bounds = np.r_[0, np.cumsum(n_a + n_b)].tolist()

        self.known.update(zip(windows, range(len(self.known), len(self.known) + len(windows))))
        self.listed.extend("".join(listed[i:j]) for i, j in zip(bounds, bounds[1:]))
        self.groups = np.r_[self.groups, np.diff(np.searchsorted(shared, last, "right"), prepend=0)]
        self.link_ends = np.r_[self.link_ends, len(self.links) + np.searchsorted(ends, last, "right")]
        self.links = np.r_[self.links, links]

    def align(self, texts: list[str]) -> pd.DataFrame:
        """One row per text; the first also has what all of them share.

        ``windows`` numbers the text's windows within these texts, ``links`` numbers the
        pairs of ids that are linked in each of those windows (``link_counts`` each), and
        ``pairs`` are the pairs, linked ``pair_counts`` times in these texts.
        """
        if len(self.links) > MOST_KNOWN:
            self.forget()
        a, b, data = self.tokens(texts)
        n_a, n_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (a, b))
        a, b = np.concatenate(a), np.concatenate(b)
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        ended = np.zeros(len(data) + 1, np.int64)
        ended[b_end] = np.arange(1, len(b) + 1)
        after = np.frombuffer(data + b" ", np.uint8)[a_end]  # every text begins with a blank
        cut = np.flatnonzero((ended[a_end] > 0) & (after == ord(" ")))
        a_cut, b_cut = (4 * np.r_[0, cut + 1]).tolist(), (4 * np.r_[0, ended[a_end[cut]]]).tolist()
        a, b = a.tobytes(), b.tobytes()
        keys = [(a[i:j], b[k:m]) for i, j, k, m in zip(a_cut, a_cut[1:], b_cut, b_cut[1:])]
        new = [key for key in dict.fromkeys(keys) if key not in self.known]
        if new:
            self.add(new)
        numbers = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))
        n_windows = np.diff(np.searchsorted(cut, np.r_[0, np.cumsum(n_a)]))
        different, windows = np.unique(numbers, return_inverse=True)
        first, last = self.link_ends[different], self.link_ends[different + 1]
        sizes = last - first
        linked = self.links[np.arange(sizes.sum()) + np.repeat(last - np.cumsum(sizes), sizes)]
        pairs, links = np.unique(linked, return_inverse=True)
        times = np.repeat(np.bincount(windows, minlength=len(different)), sizes)

        listed, at = [], 0
        for n in n_windows.tolist():
            text = "".join(map(self.listed.__getitem__, numbers[at:at + n].tolist()))
            listed.append(hashlib.sha256(text[:-1].encode()).hexdigest() if n else "")
            at += n
        bounds = np.r_[0, np.cumsum(n_windows)].tolist()
        rows = pd.DataFrame({
            "n_a": n_a, "n_b": n_b, "n_groups": summed(self.groups[numbers], n_windows),
            "n_links": summed(sizes[windows], n_windows), "groups_sha256": listed,
            "windows": [packed(windows[i:j]) for i, j in zip(bounds, bounds[1:])]})
        shared = {"links": packed(links), "link_counts": packed(sizes), "pairs": pairs,
                  "pair_counts": np.bincount(links, times, len(pairs)).astype(np.int64)}
        for name, value in shared.items():
            rows[name] = pd.Series([value] + [None] * (len(rows) - 1), dtype=object)
        return rows


@functools.lru_cache(maxsize=1)
def aligner(vocabulary: bytes, pieces: bytes) -> Aligner:
    """The aligner of two vocabulary files' contents, made once per process."""
    return Aligner(vocabulary, pieces)


def align_tokens(docs: DataFrame, vocabulary_file: str, piece_file: str,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of A, a byte-level BPE vocabulary, and B, a piece vocabulary, overlap.

    One row for each row of ``docs``: ``doc_id``, ``n_a`` and ``n_b`` tokens, ``n_groups``
    (the most groups of whole tokens on both sides), ``n_links`` (pairs of tokens that
    share a byte), ``n_best`` (links to the token of A that the one of B is linked with
    most often in the corpus, ties included), ``count_sum`` (over all links, how often the
    two ids are linked in the corpus) and ``groups_sha256``, of all groups' ids.

    A blank is put before each text, and strings of special tokens are plain text.  Texts
    that are null or empty, or that a vocabulary can't give back byte for byte, have no
    tokens: zeros and an empty digest.  Other columns of ``docs`` are left out.

    The corpus-wide counts are joined with the pairs of about ``CHUNK_CHARS`` characters
    of text at a time, so neither a frequent pair nor a long list of pairs meets in one
    task.
    """
    spark = docs.sparkSession
    with open(vocabulary_file, "rb") as a, open(piece_file, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    counts = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, chunk = aligner(*files.value), TaskContext.get().partitionId() << 33
        for batch in batches:
            done = 0
            for group in groups(batch["text"].to_pylist(), CHUNK_CHARS):
                found = pa.RecordBatch.from_pandas(model.align(group), schema=pa.schema([
                    *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")], ("groups_sha256", pa.string()),
                    *[(c, pa.binary()) for c in ("windows", "links", "link_counts")],
                    *[(c, pa.list_(pa.int64())) for c in ("pairs", "pair_counts")]]), preserve_index=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(group), chunk)), batch["doc_id"].slice(done, len(group)), *found.columns],
                    names=["chunk", "doc_id", *found.schema.names])
                done, chunk = done + len(group), chunk + 1

    found = written(rows.mapInArrow(aligned, (
        f"chunk bigint, doc_id {id_type}, {counts}, windows binary, links binary, link_counts binary, "
        "pairs array<bigint>, pair_counts array<bigint>")), "token-windows")

    pairs = found.where("pairs is not null").select(
        "chunk", F.posexplode(F.arrays_zip("pairs", "pair_counts")).alias("at", "pair")).select(
        "chunk", "at", F.col("pair.pairs").alias("pair"), F.col("pair.pair_counts").alias("n"))
    b_id = F.col("pair") % SentencePieceProcessor(model_file=piece_file).get_piece_size()
    total = pairs.groupBy("pair").agg(F.sum("n").alias("total"))
    most = F.max("total").over(Window.partitionBy(b_id))  # a token of B has at most A's vocabulary as partners
    total = written(total.select("pair", "total", (F.col("total") == most).alias("best")), "linked-pairs")

    def looked_up(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        """Sums over links: first those of each window, then those of each text."""
        shared = texts.filter(texts["links"].is_valid())
        links, sizes = (unpacked(shared[c][0].as_py()) for c in ("links", "link_counts"))
        windows = [unpacked(x) for x in texts["windows"].to_pylist()]
        for name, column in (("n_best", "best"), ("count_sum", "total")):
            value = np.zeros(len(pairs), np.int64)
            value[pairs["at"].to_numpy()] = pairs[column].to_numpy()
            by_window = summed(value[links], sizes)
            texts = texts.append_column(name, pa.array([int(by_window[w].sum()) for w in windows], pa.int64()))
        return texts.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    known = pairs.join(total, "pair").select(F.col("chunk").alias("of"), "at", "total", "best")
    return found.drop("pairs", "pair_counts").groupBy("chunk").cogroup(known.groupBy("of")).applyInArrow(
        looked_up, f"doc_id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
        "n_best bigint, count_sum bigint, groups_sha256 string")
