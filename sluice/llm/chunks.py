"""Removal of passages that repeat across a corpus, by content-defined chunks.

A gear rolling hash over the last 16 bytes decides where a text is cut, so the
same passage is cut at the same places wherever it stands, whatever was inserted
before it.  Cuts fall between words, and between characters where a text has no
blanks for long, as in Chinese, Japanese or Thai.  Short runs of chunks are compared by
digest; of each, the first occurrence stays.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sluice.sinks.intermediate import written

#: The gear hash's value for each byte.  Sixteen bits, as each byte leaves after 16 shifts.
GEAR = np.random.default_rng(16).integers(0, 1 << 16, 256, dtype=np.uint16)
#: A byte is picked if these bits, which depend on all 16 bytes up to it, are zero.
CUT_BITS = np.uint16(0xF800)
#: Words in a row that must have occurred before their chunks are removed.
LEAST_WORDS = 12
#: Bytes without a blank beyond which a text is also cut between characters.
LONG_STRETCH = 64
#: Bytes of a long stretch that count as a word: two Chinese characters, or six Latin letters.
WORD_BYTES = 6
BLANK = np.isin(np.arange(256), np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8))


def chunk_starts(data: bytes) -> np.ndarray:
    """Where chunks start: at 0 and at each word that follows a word with a picked byte.

    In a long stretch without blanks, each character counts as a word.
    """
    part = np.frombuffer(data, np.uint8)
    gear = GEAR[part]
    for shift in (1, 2, 4, 8):  # now sums over 2, 4, 8 and 16 bytes
        gear[shift:] += gear[:-shift] << np.uint16(shift)
    picked = np.cumsum(gear & CUT_BITS == 0)
    blank = BLANK[part]
    words = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    blanks = np.r_[-1, np.flatnonzero(blank), len(part)]
    long = np.flatnonzero(np.diff(blanks) > LONG_STRETCH)
    if len(long):
        edges = np.zeros(len(part) + 1, np.int8)
        edges[blanks[long] + 1] += 1
        edges[blanks[long + 1]] -= 1
        characters = np.cumsum(edges[:-1], dtype=np.int8).astype(bool) & (part & 0xC0 != 0x80)
        characters[0] = False
        words = np.union1d(words, np.flatnonzero(characters))
    return np.r_[0, words[np.diff(picked[words - 1], prepend=0) > 0]]


def chunks(data: bytes) -> list[bytes]:
    """The text in chunks of about six words."""
    starts = chunk_starts(data).tolist()
    return [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])]


def word_counts(parts: list[bytes]) -> list[int]:
    """The words of each chunk; of a stretch without blanks that is long or cut, the length counts."""
    counts, cut = [], False
    for number, part in enumerate(parts, 1):
        words = part.split()
        cuts = number < len(parts) and not part[-1:].isspace()
        if cut or cuts or len(part) > LONG_STRETCH:
            counts.append(sum(
                len(w) // WORD_BYTES if len(w) > LONG_STRETCH or cut and i == 0 or cuts and i == len(words) - 1 else 1
                for i, w in enumerate(words)))
        else:
            counts.append(len(words))
        cut = cuts
    return counts


def runs(words: list[int], least_words: int) -> list[tuple[int, int]]:
    """The shortest runs of chunks with at least ``least_words``, from each chunk on and up to the text's end.

    A run has two chunks at least, so that each chunk of a long passage shares one with
    its neighbour; a text of one chunk is one run.
    """
    found, end, held, last = [], 0, 0, len(words)
    for start in range(last):
        while end < last and (held < least_words or end < start + 2):
            held, end = held + words[end], end + 1
        if held < least_words or end < start + 2:
            break
        found.append((start, end))
        held -= words[start]
    if not found or found[-1][1] < last:
        start, held = last, 0
        while start and (held < least_words or start > last - 2):
            start, held = start - 1, held + words[start - 1]
        if held >= least_words:
            found.append((start, last))
    return found


def passages(data: bytes, least_words: int) -> tuple[list[int], list[tuple[int, int]], list[int]]:
    """Where chunks start and the text ends, the runs of chunks, and a signed 64-bit digest of each run.

    Blanks at a run's end do not count.
    """
    parts = chunks(data)
    starts = [0, *itertools.accumulate(map(len, parts))]
    found = runs(word_counts(parts), least_words)
    return starts, found, [xxhash.xxh3_64_intdigest(data[starts[a]:starts[b]].rstrip()) - (1 << 63) for a, b in found]


def passage_digests(text: Column, least_words: int) -> Column:
    """The digests of each text's runs of chunks, in order (null, empty and blank texts: none)."""
    def digests(texts: pd.Series) -> pd.Series:
        return pd.Series([np.array(passages(t.encode("utf-8"), least_words)[2] if t else [], np.int64) for t in texts],
                         dtype=object)

    return F.pandas_udf(digests, "array<bigint>")(text)


def cut_out(text: str, repeats: set[tuple[int, int]], least_words: int) -> tuple[str, list[str]]:
    """The text without its repeated runs of chunks, and the passages that these make together.

    ``repeats`` holds the number and the digest of each repeated run.
    """
    data = text.encode("utf-8")
    starts, found, digests = passages(data, least_words)
    removed: list[tuple[int, int]] = []
    for number, ((first, end), digest) in enumerate(zip(found, digests)):
        if (number, digest) in repeats:
            begin, end = starts[first], starts[end]
            if removed and begin <= removed[-1][1]:
                begin = removed.pop()[0]
            removed.append((begin, end))
    kept = [data[a:b] for a, b in zip([0, *[b for _, b in removed]], [*[a for a, _ in removed], len(data)])]
    return b"".join(kept).decode("utf-8"), [data[a:b].decode("utf-8") for a, b in removed]


def document_key(docs: DataFrame, doc_id: str, text: str) -> Column:
    """The document's id; for a row without one, a number beyond all usual ids made from its text."""
    made = F.xxhash64(text).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    is_text = isinstance(docs.schema[doc_id].dataType, StringType)
    return F.coalesce(F.col(doc_id), made.cast("string") if is_text else made)


def repeated_passages(docs: DataFrame, least_words: int) -> DataFrame:
    """``doc_id`` and ``repeats`` (number, digest) of all runs of chunks but each one's first occurrence.

    ``docs`` has ``doc_id`` and ``text``.  First is the smallest ``doc_id``, then the
    place in the document.  Occurrences are reduced to the first before they are
    shuffled.  The first ones are written before they are joined, with one row per
    digest, so that Spark can split a passage that a third of all documents share.
    """
    found = written(docs.select("doc_id", F.posexplode(passage_digests(F.col("text"), least_words))
                                .alias("number", "digest")), "passages")
    first = written(found.groupBy("digest").agg(F.min(F.struct("doc_id", "number")).alias("first"), F.count("*").alias("n"))
                    .where("n > 1").select("digest", "first"), "first-passages")
    again = found.join(first, "digest").where(F.struct("doc_id", "number") != F.col("first"))
    return again.groupBy("doc_id").agg(F.collect_list(F.struct("number", "digest")).alias("repeats"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and the passages in ``removed``.

    A passage is made of runs of chunks, each of at least ``least_words`` words in a row
    that occur earlier in the corpus as they stand; in long stretches without blanks, six
    bytes count as a word, which are two Chinese characters.  A few words at either end of
    a repeated passage may stay, as their chunk also holds others.  Every row comes back, with an
    empty text where all of it repeats; null, empty and blank texts stay as they
    are.  Rows of one ``doc_id`` count as one document, and so do copies of one text
    without an id.  A column named ``removed`` is replaced.
    """
    key = document_key(docs, doc_id, text)
    repeats = repeated_passages(docs.select(key.alias("doc_id"), F.col(text).alias("text")), least_words)

    def cut(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows = [(t, []) if t is None or r is None else
                cut_out(t, {(x["number"], x["digest"]) for x in r}, least_words) for t, r in zip(texts, repeats)]
        return pd.DataFrame(rows, columns=["text", "removed"])

    columns = [c for c in docs.columns if c != "removed"]
    found = repeats.toDF("__doc_id", "__repeats")
    done = docs.select(*columns).join(found, key == F.col("__doc_id"), "left").withColumn(
        "__cut", F.pandas_udf(cut, "text string, removed array<string>")(text, "__repeats"))
    return done.select(*[F.col("__cut.text").alias(c) if c == text else F.col(c) for c in columns], "__cut.removed")
