"""Document fingerprints by one-permutation MinHash.

Each shingle is hashed once.  The hash picks one of many bins, and each bin keeps
its smallest hash.  An empty bin borrows from the first filled one in an order
that depends on its number alone, so equal sets borrow alike.  Only four bits of
each minimum are stored.  Different minima agree in them once in 16 times by
chance, which the likeness takes off again.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words of a shingle.
SHINGLE = 5
#: Bins of a fingerprint, a power of two; each becomes one hexadecimal digit.
BINS = 512
#: Filled bins that an empty one asks at a time.
ASKED = 64


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that all their bits depend on one another."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ values >> np.uint64(shift)) * np.uint64(factor)
    return values ^ values >> np.uint64(31)


@functools.lru_cache(maxsize=BINS)
def donors(turn: int) -> np.ndarray:
    """The bins that each bin asks in its ``turn``-th round, ``ASKED`` for each."""
    numbers = np.arange(ASKED * BINS, dtype=np.uint64) + np.uint64(turn * ASKED * BINS + 1)
    return (mixed(numbers) % np.uint64(BINS)).astype(np.int64).reshape(ASKED, BINS)


def shingle_hashes(text: str) -> np.ndarray:
    """One hash for each run of five words, in ASCII white space; fewer words are one shingle."""
    words = text.encode("utf-8").split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    joined = np.zeros(len(words) - size + 1 if size else 0, np.uint64)
    for i in range(size):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(joined)]
    return mixed(joined)


def minhash(text: str | None) -> str:
    """The fingerprint: one hexadecimal digit for each bin; "" for a text without words."""
    hashes = np.sort(shingle_hashes(text or ""))
    if not len(hashes):
        return ""
    bins = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.r_[True, bins[1:] != bins[:-1]]
    digits = np.full(BINS, -1, np.int64)
    digits[bins[first]] = (hashes[first] & np.uint64(15)).astype(np.int64)
    empty, turn, filled = np.flatnonzero(digits < 0), 0, digits >= 0
    while len(empty):
        asked = donors(turn)[:, empty]
        gives = filled[asked]
        found = gives.any(axis=0)
        digits[empty[found]] = digits[asked[gives.argmax(axis=0), np.arange(len(empty))][found]]
        empty, turn = empty[~found], turn + 1
    return np.frombuffer(b"0123456789abcdef", np.uint8)[digits].tobytes().decode()


def fingerprint(text: Column) -> Column:
    """The fingerprint of each whole text, a string of 512 hexadecimal digits.

    Equal texts have equal fingerprints.  A text without words, null included, has
    the empty string.
    """
    def printed(texts: pd.Series) -> pd.Series:
        return texts.map(minhash).astype(object)

    return F.pandas_udf(printed, "string")(text)


def likeness(one: Column, other: Column) -> Column:
    """The estimated share of shingles (0 to 1) that two texts have in common.

    Unbiased up to the cut at 0, with a standard error of about 0.02.  Two texts
    without words are alike, one with and one without are not.
    """
    def alike(ones: pd.Series, others: pd.Series) -> pd.Series:
        shares = []
        for a, b in zip(ones, others):
            if not a or not b:
                shares.append(float(bool(a) == bool(b)))
                continue
            same = np.mean(np.frombuffer(a.encode(), np.uint8) == np.frombuffer(b.encode(), np.uint8))
            shares.append(max(0.0, (same - 1 / 16) / (1 - 1 / 16)))
        return pd.Series(shares, dtype="float64")

    return F.pandas_udf(alike, "double")(one, other)
