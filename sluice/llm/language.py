"""Language identification with one Bloom filter for all languages.

Every slot of the filter holds one bit per language, so looking up an n-gram
returns at once the languages whose typical n-grams contain it.  A text goes
to the language that contains most of its n-grams, after taking off the hits
that the filter gives by chance.
"""

from __future__ import annotations

import functools
import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType
from pyspark.sql.window import Window

#: Letters of an n-gram; with 21 bits for each, three fill an integer.
ORDER = 3
#: Odd multipliers of the filter's hash functions.
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
#: The name for texts that hold no letter.
UNDETERMINED = "und"
#: Documents per language that the n-grams are learned from, about.
LEARN_FROM = 2000
#: Typical n-grams kept per language.
TYPICAL = 300
#: Letters read at a time, to bound the memory for a long text.
AT_ONCE = 1 << 20


@functools.lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngrams(text: str) -> np.ndarray:
    """All n-grams of the lower-cased words, each word between single blanks."""
    points = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "replace"), np.uint32)
    letter = letters()[points]
    points = np.where(letter, points, 32)[letter | np.r_[True, letter[:-1]]].astype(np.uint64)
    if len(points) < ORDER:
        return points[:0]
    grams = points[:-2] << np.uint64(42) | points[1:-1] << np.uint64(21) | points[2:]
    return grams[points[1:-1] != 32]  # none across two words


def tally(slices: np.ndarray) -> np.ndarray:
    """How often each value of a byte occurs in each slice."""
    return np.array([np.bincount(x, minlength=256) for x in slices], np.int64).reshape(-1, 256)


class LanguageFilter:
    """The bit-sliced filter: ``slots[b, i]`` has the bits of languages 8b to 8b + 7."""

    def __init__(self, typical: dict[str, list[int]], bits: int = 16):
        self.languages = sorted(typical)
        self.shift = np.uint64(64 - bits)
        self.slots = np.zeros((-(-len(typical) // 8), 1 << bits), np.uint8)
        for i, language in enumerate(self.languages):
            for at in self.places(np.array(typical[language], np.uint64)):
                self.slots[i // 8, at] |= np.uint8(1 << i % 8)
        each = self.per_language(tally(self.slots))
        #: Share of all n-grams that each language seems to contain by chance.
        self.by_chance = (each / (1 << bits)) ** len(MULTIPLIERS)

    def places(self, grams: np.ndarray) -> list[np.ndarray]:
        return [(grams * m) >> self.shift for m in MULTIPLIERS]

    def per_language(self, masks: np.ndarray) -> np.ndarray:
        """Counts per language from counts per value of each slice."""
        bits = np.arange(256)[:, None] >> np.arange(8) & 1
        return (masks @ bits).reshape(-1)[:len(self.languages)]

    def judge(self, text: str | None) -> tuple[str, float]:
        """The language and the share of the text's n-grams that it accounts for."""
        total, masks = 0, np.zeros((len(self.slots), 256), np.int64)
        text = text or ""
        for at in range(0, len(text), AT_ONCE):
            grams = ngrams(text[at:at + AT_ONCE])
            total += len(grams)
            first, *others = self.places(grams)
            found = self.slots[:, first]
            for place in others:
                found &= self.slots[:, place]
            masks += tally(found)
        if not total or not self.languages:
            return UNDETERMINED, 0.0
        share = (self.per_language(masks) / total - self.by_chance) / np.maximum(1 - self.by_chance, 1e-9)
        best = int(np.argmax(share))
        return self.languages[best], float(np.clip(share[best], 0, 1))


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang",
                    learn_from: int = LEARN_FROM, typical: int = TYPICAL) -> LanguageFilter:
    """Learns each language's typical n-grams: those found in most of its documents.

    Reads about ``learn_from`` documents of each value of ``lang``, chosen by a hash
    of their text, or all where there are fewer.  Rows without text or ``lang``
    teach nothing.  Only ``typical`` n-grams per language reach the driver.
    """
    docs = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    share = {r["lang"]: learn_from / r["count"] for r in docs.groupBy("lang").count().collect()}
    if not share:
        return LanguageFilter({})
    limit = F.create_map(*[F.lit(x) for item in share.items() for x in item])[F.col("lang")]
    chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < limit * 1_000_000)

    def distinct(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(ngrams(t)).astype(np.int64) for t in texts], dtype=object)

    found = chosen.select("lang", F.explode(F.pandas_udf(distinct, ArrayType(LongType()))("text")).alias("gram"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "gram"))
    best = found.groupBy("lang", "gram").count().withColumn("rank", rank).where(F.col("rank") <= typical)
    return LanguageFilter({x: [] for x in share} | {
        r["lang"]: r["grams"] for r in best.groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect()})


def language_of(model: LanguageFilter, docs: DataFrame, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each whole text.

    ``lang`` is one that ``model`` has learned, or ``und`` with score 0 for a null
    text and for a text without letters.  Of equals the first in the alphabet wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judged(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.judge(t) for t in texts], columns=["lang", "score"])

    return F.pandas_udf(judged, "lang string, score double")(text)
