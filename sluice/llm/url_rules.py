"""URL rules looked up in a cascade of Bloom filters, without a join.

The first filter holds the listed keys.  Some of the corpus's other keys pass it
by chance; a second filter holds those, a third the listed keys that pass the
second, and so on until none is left.  For every key of the corpus, the filter
that first turns it away then tells for certain whether it is listed.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.sinks.intermediate import written

#: Bits per key of a filter at least; more where many other keys are tested against few held.
BITS_PER_KEY = 12
#: Keys that a list may have, so that no filter is more than some 10 MB, sent to every executor.
MOST_KEYS = 2_000_000


class BloomFilter:
    """A Bloom filter as a constant array of 64-bit words, tested by SQL functions.

    It is sized so that of ``others``, the number of keys not held that are tested, no
    more than about a quarter as many as the keys held pass by chance.
    """

    def __init__(self, keys: DataFrame, level: int, others: int):
        self.count = keys.count()
        held = max(self.count, 1)
        per_key = max(BITS_PER_KEY, math.ceil(math.log2(max(4 * others / held, 1)) / math.log(2)))
        self.hashes = round(per_key * math.log(2)) if per_key > BITS_PER_KEY else 5
        self.level, self.bits = level, -(-held * per_key // 64) * 64
        place = keys.select(F.explode(F.array(*self.places(F.col("key")))).alias("place"))
        word = place.groupBy(F.floor(F.col("place") / 64).alias("word"))
        held = {r["word"]: r["bits"] for r in word.agg(
            F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).collect()}
        words = ",".join(str(held.get(i, 0)) for i in range(self.bits // 64))
        self.words = F.split(F.lit(words), ",").cast("array<bigint>")  # folded once, when the query is planned

    def places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.level), F.lit(i)), F.lit(self.bits)) for i in range(self.hashes)]

    def holds(self, key: Column) -> Column:
        """True for every key held, and by chance for one in 300 others at most."""
        held = F.lit(True)
        for place in self.places(key):
            held &= F.getbit(F.get(self.words, F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1
        return held


class Cascade:
    """Exact membership of ``listed`` for every key in ``universe``.

    Both have one column, ``key``.  Only keys that pass a filter wrongly are ever
    joined with the list, while the cascade is built.  The first filter grows with the
    logarithm of the universe, so such keys stay fewer than those listed whatever the
    universe holds.  A list may have ``MOST_KEYS`` keys.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame):
        held, others = listed.where("key is not null").distinct(), universe.where("key is not null")
        listed_keys = held.count()
        if listed_keys > MOST_KEYS:
            raise ValueError(f"{listed_keys} listed keys are more than {MOST_KEYS}: split the list")
        self.filters = [BloomFilter(held, 0, others.count())]
        others = others.where(self.filters[0].holds(F.col("key"))).distinct().join(held, "key", "left_anti")
        passed = written(others, "passed-keys")
        while not passed.isEmpty():
            self.filters.append(BloomFilter(passed, len(self.filters), self.filters[-1].count))
            held, passed = passed, written(held.where(self.filters[-1].holds(F.col("key"))), "passed-keys")

    def lists(self, key: Column) -> Column:
        """Whether ``key`` is listed."""
        answer = F.lit(len(self.filters) % 2 == 1)
        for level in reversed(range(len(self.filters))):
            answer = F.when(self.filters[level].holds(key), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty where there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_keys(shapes: list[tuple[int, int]], host: Column, path: Column) -> Column:
    """All rules that could fit a URL: its host's last labels joined with its path's start.

    ``shapes`` has the numbers of labels and of path characters that rules have.
    """
    labels = F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1
    keys = [F.when((labels >= n) & (F.length(path) >= size),
                   F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, size))) for n, size in shapes]
    return F.array_compact(F.array(*keys)) if keys else F.array().cast("array<string>")


def judge_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every URL.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block).  A rule fits its
    host and all subdomains where the URL's path starts with the rule's; the longest
    one wins, and block wins over allow for the same rule.  ``rule`` is its host and
    path, or null with the verdict ``otherwise`` where no rule fits, as for a null URL
    and one without ``://``, whose host and path are empty.
    """
    rules = rules.where("host is not null and path is not null and verdict is not null")
    shapes = [tuple(r) for r in rules.select(
        F.size(F.split("host", r"\.")), F.length("path")).distinct().collect()]
    urls = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"),
                        url_path(F.col(url)).alias("path"))
    keys = rule_keys(shapes, F.col("host"), F.col("path"))
    named = rules.select(F.concat("host", "path").alias("key"), "verdict")
    listed = Cascade(named.select("key"), urls.select(F.explode(keys).alias("key")))
    blocked = Cascade(named.where("verdict = 'block'").select("key"), named.select("key"))
    fitting = F.transform(F.filter(keys, listed.lists), lambda key: F.struct(F.length(key).alias("size"), key.alias("key")))
    return (urls.withColumn("rule", F.array_max(fitting)["key"])
            .withColumn("verdict", F.when(F.col("rule").isNull(), F.lit(otherwise))
                        .when(blocked.lists(F.col("rule")), F.lit("block")).otherwise(F.lit("allow"))))
