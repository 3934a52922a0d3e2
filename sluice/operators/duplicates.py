"""Rows that were probably entered twice, because their names are almost the same."""

from __future__ import annotations

import re
import unicodedata
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.components import components
from sluice.sinks.intermediate import written

#: A digest of a text is the value of a polynomial over its characters, modulo a prime.
PRIME, BASE = 2 ** 127 - 1, 0x5DEECE66D1CE4E5B9F4A7C15F39CC06


def plain_name(name: str) -> str:
    """The name without accents, case and needless blanks."""
    letters = "".join(c for c in unicodedata.normalize("NFKD", name) if unicodedata.category(c) != "Mn")
    return re.sub(r"[ \t-\r\x85\u2028\u2029]+", " ", letters.casefold()).strip(" ")


def digests(text: str) -> list[bytes]:
    """Digests of the text, and of the text without its first, second, ... character.

    Each takes one step from the one before, so long texts take no longer for a character.
    """
    codes = [ord(c) + 1 for c in text]
    before = list(accumulate(codes, lambda total, code: (total * BASE + code) % PRIME, initial=0))
    found, after, power = [], 0, 1
    for code, start in zip(reversed(codes), reversed(before[:-1])):
        found.append((start * power + after) % PRIME)
        after, power = (after + code * power) % PRIME, power * BASE % PRIME
    return [value.to_bytes(16, "big") for value in [before[-1], *reversed(found)]]


def plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action="ignore")


def all_digests(texts: pd.Series) -> pd.Series:
    return texts.map(digests)


def one_edit_links(names: DataFrame, least_length: int) -> DataFrame:
    """Links (a, b) between the ``node`` of names that one inserted, deleted or replaced character sets apart.

    Names that differ in one place are equal without it, and a name with one more
    character is equal to the other without that.  So equal digests find all links, and
    no two names are ever compared.  Names that share all but one place are linked to
    one of them; there are no more of them than characters that can stand there.
    """
    found = written(names.where(F.length("plain") >= least_length)
                    .select("node", F.pandas_udf(all_digests, "array<binary>")("plain").alias("digests")), "name-digests")
    cut = found.select("node", F.posexplode("digests").alias("place", "digest"))
    shorter = cut.where("place > 0").join(
        found.select(F.col("node").alias("other"), F.element_at("digests", 1).alias("digest")), "digest")
    alike = (cut.where("place > 0").groupBy("digest", "place").agg(F.collect_set("node").alias("nodes"))
             .where(F.size("nodes") > 1)
             .select(F.explode("nodes").alias("node"), F.array_min("nodes").alias("other")).where("node != other"))
    return shorter.select("node", "other").union(alike).toDF("a", "b")


def likely_duplicates(rows: DataFrame, key: str, name: str, least_length: int = 10) -> DataFrame:
    """The rows whose names differ only in case, accents, blanks or one character.

    Returns ``key``, ``name``, ``group_id`` (the least key of the group) and
    ``group_size`` for each row in a group of two or more.  Names of fewer than
    ``least_length`` characters must be equal but for case, accents and blanks.  A chain
    of such pairs makes one group.  Null and blank names belong to none, nor do rows
    without a key.  ``key`` holds integers.

    Rows with one name are counted before anything is compared, so any number may share it.
    """
    named = written(rows.where(F.col(key).isNotNull() & F.col(name).isNotNull())
                    .select(F.col(key).alias("key"), F.col(name).alias("name"), F.pandas_udf(plain_names, "string")(name).alias("plain"))
                    .where("plain != ''"), "plain-names")
    names = written(named.groupBy("plain").agg(F.min("key").alias("node"), F.count("*").alias("copies")), "names")
    linked = components(one_edit_links(names, least_length))
    placed = names.join(linked, "node", "left").select(
        "plain", "copies", F.coalesce("component", "node").alias("group_id"))
    sizes = placed.groupBy("group_id").agg(F.sum("copies").alias("group_size")).where("group_size > 1")
    groups = written(placed.join(sizes, "group_id").select("plain", "group_id", "group_size"), "name-groups")
    return named.join(groups, "plain").select(
        F.col("key").alias(key), F.col("name").alias(name), "group_id", "group_size")
