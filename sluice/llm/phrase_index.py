"""Benchmark passages found in a corpus through a positional inverted index.

The index has one row for each word of each document: the word's hash, the document
and the position.  A phrase is looked up from its rarest words on: their lists,
shifted by the words' places in the phrase, are intersected first, and the lists of
its common words are only read in documents where that leaves something.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.sinks.intermediate import written

#: What stands between words, once A-Z are in lower case: ASCII but digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a phrase, and the words among which all of them stand in a loose match.
PHRASE, NEAR = 10, 15
#: Lists of a phrase's rarest words that are intersected before any others are read.
RAREST = 2


def split_words(text: Column) -> Column:
    """An empty string, then all words of the text in order, then perhaps another empty string."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.split(F.concat(F.lit("."), lower), BETWEEN)


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The positional index of ``docs``, written to the shared folder.

    Columns ``term``, ``document`` and ``position`` (from 1); ``document`` numbers the
    rows, so ids may repeat or be null.  Each document also has a row of position 0,
    with its ``doc_id`` and ``n_words``.  Lists are not sorted by term: each task writes
    the words of its own documents, and no list, however long, meets in one task.
    """
    words = docs.select(F.col(doc_id).alias("doc_id"), split_words(F.col(text)).alias("words"),
                        F.monotonically_increasing_id().alias("document"))
    last_empty = (F.size("words") > 1) & (F.element_at("words", -1) == "")
    rows = words.select("document", "doc_id", (F.size("words") - F.when(last_empty, 2).otherwise(1)).alias("n_words"),
                        F.posexplode("words").alias("position", "word")).where("position = 0 or word != ''")
    head = F.col("position") == 0
    return written(rows.select(F.when(~head, F.xxhash64("word")).alias("term"), "document", "position",
                               F.when(head, F.col("doc_id")).alias("doc_id"),
                               F.when(head, F.col("n_words").cast("bigint")).alias("n_words")), "phrase-index")


def phrases_of(items: DataFrame, item_id: str = "item_id", text: str = "text", size: int = PHRASE) -> DataFrame:
    """``item_id``, ``phrase`` and ``terms``: all runs of ``size`` words of each item.

    An item of fewer words is one phrase, one of no words has none.
    """
    words = F.filter(split_words(F.col(text)), lambda word: word != "")
    terms = items.select(F.col(item_id).alias("item_id"), F.transform(words, lambda word: F.xxhash64(word)).alias("all")).where(
        F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - (size - 1), F.lit(1)))
    runs = terms.select("item_id", F.explode(F.transform(starts, lambda at: F.slice("all", at, size))).alias("terms"))
    return runs.select("item_id", F.xxhash64("terms").alias("phrase"), "terms").distinct()


def by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrase``, ``length``, ``place``, ``term`` and ``rank``, 1 for each phrase's rarest word in the corpus.

    Phrases with a word that the corpus lacks are left out, as they can't occur.
    """
    places = phrases.select("phrase", "terms").distinct().select(
        "phrase", F.size("terms").alias("length"), F.posexplode("terms").alias("place", "term"))
    known = written(places.select("term").distinct(), "phrase-terms")
    counts = index.join(known, "term").groupBy("term").count()
    whole = Window.partitionBy("phrase")
    ranked = (places.join(counts, "term").withColumn("found", F.count("*").over(whole)).where("found = length")
              .withColumn("rank", F.row_number().over(whole.orderBy("count", "place"))))
    return written(ranked.select("phrase", "length", "place", "term", "rank"), "phrase-ranks")


def postings_near(index: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``index`` for the documents in ``found``."""
    return index.where("position > 0").join(written(found.select("document").distinct(), "candidates"),
                                            "document", "left_semi").select("document", "term", "position")


def exact_matches(index: DataFrame, ranked: DataFrame) -> DataFrame:
    """``document``, ``phrase``, ``length`` and ``start``, the position of the first word, of all occurrences.

    ``ranked`` is what ``by_rarity`` returns.
    """
    key = ["document", "phrase", "length", "start"]
    shifted = F.col("position") - F.col("place")
    rarest = index.join(ranked.where(F.col("rank") <= RAREST), "term").select(
        "document", "phrase", "length", shifted.alias("start"))
    begun = written(rarest.groupBy(*key).count().where(F.col("count") == F.least("length", F.lit(RAREST)))
                    .drop("count"), "phrase-starts")
    wanted = begun.join(ranked.select("phrase", "place", "term"), "phrase").withColumn(
        "position", F.col("start") + F.col("place"))
    return (postings_near(index, begun).join(wanted, ["document", "term", "position"])
            .groupBy(*key).count().where("count = length").drop("count"))


def near_matches(index: DataFrame, ranked: DataFrame, within: int = NEAR) -> DataFrame:
    """``document``, ``phrase`` and ``position`` of its rarest word, where all words of a phrase stand close.

    Close means among ``within`` words in a row, in any order; a word that the phrase
    repeats need not be repeated.  Exact matches are close ones too.  Positions are
    put in blocks of ``within``, so that only neighbouring blocks are compared.
    """
    block = F.floor(F.col("position") / within)
    neighbours = F.explode(F.array(*[block + i for i in (-1, 0, 1)])).alias("block")
    terms = ranked.groupBy("phrase", "term").agg(F.min("rank").alias("rank"))
    whole = Window.partitionBy("phrase")
    terms = written(terms.select("phrase", "term", F.row_number().over(whole.orderBy("rank")).alias("rank"),
                                 F.count("*").over(whole).alias("n_terms")), "near-terms")
    rarest = index.join(terms.where("rank = 1"), "term").select("document", "phrase", "n_terms", "position")
    second = index.join(terms.where("rank = 2"), "term").select("document", "phrase", block.alias("block"))
    both = rarest.select("*", neighbours).join(second, ["document", "phrase", "block"], "left_semi")
    begun = written(rarest.where("n_terms = 1").union(both.drop("block").select(rarest.columns).distinct()),
                    "near-starts")
    wanted = begun.select("document", "phrase", "n_terms", F.col("position").alias("at"), neighbours).join(
        terms.select("phrase", "term"), "phrase")
    met = (postings_near(index, begun).withColumn("block", block).join(wanted, ["document", "term", "block"])
           .where(F.abs(F.col("position") - F.col("at")) < within))
    places = met.groupBy("document", "phrase", "n_terms", "at").agg(
        F.collect_set(F.struct("position", "term")).alias("words"))

    def all_from(first: Column) -> Column:
        """Whether all terms, the rarest one at its place included, are among the words from ``first`` on."""
        last = first["position"] + (within - 1)
        there = F.filter("words", lambda word: word["position"].between(first["position"], last))
        return F.col("at").between(first["position"], last) & (
            F.size(F.array_distinct(F.transform(there, lambda word: word["term"]))) == F.col("n_terms"))

    return places.where(F.exists("words", all_from)).select("document", "phrase", F.col("at").alias("position"))


def contamination(docs: DataFrame, items: DataFrame, size: int = PHRASE, within: int = NEAR,
                  doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """What each document holds of the benchmark ``items``, one row for each row of ``docs``.

    ``doc_id``, ``n_words``, ``n_hit`` (words inside any phrase of an item), ``items``
    (sorted ids, as strings, of the items with phrases in the document) and
    ``near_items`` (the same for loose matches, exact ones included).  A phrase has
    ``size`` words; a shorter item is one phrase.  Repeated rows are judged one by one.
    A null text has no words.  An item without an id hits words but is not listed.
    Words are compared by 64-bit hashes.
    """
    index = build_index(docs, doc_id, text)
    phrases = written(phrases_of(items, item_id, item_text, size), "phrases")
    ranked = by_rarity(index, phrases)
    found = written(exact_matches(index, ranked), "phrase-matches")
    spans = found.groupBy("document", "start").agg((F.col("start") + F.max("length")).alias("end"))
    earlier = Window.partitionBy("document").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    hits = spans.withColumn("new", F.greatest(new, F.lit(0))).groupBy("document").agg(F.sum("new").alias("n_hit"))

    def listed(matches: DataFrame, name: str) -> DataFrame:
        ids = F.sort_array(F.collect_set(F.col("item_id").cast("string")))
        return (matches.select("document", "phrase").distinct().join(phrases.select("item_id", "phrase"), "phrase")
                .groupBy("document").agg(ids.alias(name)))

    nothing = F.array().cast("array<string>")
    return (index.where("position = 0").select("document", "doc_id", "n_words")
            .join(hits, "document", "left").join(listed(found, "items"), "document", "left")
            .join(listed(near_matches(index, ranked, within), "near_items"), "document", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                    F.coalesce("items", nothing).alias("items"), F.coalesce("near_items", nothing).alias("near_items")))
