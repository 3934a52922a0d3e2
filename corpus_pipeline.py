"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder of source tables) and works on all the
documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.chunks import remove_repeats
from sluice.llm.language import UNDETERMINED, language_of, learn_languages
from sluice.llm.packing import pack_documents
from sluice.llm.queries import CAPACITY, END_ID, table, tokenizer
from sluice.llm.simhash import without_near_duplicates
from sluice.sinks.intermediate import settled

#: Share of a text's n-grams that its language must account for.
LEAST_SCORE = 0.05


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters and those in none of the languages learned from the labels.

    Where the labels teach no language, as when there are none, all documents with letters stay.
    """
    model = learn_languages(docs)
    if not model.slots.any():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_of(model, docs, F.col("text"))
    judged = docs.select(F.struct(*docs.columns).alias("doc"), found.alias("found"))
    return judged.where((F.col("found.lang") != UNDETERMINED) & (F.col("found.score") >= LEAST_SCORE)).select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: that of the smallest id, if any has one.

    Documents without an id, and different texts under one id, are kept like others.
    """
    return without_near_duplicates(docs, shingle=4, distance=4)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages out of each text that occur earlier in the corpus, and counts characters anew."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the tokens of the remaining documents into sequences of 1024."""
    return pack_documents(docs, tokenizer(spark), END_ID, CAPACITY)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("repeated passage removal", without_repeats),
    ("sequence packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``, each from the files of the one before.

    What a stage writes on its way to its result is removed once that is written.
    """
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = settled(lambda: stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
