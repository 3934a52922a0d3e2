"""The stages of the corpus pipeline, each on made-up documents."""

from __future__ import annotations

import importlib
import os
import sys

from sluice.sinks.intermediate import settled, written
from tests.conftest import data_dir
from tests.llm.test_operators import prose

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
pipeline = importlib.import_module("corpus_pipeline")


def test_stages_keep_columns_and_clean_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    rows = docs.union(spark.sql("SELECT 900001L, '12345 !!', 'en', 's', 8L UNION ALL SELECT 900002L, null, null, null, null"))
    before = {r["doc_id"] for r in docs.collect()}
    for name, stage in pipeline.STAGES[:-1]:
        rows = stage(spark, rows, data_dir("sf0.001"))
        assert rows.columns == docs.columns, name
        rows.cache()
        if name == "language identification":
            assert {r["doc_id"] for r in rows.collect()} == before
    kept = rows.collect()
    assert len({r["doc_id"] for r in kept}) == len(kept) and all(r["n_chars"] == len(r["text"]) for r in kept)


def test_the_pipeline_runs_on_odd_and_empty_tables(spark, workdir):
    assert pipeline.run(spark, data_dir("odd")).count() > 0
    spark.read.parquet(f"{data_dir('odd')}/documents.parquet").limit(0).write.parquet(f"{workdir}/documents.parquet")
    assert pipeline.run(spark, workdir).count() == 0


def test_tables_written_on_the_way_are_removed(spark):
    def make():
        folders.extend(map(os.path.dirname, (step := written(spark.range(3).toDF("n"), "step")).inputFiles()))
        return step.selectExpr("n + 1 AS n")

    folders = []
    result = settled(make, "result")
    assert sorted(r["n"] for r in result.collect()) == [1, 2, 3]
    assert folders and not any(os.path.exists(f.removeprefix("file://")) for f in folders)


def test_documents_without_an_id_or_with_a_shared_one_stay(spark):
    texts = [prose(100 + i, 80) for i in range(7)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (5, texts[3]),
            (None, texts[4]), (7, texts[4]), (6, texts[4]), (8, texts[5]), (None, texts[6])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == sorted(
        zip(texts, [None, None, 5, 5, 6, 8, None]))


def test_passages_are_cut_from_documents_without_an_id_or_with_a_shared_one(spark):
    passage = prose(200, 70)
    rows = [(i, f"{prose(210 + n, 40 + 9 * n)} {passage} {prose(220 + n, 40)}") for n, i in enumerate([1, 2, 2, None, None])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    middle = " ".join(passage.split()[25:45])
    kept = pipeline.without_repeats(spark, docs, "").collect()
    assert len(kept) == 5 and [r["doc_id"] for r in kept if middle in r["text"]] == [1]


def test_documents_with_letters_stay_where_no_language_is_labelled(spark):
    texts = ["A plain text.", "中文", "12345 !!", "", None]
    for labels in ([None] * 5, [None, None, "en", "en", "en"]):  # none at all, or only where there is nothing to learn
        docs = spark.createDataFrame(list(zip(range(5), texts, labels)), "doc_id bigint, text string, lang string")
        kept = pipeline.known_language(spark, docs, "")
        assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {0, 1}
