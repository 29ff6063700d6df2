"""Every stage of the corpus pipeline on a small folder of documents, made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int"


def sentence(seed, n=80):
    return " ".join(f"word{i}" for i in np.random.default_rng(seed).integers(0, 3000, n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    good = [(i, sentence(i), "en", "a", 1, i) for i in range(60)]
    bad = [(100 + i, "$$$ @@ ## !! " * 30 + str(i), "en", "a", 1, 7) for i in range(60)]
    spark.createDataFrame(good + bad, SCHEMA).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i < 100)) for i in (*range(0, 60, 2), *range(100, 160, 2))]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    return root


def test_bad_texts_go_and_own_columns_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_good_texts(spark, docs, folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    good = [r for r in rows if r.doc_id < 100]
    assert len(good) >= 55 and len(rows) - len(good) <= 5 and all(r.score == r.doc_id for r in good)
    assert corpus_pipeline.keep_good_texts(spark, docs.limit(0), folder).count() == 0


def test_one_row_of_each_group_stays(spark, folder):
    text = sentence(1, 300)
    rows = [(i, t, "en", None, 0, 0) for i, t in ((5, text), (5, text), (3, text + " end"), (8, sentence(2)), (None, None), (9, ""))]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 8]


def test_repeated_passages_go_and_lengths_follow(spark, folder):
    passage = sentence(3, 40)
    rows = [(1, passage, "en", None, 5, 0), (2, f"before {passage}", "en", None, 5, 0), (3, passage, "en", None, 5, 0),
            (4, None, "en", None, None, 0)]
    kept = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, SCHEMA), folder)
    assert sorted((r.doc_id, r.text, r.n_chars) for r in kept.collect() if r.text) == [(1, passage, 5), (2, "before ", 7)]


def test_whole_pipeline_packs_each_text_once(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    ids = [i for r in packed for i in r.doc_ids]
    assert ids and len(ids) == len(set(ids)) and all(sum(r.lengths) == len(r.ids) <= 1024 for r in packed)
