"""The stages over a small table with odd rows."""

from __future__ import annotations

import os
from collections import Counter

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, odd_dir), name)
        counts.append(docs.count())
        if stage is not corpus_pipeline.token_ids:
            assert docs.columns == columns
    assert counts == sorted(counts, reverse=True) and counts[-1] == counts[-2] > 0
    assert docs.where("NOT intact").count() == 0


def test_an_empty_corpus_stays_empty(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_dir)
    assert docs.count() == 0


def test_one_text_of_each_group_stays_whatever_its_id(spark):
    one, two, three, four = (" ".join(f"{name}{i * i}" for i in range(200)) for name in ("oak", "elm", "fir", "yew"))
    rows = [(None, one), (None, two), (None, two), (5, three), (5, four), (5, four), (7, three), (None, three), (3, four.upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.distinct_texts(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(None, one), (None, two), (5, three), (3, four.upper())])
