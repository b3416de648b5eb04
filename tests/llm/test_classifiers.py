"""Language, toxicity and url models on held-out rows, and sharding."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlens.llm import language, sampling, sharding, toxicity, urls


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))


def test_held_out_fold(spark):
    rows = spark.createDataFrame([(i,) for i in range(50)] + [(None,)], "doc_id long").select("doc_id", sampling.held_out(F.col("doc_id")).alias("out"))
    assert all(r.out == (r.doc_id is None or zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows.collect())


def test_language_accuracy_on_held_out_documents(documents):
    model = language.learn_dictionaries(documents)
    assert [name for name, _ in model] == ["de", "en", "es", "fr"]
    known = documents.where(sampling.held_out(F.col("doc_id")) & F.col("text").rlike("[a-z]{3}") & F.col("lang").isNotNull())
    found = known.select("lang", language.identify(F.col("text"), model).alias("found"))
    right, total, rejected = found.select(
        F.count_if(F.col("lang") == F.col("found.lang")), F.count(F.lit(1)), F.count_if("found.rejected")
    ).first()
    assert right >= 0.98 * total and rejected <= 0.01 * total


def test_language_of_odd_texts(spark, documents):
    texts = spark.createDataFrame([(None,), ("",), ("12 34 !!",), ("a",), ("the",)], "text string")
    model = language.learn_dictionaries(documents)
    rows = [r[0] for r in texts.select(language.identify(F.col("text"), model)).collect()]
    assert [r.lang == "und" for r in rows] == [True, True, True, False, False]
    assert all(r.rejected and r.score == 0 for r in rows[:3])
    assert language.learn_dictionaries(documents.limit(0)) == ()
    signs = spark.createDataFrame([("½ ² ③ 42 _",), ("ª",), ("ǅ",)], "text string")  # the last two are letters
    assert [r[0].lang == "und" for r in signs.select(language.identify(F.col("text"), model)).collect()] == [True, False, False]
    assert {r[0].lang for r in texts.select(language.identify(F.col("text"), ())).collect()} == {"und"}


def test_languages_known_from_long_texts_only(spark):
    made_up = {"aa": "дом река ветер ночь ", "bb": "casa rivo vento noite "}
    rows = [(i, lang, "12 " * 3_000 + words * 500) for i, (lang, words) in enumerate([*made_up.items()] * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language.learn_dictionaries(docs)
    assert [name for name, _ in model] == ["aa", "bb"]
    assert all(0 < len(content) <= language.DICTIONARY_BYTES for _, content in model)
    found = docs.select("lang", language.identify(F.col("text"), model).alias("found"))
    assert found.where("lang = found.lang AND NOT found.rejected").count() == len(rows)


def test_toxicity_on_held_out_documents(spark, documents):
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "labels.parquet"))
    model = toxicity.learn(documents, labels)
    scored = documents.join(labels, "doc_id").where(sampling.held_out(F.col("doc_id"))).select("text", "toxic", toxicity.score(F.col("text"), model).alias("found"))
    rows = scored.collect()
    right = Counter((r.toxic, r.found.score >= 0.5) for r in rows)
    assert right[1, True] >= 0.85 * (right[1, True] + right[1, False])
    assert right[0, False] >= 0.99 * (right[0, True] + right[0, False])
    for row in rows:
        for s in row.found.sentences:
            assert row.text[s.start : s.start + s.length].strip(".!?\n") and s.score >= 0.5
    odd = spark.createDataFrame([(None,), ("",), ("...",)], "text string").select(toxicity.score(F.col("text"), model).alias("s"))
    assert [r.s.score for r in odd.collect()] == [0, 0, 0]


def test_toxicity_learned_from_long_documents_only(spark, monkeypatch):
    rng = random.Random(8)
    words = [f"word{i}" for i in range(10, 300)]  # made up, as is the toxic one
    def book(toxic):
        sentences = [" ".join(rng.choices(words, k=12)) for _ in range(300)]
        return ". ".join([*sentences[:200], *["you grobnik"] * toxic, *sentences[200:]])
    rows = [(i, book(i % 3 == 0), int(i % 3 == 0)) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert docs.where("octet_length(text) < 20000").count() == 0
    def right(model):
        return docs.where((toxicity.score(F.col("text"), model)["score"] >= 0.5) == (F.col("toxic") == 1)).count()
    assert right(toxicity.learn(docs.drop("toxic"), docs.drop("text"))) >= 0.95 * len(rows)
    monkeypatch.setattr(toxicity, "SAMPLE_BYTES", 2_000_000)  # room for about half of them
    assert right(toxicity.learn(docs.drop("toxic"), docs.drop("text"))) >= 0.95 * len(rows)


def test_toxicity_without_labels(documents, spark):
    labels = spark.createDataFrame([(1, None), (2, 0)], "doc_id long, toxic int")
    model = toxicity.learn(documents, labels)
    assert model.weights == () and documents.limit(5).where(toxicity.score(F.col("text"), model)["score"] >= 0.5).count() == 0


def test_urls(spark):
    cases = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"), "https://WWW.Example.NET/en/1?q#f": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://b.example.com/de/": ("b.example.com", "/de/", "example.com/de/", "block"), "x://org/fr/1": ("org", "/fr/1", "org/fr/", "allow"),
        "http://theatrenet/x": ("theatrenet", "/x", None, "allow"), "http://weather.net": ("weather.net", "", None, "allow"), None: ("", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), "http://free-bets.example.com/en/1": ("free-bets.example.com", "/en/1", None, "block"),
    }
    pages = spark.createDataFrame([(u, "x") for u in cases], "url string, host string")
    for row in urls.judge(pages).collect():
        assert (row.host, row.path, row.rule, row.verdict) == cases[row.url], row.url


def test_shards(spark):
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id").withColumn("slot", F.lit("x"))
    key = [F.col("doc_id")]
    placed = docs.select("doc_id", "slot", sharding.choose_shard(key, [1, 1, 2, 0]).alias("shard"), sharding.choose_shard(key, [1, 1, 2, 0, 1]).alias("grown"))
    rows = sharding.number_in_shards(placed, "shard", ["doc_id"]).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == 20_000 and set(sizes) == {0, 1, 2}
    assert abs(sizes[2] - 10_000) < 400 and abs(sizes[0] - 5_000) < 400
    assert {r.grown for r in rows if r.grown != r.shard} == {4}
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
    odd = spark.createDataFrame([(None,), (None,), (1,), (1,)], "k long").withColumn("shard", sharding.choose_shard([F.col("k")], [1.0, 1.0]))
    found = sharding.number_in_shards(odd, "shard", ["k"]).collect()
    assert len(found) == 4 and len({(r.shard, r.slot) for r in found}) == 4
    with pytest.raises(ValueError):
        sharding.choose_shard([F.lit(1)], [0.0])
