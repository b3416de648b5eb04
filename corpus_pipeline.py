"""Cleans a document corpus for training, stage by stage.

Each stage takes the documents that the one before it kept and writes its own
result, so a run can be taken up again after any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import bpe, decontaminate, language, simhash, toxicity
from eventlens.llm.tables import written
from eventlens.plans.common import read


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    found = language.identify(F.col("text"), language.learn_dictionaries(docs))
    return docs.where(~found["rejected"])


def harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    model = toxicity.learn(docs, read(spark, sf_dir, "labels"))
    return docs.where(toxicity.score(F.col("text"), model)["score"] < 0.5)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    return simhash.one_of_each_group(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.without_leaks(docs, read(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each text, checked by decoding them again."""
    made = docs.select("doc_id", "lang", "source", "text", bpe.round_trip(F.col("text"), bpe.rank_file()).alias("made"))
    intact = F.col("made.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return made.select("doc_id", "lang", "source", F.size("made.token_ids").alias("n_tokens"), "made.token_ids", intact.alias("intact"))


STAGES = [
    ("language", known_language),
    ("toxicity", harmless),
    ("near-duplicates", distinct_texts),
    ("benchmark", uncontaminated),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of all documents in ``sf_dir`` that pass every stage."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
