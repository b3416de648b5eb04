"""Toxicity by multiple-instance learning.

Labels mark whole documents, while a document is toxic because of single
sentences. Every sentence gets a probability of its own; a document is toxic
unless all of its sentences are harmless (noisy-or). Training on the document
labels thereby finds the sentences, and scoring can point them out.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.sampling import held_out, sample_keys
from eventlens.plans.common import read

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
#: A word counts by its first letters, so that inflected forms share what is learned.
STEMS = (4, 5)
#: Bounds of the training sample: documents, and bytes of all their texts.
SAMPLE_DOCUMENTS = 6_000
SAMPLE_BYTES = 32_000_000
#: Stems in fewer documents of the sample are ignored.
MIN_DOCUMENTS = 4
STEPS, RATE, SPARSITY = 120, 0.2, 1e-4
REMEMBERED_WORDS = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word stems in a sentence's log-odds, and the log-odds of a sentence without any."""

    bias: float
    weights: tuple[tuple[str, float], ...]


def stems(words: Iterable[str]) -> set[str]:
    return {word[:n] for word in words for n in STEMS}


def fit(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Maximise the likelihood of the document labels; a penalty on weights leaves only stems that matter."""
    number: dict[str, int] = {}  # of each stem, in order of first sight
    docs = []
    for text in texts:
        found = (stems(WORD.findall(m[0].lower())) for m in SENTENCE.finditer(text))
        docs.append([np.array([number.setdefault(s, len(number)) for s in sorted(f)], dtype=np.int32) for f in found if f])
    kept = [i for i, sentences in enumerate(docs) if sentences]
    docs, y = [docs[i] for i in kept], np.asarray(labels, dtype=float)[kept]
    if not len(y) or y.min() == y.max():  # nothing to tell apart
        rate = float(np.clip(y.mean() if len(y) else 0.0, 1e-6, 1 - 1e-6))
        return ToxicityModel(float(np.log(rate / (1 - rate))), ())
    seen = np.zeros(len(number), dtype=np.int64)
    for sentences in docs:
        seen[np.unique(np.concatenate(sentences))] += 1
    common = seen >= MIN_DOCUMENTS
    column = np.cumsum(common) - 1
    index = {stem: int(column[i]) for stem, i in number.items() if common[i]}
    rows = [part[common[part]] for sentences in docs for part in sentences]
    sentence = np.repeat(np.arange(len(rows)), list(map(len, rows)))
    stem = column[np.concatenate(rows)]
    per_doc = np.array(list(map(len, docs)))
    first = np.cumsum(per_doc) - per_doc

    weights, mean, spread = np.zeros(len(index) + 1), 0.0, 0.0  # the last weight is the bias
    weights[-1] = np.log(y.mean() / per_doc.mean())
    for step in range(1, STEPS + 1):
        logits = weights[-1] + np.bincount(sentence, weights[stem], len(rows))
        harmless = np.add.reduceat(np.logaddexp(0, logits), first)  # -log of the chance that no sentence is toxic
        slope = (1 - y / np.maximum(-np.expm1(-harmless), 1e-12)) / len(y)
        slopes = np.repeat(slope, per_doc) / (1 + np.exp(-logits))
        gradient = np.append(np.bincount(stem, slopes[sentence], len(index)), slopes.sum())
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        pace = RATE / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights = weights - pace * mean / (1 - 0.9**step)
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - SPARSITY * pace[:-1], 0)
    return ToxicityModel(float(weights[-1]), tuple((s, float(weights[i])) for s, i in index.items() if weights[i]))


def learn(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
    documents: int = SAMPLE_DOCUMENTS,
) -> ToxicityModel:
    """Fit a model on up to ``documents`` labelled documents that aren't held out. Rows with a null label or text teach nothing.

    Texts are learned from whole, long ones too. Where the sample has more than
    ``SAMPLE_BYTES``, documents are taken in random order as long as they fit.
    """
    known = labels.select(F.col(doc_id).alias("key"), F.col(label).cast("int").alias("label"))
    known = known.where(~held_out(F.col("key")) & F.col("label").isNotNull())
    chosen = F.broadcast(sample_keys(known, "key", documents))  # bounded by ``documents``
    marked = F.broadcast(known.join(chosen, "key", "left_semi").groupBy("key").agg(F.max("label").alias("label")))
    texts = docs.select(F.col(doc_id).alias("key"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    sizes = texts.join(marked, "key").groupBy("key").agg(F.sum(F.octet_length("text")).alias("size"))
    left, too_much = SAMPLE_BYTES, []
    for row in sizes.orderBy(F.xxhash64("key"), "key").collect():
        if row.size <= left:
            left -= row.size
        else:
            too_much.append(row.key)
    sample = texts.join(marked.where(~F.col("key").isin(too_much)), "key").select("key", "text", "label").toArrow().sort_by([("key", "ascending"), ("text", "ascending")])
    return fit(sample["text"].to_pylist(), (sample["label"].to_numpy() == 1).astype(int))


class WordWeights(dict):
    """The weight of every word met so far."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.stems = dict(model.weights)

    def __missing__(self, word: str) -> float:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = weight = sum(self.stems.get(stem, 0.0) for stem in stems([word]))
        return weight


@lru_cache(maxsize=4)
def word_weights(model: ToxicityModel) -> WordWeights:
    return WordWeights(model)


def score(text: Column, model: ToxicityModel) -> Column:
    """A struct of ``score`` and ``sentences`` for each whole text.

    ``score`` is the probability that any sentence is toxic, and ``sentences``
    gives start, length and score of those that are toxic with probability 0.5
    or more, in characters. Null texts and those without words score 0.
    """

    @F.arrow_udf("score double, sentences array<struct<start: int, length: int, score: double>>")
    def scored(texts: pa.Array) -> pa.Array:
        weight, scores, found = word_weights(model).__getitem__, [], []
        for scalar in texts:
            whole, toxic = scalar.as_py() or "", []
            spans = [(m, words) for m in SENTENCE.finditer(whole) if (words := set(WORD.findall(m[0].lower())))]
            logits = model.bias + np.array([sum(map(weight, words)) for _, words in spans])
            for i in np.flatnonzero(logits >= 0).tolist():
                m = spans[i][0]
                toxic.append({"start": m.start(), "length": len(m[0]), "score": float(1 / (1 + np.exp(-logits[i])))})
            scores.append(float(-np.expm1(-np.logaddexp(0, logits).sum())))
            found.append(toxic)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(found, kind)], ["score", "sentences"])

    return scored(text)


def document_toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document and the sentences that cause it, learned from labelled documents that aren't held out."""
    docs = read(spark, base_dir, "documents")
    model = learn(docs, read(spark, base_dir, "labels"))
    found = docs.select("doc_id", score(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.score").alias("score"),
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"), F.col("found.sentences").alias("sentences"),
    )
