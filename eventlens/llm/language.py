"""Language identification by compression.

Text in a language shrinks most when the compressor starts from a dictionary
of text in that language. Each language has a raw-content zstandard
dictionary; a text's language is the one that compresses it best.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.sampling import held_out, sample_by_group
from eventlens.plans.common import read

UNKNOWN = "und"
#: Bytes of a language's dictionary, the most that one text gives to it, and the number of documents that it is drawn from.
DICTIONARY_BYTES = 32_000
SAMPLE_TEXT_BYTES = 4_000
SAMPLE_DOCUMENTS = 128
#: Texts are compressed in blocks of this size, so that a long text's own repeats don't hide its language.
BLOCK = 2_000
#: Bytes that the best language must save over the next one, per byte of text.
MIN_MARGIN = 0.0005
LETTER = regex.compile(r"\p{L}")


def learn_dictionaries(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", documents: int = SAMPLE_DOCUMENTS
) -> tuple[tuple[str, bytes], ...]:
    """A dictionary for each language, from up to ``documents`` labelled documents that aren't held out.

    A text of more than ``SAMPLE_TEXT_BYTES`` gives a piece of that size, from
    its first letter on. Rows with null text or language teach nothing, and of
    rows with one id and language the text that sorts first does.
    """
    known = docs.select(F.col(doc_id).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    known = known.where(~held_out(F.col("key")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = F.broadcast(sample_by_group(known.select("key", "lang"), "key", "lang", documents))  # bounded by ``documents``
    piece = F.regexp_extract("text", rf"(?s)\p{{L}}.{{0,{SAMPLE_TEXT_BYTES - 1}}}", 0)
    piece = F.when(F.octet_length("text") > SAMPLE_TEXT_BYTES, piece).otherwise(F.col("text"))
    # one text for each chosen key, however many rows share it
    sample = known.join(chosen, "key", "left_semi").groupBy("key", "lang").agg(F.min(piece).alias("text")).select("lang", "text")
    texts: dict[str, dict[bytes, None]] = {}
    for row in sorted(sample.distinct().collect()):
        whole_letters = row.text.lower().encode()[:SAMPLE_TEXT_BYTES].decode(errors="ignore")
        texts.setdefault(row.lang, {})[whole_letters.encode()] = None
    out = []
    for language, known_texts in sorted(texts.items()):
        content = b""
        for candidate in known_texts:
            if len(content) + len(candidate) < DICTIONARY_BYTES and LETTER.search(candidate.decode()):
                content += candidate + b"\n"
        if content:
            out.append((language, content))
    return tuple(out)


@lru_cache(maxsize=4)
def compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[zstandard.ZstdCompressor]:
    return [
        zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            compression_params=zstandard.ZstdCompressionParameters.from_level(
                6, source_size=BLOCK, dict_size=len(content), strategy=zstandard.STRATEGY_LAZY, min_match=4, search_log=4,
                format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False,
            ),
        )
        for _, content in dictionaries
    ]


def identify(text: Column, dictionaries: tuple[tuple[str, bytes], ...], min_margin: float = MIN_MARGIN) -> Column:
    """A struct of ``lang``, ``score`` and ``rejected`` for each whole text.

    ``score`` compares the compressed sizes and nears 1 where one language is
    clearly best. A text is rejected if the second language comes within
    ``min_margin`` of the first; ``lang`` still names the best. Null texts and
    those without a letter have language ``und``, score 0, and are rejected.
    Of equally good languages the first in the alphabet counts.
    """
    if not dictionaries:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))

    @F.arrow_udf("lang string, score double, rejected boolean")
    def identified(texts: pa.Array) -> pa.Array:
        tools, names = compressors(dictionaries), [name for name, _ in dictionaries]
        langs, scores, rejected = [], [], []
        for scalar in texts:
            whole = scalar.as_py()
            if whole is None or not LETTER.search(whole):
                langs.append(UNKNOWN), scores.append(0.0), rejected.append(True)
                continue
            data = whole.lower().encode()
            blocks = [data[at : at + BLOCK] for at in range(0, len(data), BLOCK)]
            sizes = np.array([sum([len(tool.compress(b)) for b in blocks]) for tool in tools])
            best = int(sizes.argmin())
            second = np.partition(sizes, 1)[1] if len(sizes) > 1 else np.inf
            langs.append(names[best])
            scores.append(float(1 / np.exp2(np.clip(sizes[best] - sizes, -60, 0)).sum()))
            rejected.append(bool(second - sizes[best] < max(1, min_margin * len(data))))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
            ["lang", "score", "rejected"],
        )

    return identified(text)


def document_languages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from labelled documents that aren't held out."""
    docs = read(spark, base_dir, "documents")
    found = docs.select("doc_id", identify(F.col("text"), learn_dictionaries(docs)).alias("found"))
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"), F.col("found.rejected").alias("rejected"),
    )
