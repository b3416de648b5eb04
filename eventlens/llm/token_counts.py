"""Token counts by section of a text.

A text is encoded once as a whole, because encoding its sections one by one
gives other tokens at the seams. Each token covers a span of the text; the
spans are then joined to the sections that they fall into.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.bpe import rank_file, slices, tokenizer
from eventlens.plans.common import read


def owners(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The section that owns each token span.

    ``bounds`` are the starts of all sections in order, with the end of the
    last one. A token inside one section belongs to it. One that crosses a
    boundary belongs to the section that holds most of its bytes, and to the
    earliest of those that hold equally many.
    """
    first = np.searchsorted(bounds, starts, side="right") - 1
    last = np.searchsorted(bounds, ends - 1, side="right") - 1
    crossing = np.flatnonzero(first < last)
    owner, most = first.copy(), np.zeros(len(crossing), dtype=np.int64)
    section = first[crossing]
    while len(crossing):
        share = np.minimum(ends[crossing], bounds[section + 1]) - np.maximum(starts[crossing], bounds[section])
        better = share > most
        owner[crossing[better]] = section[better]
        most = np.maximum(most, share)
        more = section < last[crossing]
        crossing, section, most = crossing[more], section[more] + 1, most[more]
    return owner


def section_token_counts(text: Column, section_chars: Column, ranks: bytes) -> Column:
    """Tokens of each section of a text, as an array in the order of the sections.

    ``section_chars`` holds the length of each section in characters. The
    sections follow one another from the start of the text. Text behind the
    last one counts as part of it, lengths beyond the text's end are cut, and
    negative or null lengths count as 0. The counts add up to the tokens of
    the whole text, unless there is no section. A null text is an empty one.
    """

    @F.arrow_udf("array<int>")
    def counts(texts: pa.Array, lengths: pa.Array) -> pa.Array:
        bpe, out, at = tokenizer(ranks), [], 0
        for part in slices(texts):
            ids, stops = bpe.encode(part)
            data = np.frombuffer("".join(part).encode(), dtype=np.uint8)
            char_starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            text_ends = np.cumsum([len(t) for t in part], dtype=np.int64)
            bounds, sections = [], []
            for text, end, sizes in zip(part, text_ends, lengths[at : at + len(part)].to_pylist(), strict=True):
                inner = np.cumsum([max(0, n or 0) for n in (sizes or [len(text)])[:-1]], dtype=np.int64)
                bounds += [[end - len(text)], end - len(text) + np.minimum(inner, len(text))]
                sections.append(len(sizes or []))
            bounds = char_starts[np.concatenate([*bounds, text_ends[-1:]])]
            ends = np.cumsum(bpe.sizes[ids])
            owned = np.bincount(owners(ends - bpe.sizes[ids], ends, bounds), minlength=len(bounds) - 1)
            cut = np.cumsum([max(1, n) for n in sections])[:-1]
            out += [c[:n] for c, n in zip(np.split(owned, cut), sections, strict=True)]
            at += len(part)
        return pa.array(out, type=pa.list_(pa.int32()))

    return counts(text, section_chars)


def line_token_counts(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Add ``line_chars`` and ``line_tokens``: length and tokens of each line, its line end included.

    Columns of these names are replaced. A null or empty text has one empty line.
    """
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)
    last = F.size(lines) - 1
    sized = docs.withColumn("line_chars", F.transform(lines, lambda line, i: F.char_length(line) + (i < last).cast("int")))
    return sized.withColumn("line_tokens", section_token_counts(F.col(text), F.col("line_chars"), ranks))


def line_token_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its tokens in total and line by line, for budgets that cut documents at line ends."""
    counted = line_token_counts(read(spark, base_dir, "documents").select("doc_id", "text"), rank_file())
    total = F.aggregate("line_tokens", F.lit(0).cast("long"), lambda a, n: a + n)
    return counted.select("doc_id", total.alias("n_tokens"), "line_chars", "line_tokens")
