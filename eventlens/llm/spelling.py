"""Grouping of spelling variants: words that differ by one letter, each led to its commoner form.

Letters are reduced to a few symbols first. Two words one edit apart have
reduced words at most one edit apart, so every word looks up the reduced words
around its own, and what it meets is compared letter by letter. Short words
need more symbols than long ones to be told apart, so each length has an
alphabet of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import written

#: Bytes of text that are cut into words and counted at a time.
TEXT_BYTES = 1 << 23
#: Symbols that a step works on side by side.
CELLS = 1 << 21
#: Reduced words there can be for each word of a length's vocabulary.
ROOM = 8
FACTOR = 0x9E3779B97F4A7C15  # odd, so that it can be divided by modulo 2^64


def latin_runs(data: np.ndarray, least: int) -> pa.Array:
    """Runs of A-Z, a-z and the letters from U+00C0 to U+00FF in UTF-8 bytes, A-Z lower-cased, of ``least`` bytes or more."""
    lower = np.where((data >= 65) & (data <= 90), data + 32, data)
    letter = (lower >= 97) & (lower <= 122)
    accented = np.flatnonzero(data == 0xC3)  # the first of the two bytes of each of those letters
    letter[accented] = letter[accented + 1] = True
    edges = np.flatnonzero(np.diff(letter, prepend=False, append=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    short = sizes < least
    letter[np.repeat(starts[short], sizes[short]) + offsets_within(sizes[short])] = False
    ends = np.concatenate([[0], np.cumsum(sizes[~short])]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(lower[letter])])


def offsets_within(sizes: np.ndarray) -> np.ndarray:
    """0 to size - 1 for each size, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def text_blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of a column, a line feed after each text, in blocks of about ``TEXT_BYTES``; a longer text is a block of its own."""
    part, size = [], 0
    for text in texts.drop_null().cast(pa.large_binary()):
        part.append(text.as_py())
        size += len(part[-1])
        if size >= TEXT_BYTES:
            yield np.frombuffer(b"\n".join([*part, b""]), dtype=np.uint8)
            part, size = [], 0
    yield np.frombuffer(b"\n".join([*part, b""]), dtype=np.uint8)


def word_counts(texts: DataFrame, text: str = "text", min_length: int = 5) -> DataFrame:
    """``word`` and its number ``n`` over all texts. Only A-Z is lower-cased; null texts have no words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in text_blocks(batch.column(0)):
                words = latin_runs(data, min_length).value_counts()
                yield pa.RecordBatch.from_arrays([words.field("values"), words.field("counts")], ["word", "n"])

    parts = texts.select(text).mapInArrow(counted, "word string, n long").where(F.char_length("word") >= min_length)
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def symbols_for(length: int, words: int) -> int:
    """How many symbols tell ``words`` words of a length apart: at least 2, at most one for each code point to U+00FF."""
    return int(np.clip(np.ceil((ROOM * max(words, 1)) ** (1 / max(length, 1))), 2, 256))


def powers(length: int) -> np.ndarray:
    out = np.full(length, FACTOR, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def reduced(letters: np.ndarray, symbols: int) -> np.ndarray:
    """Each letter's symbol, from 1, times the power of its place; the sum of a row is the key of its reduced word."""
    return (letters % symbols + 1).astype(np.uint64) * powers(letters.shape[1])


def neighbour_keys(letters: np.ndarray, words: int) -> np.ndarray:
    """Keys of the reduced words one edit below each row of letters; 0 fills up.

    These have one symbol less, or a higher symbol in one place. The rest of
    the neighbourhood needs no keys: there, the neighbour finds this word.
    """
    count, length = letters.shape
    fewer = symbols_for(length - 1, words)
    parts, inverse = reduced(letters, fewer), np.uint64(pow(FACTOR, -1, 1 << 64))
    upto = np.cumsum(parts, axis=1, dtype=np.uint64)
    shorter = upto - parts + (upto[:, -1:] - upto) * inverse
    shorter[:, :-1][letters[:, :-1] % fewer == letters[:, 1:] % fewer] = 0  # the same as without the next one
    symbols = symbols_for(length, words)
    own, places = reduced(letters, symbols).sum(axis=1, dtype=np.uint64), powers(length)
    steps = np.arange(1, symbols, dtype=np.uint64)
    higher = own[:, None, None] + steps[:, None] * places
    higher[(letters[:, None] % symbols + steps[:, None].astype(np.int64)) >= symbols] = 0
    return np.concatenate([shorter, higher.reshape(count, -1)], axis=1)


def letter_blocks(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of one length, and their code points as a matrix, in blocks of bounded size."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        step = max(1, CELLS // (length * symbols_for(length, 1 << 40)))
        for part in (at[i : i + step] for i in range(0, len(at), step)):
            text = "".join(words.take(pa.array(part)).to_pylist())
            yield part, np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).reshape(-1, length).astype(np.int64)


def close_pairs(vocabulary: DataFrame, words: int) -> DataFrame:
    """All pairs of words one edit apart, each once: ``a``, ``n_a``, ``b``, ``n_b``.

    ``vocabulary`` has a number ``id`` and ``n`` for each distinct ``word``,
    and is read from a table. Keys carry the number, as a very long word has
    very many of them.
    """

    @F.arrow_udf("bigint")
    def own_key(column: pa.Array) -> pa.Array:
        keys = np.zeros(len(column), dtype=np.uint64)
        for at, letters in letter_blocks(column):
            keys[at] = reduced(letters, symbols_for(letters.shape[1], words)).sum(axis=1, dtype=np.uint64)
        return pa.array(keys.view(np.int64))

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for at, letters in letter_blocks(batch.column("word")):
                keys = neighbour_keys(letters, words)
                row, _ = np.nonzero(keys)
                yield pa.RecordBatch.from_arrays([pa.array(keys[keys != 0].view(np.int64)), pa.array(ids[at][row])], ["key", "from"])

    index = written(vocabulary.withColumn("key", own_key("word")), "reduced-words")
    probes = written(vocabulary.select("id", "word").mapInArrow(around, "key long, `from` long"), "reduced-neighbours")
    other = index.select("key", F.col("id").alias("from"))
    met = index.join(probes, "key").unionByName(index.join(other, "key").where(F.col("from") < F.col("id")))
    first = vocabulary.select(F.col("id").alias("from"), F.col("word").alias("a"), F.col("n").alias("n_a"))
    found = met.select("from", F.col("word").alias("b"), F.col("n").alias("n_b")).join(first, "from")
    return found.where(F.levenshtein("a", "b", 1) == 1).select("a", "n_a", "b", "n_b")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where its chain of forms ends. Every round doubles the steps taken."""
    steps = written(forms.select("word", F.col("form").alias("root")), "form-steps")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = written(steps.join(further, "root", "left"), "form-steps")
        steps = joined.select("word", F.coalesce("_next", "root").alias("root"))
        if joined.where("_next IS NOT NULL").isEmpty():
            return steps


def variants(texts: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3, ratio: float = 2) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word of the texts.

    Words have ``min_length`` letters and stand ``min_count`` times in all
    texts together. Those that differ by one letter inserted, deleted or
    replaced are near. A word's ``form`` is its commonest near word, the first
    in code-point order among equals, if that is at least ``ratio`` times as
    common; else it has none. ``root`` is where forms lead in the end, for a
    word without a form itself. ``ratio`` must be above 1, or forms could run
    in circles. Other columns of ``texts`` are left out.
    """
    if ratio <= 1:
        raise ValueError("a form must be commoner than its word")
    counts = word_counts(texts, text, min_length).where(F.col("n") >= min_count)
    vocabulary = written(counts.withColumn("id", F.monotonically_increasing_id()), "vocabulary")
    pairs = close_pairs(vocabulary, vocabulary.count())
    sides = [
        F.struct(F.col(word).alias("word"), F.struct((-F.col(f"n_{near}")).alias("less"), F.col(near).alias("form")).alias("near"))
        for word, near in (("a", "b"), ("b", "a"))
    ]
    near = pairs.select(F.inline(F.array(*sides))).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("near"))
    accepted = -F.col("near.less") >= F.col("n") * ratio
    rows = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(accepted, F.col("near.form")).alias("form"), F.when(accepted, -F.col("near.less")).alias("form_n"),
    )
    rows = written(rows, "word-forms")
    roots = last_forms(rows.where("form IS NOT NULL"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
