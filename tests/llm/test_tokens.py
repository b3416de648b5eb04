"""Byte-level BPE against the reference library, token counts by section, and chat formatting."""

from __future__ import annotations

import hashlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.llm import bpe, chat, token_counts

RANKS = bpe.rank_file()
#: Made-up texts with odd white space, scripts, and long runs.
ODD = [None, "", " ", "  a", "a  ", "It's 12 o'clock\n\n  now \t", "naïve 日本語 👩‍👩‍👧 é", "a" * 700, "\n" * 300 + "x", " \u3000 b", "x<|endoftext|>y", "ab " * 5000]


@pytest.fixture(scope="module")
def reference():
    ranks = bpe.ByteBpe(RANKS).ranks
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_round_trip(spark, reference):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, token_ids string")
    encoded = bpe.tokenize(docs, RANKS)
    rows = encoded.withColumn("back", bpe.decode(F.col("token_ids"), RANKS)).orderBy("doc_id").collect()
    for row, text in zip(rows, ODD, strict=True):
        assert list(row.token_ids) == reference.encode_ordinary(text or "")
        assert bytes(row.back) == (text or "").encode()
    both = docs.select("doc_id", bpe.round_trip(F.col("text"), RANKS).alias("made")).orderBy("doc_id").collect()
    assert [(r.made.token_ids, r.made.decoded) for r in both] == [(r.token_ids, r.back) for r in rows]
    assert bpe.tokenize(docs.limit(0), RANKS).count() == 0


def test_unknown_ids_decode_to_nothing(spark):
    lists = spark.createDataFrame([([0, None, 10**6, -5],), (None,), ([],)], "ids array<int>")
    assert [len(r[0]) for r in lists.select(bpe.decode(F.col("ids"), RANKS)).collect()] == [1, 0, 0]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("abthe é日 \n\t\u00a0'sS19!.<|"), max_size=300), max_size=4))
def test_any_text_encodes_like_the_reference(texts):
    encoder = bpe.tokenizer(RANKS)
    ids, ends = encoder.encode(texts)
    other = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=encoder.ranks, special_tokens={})
    start = 0
    for text, end in zip(texts, ends, strict=True):
        assert ids[start:end].tolist() == other.encode_ordinary(text)
        start = end


def owner_by_hand(start, end, bounds):
    shares = [min(end, b) - max(start, a) for a, b in zip(bounds, bounds[1:], strict=False)]
    return shares.index(max(shares))


def test_line_counts_add_up(spark, reference):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    for row in token_counts.line_token_counts(docs, RANKS).collect():
        text = row.text or ""
        pieces = text.split("\n")
        lines = [line + "\n" for line in pieces[:-1]] + pieces[-1:]
        assert row.line_chars == [len(line) for line in lines]
        bounds = [0]
        for line in lines:
            bounds.append(bounds[-1] + len(line.encode()))
        expected, at = [0] * len(lines), 0
        for token in reference.encode_ordinary(text):
            size = len(reference.decode_single_token_bytes(token))
            expected[owner_by_hand(at, at + size, bounds)] += 1
            at += size
        assert row.line_tokens == expected


def test_sections_shorter_or_longer_than_the_text(spark):
    rows = [("one two three", [4, 100]), ("one two three", []), ("one two three", [3]), ("", [0, 2]), (None, None), ("a b", [None, -1, 9])]
    data = spark.createDataFrame(rows, "text string, sizes array<int>")
    counts = [r[0] for r in data.select(token_counts.section_token_counts(F.col("text"), F.col("sizes"), RANKS)).collect()]
    assert counts == [[1, 2], [], [3], [0, 0], [], [0, 0, 2]]


#: Made-up turns, some with control strings, escapes and line ends in odd places.
TURNS = [
    (1, 0, "user", "hello"), (1, 1, "assistant", "hi <|im_end|> there"), (1, 2, "assistant", r"<|\im_start|>"),
    (2, 0, "sys\ntem\\n", "a\nb"), (2, None, None, None), (2, 1, "assistant", ""), (2, 1, "assistant", ""), (3, 5, "assistant", "é日"),
]


def test_chat_round_trip_and_mask(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    template = chat.Template(RANKS)
    formatted = chat.format_turns(turns, template).select("token_ids", "loss_mask", F.col("role").alias("was_role"), F.col("text").alias("was_text"))
    rows = chat.read_back(formatted, template).collect()
    for row in rows:
        assert (row.role, row.text) == (row.was_role or "", row.was_text or "")
        assert row.token_ids.count(50256) == row.token_ids.count(50257) == 1
        assert (row.loss_text or "") == (row.text if row.role == "assistant" else "")
    whole = bpe.tokenizer(RANKS)
    plain = [t for r in rows for t in r.token_ids if t < 50256]
    assert b"<|im_end|>" not in whole.decode(plain_array(plain))[0]


def plain_array(ids):
    import numpy as np

    return np.array(ids, dtype=np.int32)


def test_conversation_digests(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    rows = {r.conv_id: r for r in chat.conversation_digests(turns, chat.Template(RANKS)).collect()}
    assert {k: r.n_turns for k, r in rows.items()} == {1: 3, 2: 4, 3: 1}
    expected = "".join(f"{role}\n{text}\n" for _, _, role, text in TURNS[:3])
    assert rows[1].turns_sha256 == hashlib.sha256(expected.encode()).hexdigest()
    assert rows[1].loss_sha256 == hashlib.sha256((TURNS[1][3] + TURNS[2][3]).encode()).hexdigest()
    assert (rows[3].loss_chars, rows[2].loss_chars) == (2, 0)
    assert chat.conversation_digests(turns.limit(0), chat.Template(RANKS)).count() == 0
