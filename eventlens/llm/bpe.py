"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pieces by a split pattern, and each distinct piece is
merged once per batch: pieces of similar length stand as rows of one padded
matrix, and in every round each row merges its leftmost pair of lowest rank.
Words met before are looked up.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans.common import read

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
#: Pieces wider than the last bucket are merged one by one with a heap.
WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128)
#: Characters encoded and ids decoded at a time, and distinct chunks remembered between batches.
SLICE_CHARS = 500_000
SLICE_IDS = 200_000
REMEMBERED_CHUNKS = 150_000
#: A space belongs to the word behind it, so a text can be cut before each space unless more white space or the end follows.
WORD = re.compile(r" ?[^ ]+")
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
NO_PAIR = np.int32(2**31 - 1)


def rank_file(name: str = MULTILINGUAL_RANKS, folder: str | None = None) -> bytes:
    """The content of a rank file: one base64 token and its rank per line."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return lines.read()


def gather(pool: np.ndarray, starts: np.ndarray, counts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``chosen`` of ``pool`` one after the other, and the end of each, after a leading 0."""
    sizes = counts[chosen]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return pool[np.repeat(starts[chosen] - ends[:-1], sizes) + np.arange(ends[-1])], ends


def without(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The matrix with one element taken out of each row."""
    keep = np.ones(matrix.shape, dtype=bool)
    keep[np.arange(len(matrix)), columns] = False
    return matrix[keep].reshape(len(matrix), matrix.shape[1] - 1)


class PairTable:
    """Hash table from two neighbouring token ids to the id of their merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        found = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        self.bits = max(4, int(len(found) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.ranks = np.full(1 << self.bits, NO_PAIR, dtype=np.int32)
        keys, values = np.array(list(found), dtype=np.int64), np.array(list(found.values()), dtype=np.int32)
        slots, self.probes = self.slot(keys), 0
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]  # of several keys for one slot, the last one stays
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & (len(self.keys) - 1)
            self.probes += 1

    def slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = self.slot(keys)
        out = np.where(self.keys[slots] == keys, self.ranks[slots], NO_PAIR)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1))
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            at = self.keys[slots[open_]]
            hit = at == keys[open_]
            out[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (at != -1)]
        return out


class Chunks(dict):
    """Numbers chunks of text in order of first sight; ``fresh`` holds those not yet encoded."""

    def __init__(self):
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        self.fresh.append(chunk)
        return number


class ByteBpe:
    """Encoder and decoder for one rank file. A token's id is its rank."""

    def __init__(self, content: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines()) if a}
        self.tokens = [b""] * (max(self.ranks.values()) + 2)  # the last entry stands for unknown ids
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.sizes = np.array([len(t) for t in self.tokens], dtype=np.int64)
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.pairs = PairTable(self.ranks)
        self.split = regex.compile(SPLIT)
        self.forget()

    def forget(self) -> None:
        self.chunks = Chunks()
        self.pool = np.empty(0, dtype=np.int32)  # the ids of all remembered chunks, one after the other
        self.starts = np.empty(0, dtype=np.int64)
        self.counts = np.empty(0, dtype=np.int64)

    def numbers(self, text: str) -> np.ndarray:
        """The numbers of a text's chunks. No piece crosses from one chunk into the next."""
        number = self.chunks.__getitem__
        if len(text) > SLICE_CHARS:
            return np.fromiter((number(m[0]) for m in self.split.finditer(text)), dtype=np.int64)
        return np.fromiter(map(number, (self.split if LOOSE_SPACE.search(text) else WORD).findall(text)), dtype=np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text ends in it."""
        if len(self.chunks) > REMEMBERED_CHUNKS:
            self.forget()
        numbers = [self.numbers(t) for t in texts]
        if self.chunks.fresh:
            self.learn()
        ids, ends = gather(self.pool, self.starts, self.counts, np.concatenate([np.empty(0, dtype=np.int64), *numbers]))
        return ids, ends[np.cumsum([len(n) for n in numbers], dtype=np.int64)]

    def learn(self) -> None:
        """Encode the chunks seen for the first time and add them to the pool."""
        cut = list(map(self.split.findall, self.chunks.fresh))
        self.chunks.fresh = []
        pieces = Chunks()
        flat = np.fromiter((pieces[p] for parts in cut for p in parts), dtype=np.int64)
        pool, starts, counts = self.merge_pieces([p.encode() for p in pieces])
        ids, ends = gather(pool, starts, counts, flat)
        ends = ends[np.concatenate([[0], np.cumsum(list(map(len, cut)), dtype=np.int64)])]
        self.starts = np.concatenate([self.starts, len(self.pool) + ends[:-1]])
        self.counts = np.concatenate([self.counts, np.diff(ends)])
        self.pool = np.concatenate([self.pool, ids])

    def merge_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and where each piece's ids start and how many they are."""
        whole = np.fromiter((self.ranks.get(p, -1) for p in pieces), dtype=np.int64)
        buckets = np.searchsorted(WIDTHS, np.fromiter(map(len, pieces), dtype=np.int64))
        parts, starts, counts = [whole.astype(np.int32)], np.arange(len(pieces)), np.ones(len(pieces), dtype=np.int64)
        total = len(pieces)
        for bucket in np.unique(buckets[whole < 0]):
            members = np.flatnonzero((buckets == bucket) & (whole < 0))
            step = max(1, 1_000_000 // WIDTHS[bucket]) if bucket < len(WIDTHS) else 1
            for at in range(0, len(members), step):
                part = members[at : at + step]
                if bucket < len(WIDTHS):
                    ids, n = self.merge([pieces[i] for i in part], WIDTHS[bucket])
                else:
                    ids = self.merge_long(pieces[part[0]])
                    n = np.array([len(ids)])
                parts.append(ids)
                starts[part], counts[part] = total + np.cumsum(n) - n, n
                total += len(ids)
        return np.concatenate(parts), starts, counts

    def merge(self, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge all pieces together: one row each, one merge per row and round. Gives all ids and their number by row."""
        text = np.frombuffer(b"".join([p.ljust(width, b"\0") for p in pieces]), dtype=np.uint8).reshape(-1, width)
        lengths = np.array([len(p) for p in pieces])
        pad = len(self.tokens)  # an id that no pair holds
        ids = np.where(np.arange(width) < lengths[:, None], self.byte_ids[text], pad).astype(np.int32)
        ranks = self.pairs.lookup(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        out, rows = np.full(ids.shape, pad, dtype=np.int32), np.arange(len(pieces))
        while ranks.shape[1]:
            best = ranks.argmin(axis=1)
            low = ranks[np.arange(len(rows)), best]
            done = low == NO_PAIR
            if done.any():
                out[rows[done], : ids.shape[1]] = ids[done]
                rows, ids, ranks, best, low = rows[~done], ids[~done], ranks[~done], best[~done], low[~done]
            at = np.arange(len(rows))
            ids[at, best] = low
            ids, ranks = without(ids, best + 1), without(ranks, best)
            for side in (best - 1, best):  # the pairs to the left and right of the new token
                ok = (side >= 0) & (side < ranks.shape[1])
                r, c = at[ok], side[ok]
                ranks[r, c] = self.pairs.lookup(ids[r, c], ids[r, c + 1])
        out[rows, :1] = ids
        return out[out != pad], (out != pad).sum(axis=1)

    def merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, in time that grows by n log n."""
        ids: list[int | None] = self.byte_ids[np.frombuffer(piece, dtype=np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))

        def rank(i: int) -> int | None:
            return self.ranks.get(self.tokens[ids[i]] + self.tokens[ids[after[i]]]) if after[i] < len(ids) else None

        heap = [(r, i) for i in range(len(ids) - 1) if (r := rank(i)) is not None]
        heapq.heapify(heap)
        while heap:
            low, i = heapq.heappop(heap)
            if ids[i] is None or rank(i) != low:
                continue
            gone = after[i]
            ids[i], ids[gone], after[i] = low, None, after[gone]
            if after[i] < len(ids):
                before[after[i]] = i
            for j in (before[i], i):
                if j >= 0 and (r := rank(j)) is not None:
                    heapq.heappush(heap, (r, j))
        return np.array([i for i in ids if i is not None], dtype=np.int32)

    def decode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes of all ids, and the number of bytes of each."""
        known = np.where((ids >= 0) & (ids < len(self.tokens)), ids, len(self.tokens) - 1)
        parts = [b"".join(map(self.tokens.__getitem__, known[at : at + SLICE_IDS].tolist())) for at in range(0, len(known), SLICE_IDS)]
        return b"".join(parts), self.sizes[known]


@lru_cache(maxsize=4)
def tokenizer(content: bytes) -> ByteBpe:
    """One encoder per Python worker and rank file."""
    return ByteBpe(content)


def slices(texts: pa.Array, chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts of a batch in runs of bounded size; null counts as empty."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def lists_of_ids(bpe: ByteBpe, texts: pa.Array) -> pa.Array:
    ids, ends, total = [], [np.zeros(1, dtype=np.int64)], 0
    for part in slices(texts):
        found, stops = bpe.encode(part)
        ids.append(found)
        ends.append(stops + total)
        total += len(found)
    return pa.ListArray.from_arrays(np.concatenate(ends).astype(np.int32), np.concatenate([np.empty(0, dtype=np.int32), *ids]))


def decoded_lists(bpe: ByteBpe, lists: pa.Array) -> pa.Array:
    data, sizes = bpe.decode(lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False))
    at = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    ends = np.concatenate([[0], np.cumsum(sizes)])[at].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def encode(text: Column, ranks: bytes) -> Column:
    """Token ids of each whole text, without special tokens. A null text gives no ids, as does an empty one."""

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = tokenizer(ranks)
        for texts in batches:
            yield lists_of_ids(bpe, texts)
        bpe.forget()  # idle workers keep their memory

    return token_ids(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that each list of token ids stands for. Null lists and unknown or null ids give no bytes."""

    @F.arrow_udf("binary")
    def decoded(lists: pa.Array) -> pa.Array:
        return decoded_lists(tokenizer(ranks), lists)

    # With an expression in between, Spark doesn't compute ids that come from ``encode`` a second time.
    return decoded(F.coalesce(ids, F.array().cast("array<int>")))


def round_trip(text: Column, ranks: bytes) -> Column:
    """A struct of ``token_ids``, as from ``encode``, and ``decoded``, the bytes decoded from them, in one pass."""

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = tokenizer(ranks)
        for texts in batches:
            ids = lists_of_ids(bpe, texts)
            yield pa.StructArray.from_arrays([ids, decoded_lists(bpe, ids)], ["token_ids", "decoded"])
        bpe.forget()

    return both(text)


def tokenize(docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add ``ids``, the token ids of ``text``; a column of that name is replaced."""
    return docs.withColumn(ids, encode(F.col(text), ranks))


def token_digests_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text decoded from them."""
    docs = read(spark, base_dir, "documents").select("doc_id", round_trip(F.col("text"), rank_file()).alias("made"))
    docs = docs.select("doc_id", "made.token_ids", "made.decoded")
    return docs.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
