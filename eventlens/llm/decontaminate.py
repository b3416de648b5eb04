"""Benchmark passages in documents, found by q-gram filtering.

Two texts of w characters that are at most e edits apart share at least
w + 1 - q(e + 1) substrings of q characters, all close to one diagonal. Regions
with fewer are dropped unseen; the rest are aligned character by character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.bpe import slices
from eventlens.plans.common import read

Q = 8
#: Length of a leaked stretch and the edits allowed in it. An item uses the first row that it is long enough for.
WINDOWS = ((64, 4), (48, 3), (32, 2), (16, 0))
#: Benchmark text searched for in one pass over the documents; a longer benchmark takes several.
PASS_BYTES = 4_000_000
HASH = np.uint64(0x9E3779B97F4A7C15)
TABLE_BITS = 22
#: ASCII characters that separate words.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
TO_SPACE = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
WORD = re.compile("[^" + re.escape(SEPARATORS.decode()) + "]+")


def normal(text: str) -> bytes:
    """Words in lower case with single spaces between them; punctuation and layout don't count."""
    return b" ".join(text.lower().encode().translate(TO_SPACE).split())


def grams(data: bytes) -> np.ndarray:
    """The Q bytes from each position on, as one number."""
    return np.ndarray(max(0, len(data) - Q + 1), dtype="<u8", buffer=data + bytes(Q), strides=(1,)).copy()


@dataclass
class Tier:
    """The q-grams of all items that share a window length."""

    window: int
    edits: int
    grams: np.ndarray
    item: np.ndarray
    at: np.ndarray
    seen: np.ndarray

    @property
    def shared(self) -> int:
        return self.window + 1 - Q * (self.edits + 1)

    @property
    def reach(self) -> int:
        return self.window + self.edits - Q + 1


@lru_cache(maxsize=2)
def tiers(items: tuple[bytes, ...]) -> list[Tier]:
    out = []
    for i, (window, edits) in enumerate(WINDOWS):
        longest = WINDOWS[i - 1][0] if i else np.inf
        members = [k for k, item in enumerate(items) if window <= len(item) < longest]
        if members:
            found = [grams(items[k]) for k in members]
            every = np.concatenate(found)
            order = np.argsort(every, kind="stable")
            seen = np.zeros(1 << TABLE_BITS, dtype=bool)
            seen[every * HASH >> np.uint64(64 - TABLE_BITS)] = True
            item, at = np.repeat(members, list(map(len, found))), np.concatenate([np.arange(len(f)) for f in found])
            out.append(Tier(window, edits, every[order], item[order], at[order], seen))
    return out


def regions(data: bytes, tier: Tier) -> Iterator[tuple[int, int, int, int]]:
    """Regions that share enough q-grams with an item: item, diagonal, and first and last position in ``data``.

    Positions in densely matched stretches are found first, without asking
    which items they match. Their matches are then counted in diagonal bands
    that overlap by half, so that one band holds all that a few edits spread.
    """
    found = grams(data)
    known = tier.seen[found * HASH >> np.uint64(64 - TABLE_BITS)]
    total = np.pad(np.cumsum(known, dtype=np.int32), (1, tier.reach), mode="edge" if len(known) else "constant")
    total[:1] = 0
    dense = np.flatnonzero(total[tier.reach : -1] - total[: -tier.reach - 1] >= tier.shared)
    covered = np.zeros(len(total), dtype=np.int32)
    covered[dense] += 1
    covered[dense + tier.reach] -= 1
    where = np.flatnonzero(known & (np.cumsum(covered)[: len(known)] > 0))
    low, high = (np.searchsorted(tier.grams, found[where], side=side) for side in ("left", "right"))
    times = high - low
    posting = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
    place = np.repeat(where, times)
    diagonal = place - tier.at[posting]
    band = diagonal // (tier.edits + 1)
    item, band, place, diagonal = np.tile(tier.item[posting], 2), np.append(band, band - 1), np.tile(place, 2), np.tile(diagonal, 2)
    order = np.lexsort((place, band, item))
    item, band, place, diagonal = item[order], band[order], place[order], diagonal[order]
    ahead = tier.shared - 1
    size = max(0, len(place) - ahead)
    near = (item[:size] == item[ahead:]) & (band[:size] == band[ahead:]) & (place[ahead:] - place[:size] < tier.reach)
    ok = np.flatnonzero(near)
    first = ok[np.diff(ok, prepend=-2) > 1]
    last = ok[np.diff(ok, append=len(place) + 2) > 1] + ahead
    yield from zip(item[first].tolist(), diagonal[first].tolist(), place[first].tolist(), (place[last] + Q).tolist(), strict=True)


def align(item: bytes, data: bytes, diagonal: int, first: int, last: int, tier: Tier) -> tuple[int, int] | None:
    """Where in ``data`` a stretch of the item lies within the allowed edits, or None.

    Only cells near the diagonal are filled. The alignment may start and end
    anywhere in ``data``, and every window of the item along it is tried.
    """
    low = max(0, first - diagonal - tier.window)
    part = item[low : last - diagonal + tier.window]
    begin = low + diagonal
    if data[max(begin, 0) : begin + len(part)] == part:
        return begin, begin + len(part)
    half = 2 * tier.edits + 1
    columns = np.arange(2 * half + 1)
    outside = b"\n" * max(0, half - begin)  # no item holds a line end
    letters = np.frombuffer(outside + data[max(0, begin - half) : max(0, begin + len(part) + half)], dtype=np.uint8)
    letters = np.pad(letters, (0, max(0, len(part) + 2 * half + 1 - len(letters))))
    cost = np.zeros((len(part) + 1, len(columns)), dtype=np.int32)
    for i, letter in enumerate(part):
        changed = cost[i] + (letters[i : i + len(columns)] != letter)
        skipped = np.append(cost[i, 1:] + 1, len(part))
        cost[i + 1] = np.minimum.accumulate(np.minimum(changed, skipped) - columns) + columns
    edits, ends = np.zeros(len(part) + 1, dtype=np.int32), np.zeros(len(part) + 1, dtype=np.int64)
    i, k = len(part), int(cost[-1].argmin())
    while i:
        ends[i] = begin - half + i + k
        here = cost[i, k]
        if here == cost[i - 1, k] + (letters[i - 1 + k] != part[i - 1]):
            edits[i] += here - cost[i - 1, k]
            i -= 1
        elif k < 2 * half and here == cost[i - 1, k + 1] + 1:
            edits[i] += 1
            i, k = i - 1, k + 1
        else:
            edits[i] += 1
            k -= 1
    ends[0] = begin - half + k
    total = np.cumsum(edits)
    fits = np.flatnonzero(total[tier.window :] - total[: len(total) - tier.window] <= tier.edits)
    return (int(ends[fits[0]]), int(ends[fits[-1] + tier.window])) if len(fits) else None


def leaks_in(texts: list[str], ids: tuple[int | None, ...], items: tuple[bytes, ...]) -> list[list[dict[str, int | None]]]:
    """For each text, the benchmark items in it and where they stand, in characters of the text."""
    gap = b"\n" * (WINDOWS[0][1] + 1)  # more than the edits that a match may hold
    plain = [normal(t) for t in texts]
    data = gap.join(plain)
    starts = np.cumsum([0, *(len(p) + len(gap) for p in plain[:-1])])
    spans: dict[int, set[tuple[int | None, int, int]]] = {}
    for tier in tiers(items):
        for item, diagonal, first, last in regions(data, tier):
            found = align(items[item], data, diagonal, first, last, tier)
            if found:
                doc = int(np.searchsorted(starts, first, side="right")) - 1
                begin, end = max(0, found[0] - int(starts[doc])), found[1] - int(starts[doc])
                words = plain[doc].count(b" ", 0, begin), plain[doc].count(b" ", 0, max(begin, end - 1))
                spans.setdefault(doc, set()).add((ids[item], *words))
    out: list[list[dict[str, int | None]]] = [[] for _ in texts]
    for doc, matches in spans.items():
        words = [m.span() for m in WORD.finditer(texts[doc])]
        for item_id, first, last in sorted(matches, key=lambda m: (m[0] is None, m[0] or 0, *m[1:])):
            start, end = words[first][0], words[last][1]
            before = out[doc][-1] if out[doc] else None
            if before and before["item_id"] == item_id and start <= before["start"] + before["length"]:
                before["length"] = max(before["length"], end - before["start"])
            else:
                out[doc].append({"item_id": item_id, "start": start, "length": end - start})
    return out


def benchmark_passes(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> Iterator[tuple[tuple[int | None, ...], tuple[bytes, ...]]]:
    """Ids and normalised texts of the benchmark, in parts small enough to send to every task.

    Items with fewer characters than the shortest window are left out; see
    :func:`skipped_items`. An id may be null.
    """
    ids, items, size = [], [], 0
    rows = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(text).alias("text")).where("text IS NOT NULL")
    for row in rows.toLocalIterator():
        item = normal(row.text)
        if len(item) >= WINDOWS[-1][0]:
            ids, items, size = [*ids, row.id], [*items, item], size + len(item)
        if size >= PASS_BYTES:
            yield tuple(ids), tuple(items)
            ids, items, size = [], [], 0
    if items:
        yield tuple(ids), tuple(items)


def skipped_items(benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The benchmark items that are never searched for, with all their columns.

    They have fewer characters than the shortest window, null texts included:
    words like "yes" or "42" stand in countless clean documents and tell no leak.
    """

    @F.arrow_udf("int")
    def size(texts: pa.Array) -> pa.Array:
        return pa.array([len(normal(item.as_py() or "")) for item in texts], pa.int32())

    return benchmark.where(size(F.col(text)) < WINDOWS[-1][0])


def leaks(text: Column, part: tuple[tuple[int | None, ...], tuple[bytes, ...]]) -> Column:
    """The items of one part of the benchmark that a text holds, with start and length in it. Empty for null texts."""

    @F.arrow_udf("array<struct<item_id: bigint, start: int, length: int>>")
    def found(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("length", pa.int32())]))
        return pa.array([spans for batch in slices(texts) for spans in leaks_in(batch, *part)], type=kind)

    return found(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``item_id``, ``start`` and ``length`` of every benchmark passage in a document; clean documents give no row.

    A passage counts if 64 characters of an item, or a shorter item as a
    whole, appear with few edits (``WINDOWS``). Case, punctuation and layout
    play no part. Passages of an item without an id have a null ``item_id``.
    """
    out = None
    for part in benchmark_passes(benchmark):
        hits = docs.select(F.col(doc_id).alias("doc_id"), F.inline(leaks(F.col(text), part)))
        out = hits if out is None else out.unionByName(hits)
    if out is None:
        return docs.select(F.col(doc_id).alias("doc_id")).selectExpr("doc_id", "0L AS item_id", "0 AS start", "0 AS length").where("false")
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    for part in benchmark_passes(benchmark):
        docs = docs.where(F.size(leaks(F.col(text), part)) == 0)
    return docs


def benchmark_leaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return find_leaks(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
