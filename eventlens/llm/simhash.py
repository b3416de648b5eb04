"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found with a perfect
error-correcting code. A 64-bit fingerprint is cut into three segments of at
most 23 bits, and each segment is decoded to the codewords of the binary Golay
code near it: one within 3 bits, and up to five at 4 bits. Two segments that
differ in at most one bit always share one of these codewords, so equal
codewords lead from one fingerprint to the other.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.bpe import slices
from eventlens.llm.tables import connected_components, written
from eventlens.plans.common import read

MAX_BITS = 3
#: Low bit and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
HASH_SEED = 42
XXH64_PRIMES = (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)
#: The bits of every byte value, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the binary Golay code of length 23.
GOLAY = 0b101011100011


def rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def xxh64(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XXH64 of many stretches of ``data``, worked out side by side; those of 32 bytes and more one by one."""
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in XXH64_PRIMES)
    padded = data + bytes(8)
    eight, four, one = (np.ndarray(len(data) + 1, dtype=t, buffer=padded, strides=(1,)) for t in ("<u8", "<u4", "u1"))
    sizes = ends - starts
    out = (sizes + HASH_SEED).astype(np.uint64) + p5
    for lane in range(3):
        i = np.flatnonzero(sizes >= 8 * (lane + 1))
        value = rotated(eight[starts[i] + 8 * lane] * p2, 31) * p1
        out[i] = rotated(out[i] ^ value, 27) * p1 + p4
    i = np.flatnonzero(sizes & 4)
    out[i] = rotated(out[i] ^ four[starts[i] + (sizes[i] & ~7)].astype(np.uint64) * p1, 23) * p2 + p3
    for left in range(3, 0, -1):
        i = np.flatnonzero((sizes & 3) >= left)
        out[i] = rotated(out[i] ^ one[ends[i] - left].astype(np.uint64) * p5, 11) * p1
    out = (out ^ out >> np.uint64(33)) * p2
    out = (out ^ out >> np.uint64(29)) * p3
    out ^= out >> np.uint64(32)
    for i in np.flatnonzero(sizes >= 32).tolist():
        out[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]], HASH_SEED)
    return out


def fingerprints(texts: list[str], shingle_words: int) -> np.ndarray:
    """The SimHash of each text: a bit is set if it is set in over half of the hashes of the text's shingles."""
    words = [t.encode().lower().split() for t in texts]  # bytes: only A-Z changes, and only ASCII white space splits
    data = b" ".join(map(b" ".join, filter(None, words)))
    n = np.array(list(map(len, words)), dtype=np.int64)
    spaces = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 32)
    starts, ends = np.concatenate([[0], spaces + 1]), np.append(spaces, len(data))
    shingles = np.where(n > 0, np.maximum(n - shingle_words, 0) + 1, 0)
    last = np.cumsum(shingles)
    # the first word of each shingle, and how many words it has
    first = np.repeat(np.cumsum(n) - n - last + shingles, shingles) + np.arange(shingles.sum())
    hashes = xxh64(data, starts[first], ends[first + np.repeat(np.minimum(n, shingle_words), shingles) - 1])
    lanes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    out = np.zeros(len(texts), dtype=np.int64)
    for i, (at, count) in enumerate(zip((last - shingles).tolist(), shingles.tolist(), strict=True)):
        if count:
            ones = np.bincount(lanes[at : at + count].ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
            out[i] = np.packbits(2 * ones.ravel() > count, bitorder="little").view("<i8")[0]
    return out


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The 64-bit SimHash of a whole text over its word shingles, repeats included.

    ASCII letters are lower-cased and words end at ASCII white space. A text
    with fewer words than a shingle is one shingle; one without words, or
    null, has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        parts = [fingerprints(part, shingle_words) for part in slices(texts)]
        return pa.array(np.concatenate([np.empty(0, dtype=np.int64), *parts]))

    return hashed(text)


def remainder(words: np.ndarray) -> np.ndarray:
    """What division by the generator leaves of each 23-bit word; 0 for codewords."""
    for bit in range(22, 10, -1):
        words = words ^ np.where(words >> bit & 1, GOLAY << (bit - 11), 0)
    return words


def error_patterns() -> np.ndarray:
    """For each remainder, the error patterns of up to 3 bits and of 4 bits that leave it; 0 patterns fill up."""
    out, filled = np.zeros((1 << 11, 6), dtype=np.int64), np.zeros(1 << 11, dtype=np.int64)
    for weight in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in itertools.combinations(range(23), weight)])
        for error, left in zip(errors.tolist(), remainder(errors).tolist(), strict=True):
            # a word nearer than 3 bits to its codeword stays with it when one bit changes
            if weight < 4 or out[left, 0].item().bit_count() == 3:
                out[left, filled[left]] = error
                filled[left] += 1
    return out


def near_codewords(segments: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Up to six codeword indices for each segment, its own codeword's first; -1 where there are fewer."""
    errors = patterns[remainder(segments)]
    words = (segments[:, None] ^ errors) >> 11  # the code is systematic: the upper 12 bits number the codeword
    words[:, 1:][errors[:, 1:] == 0] = -1
    return words


def search_keys(fingerprints: Column, probe: bool) -> Column:
    """Keys that lead to fingerprints within ``MAX_BITS``.

    Of at most three wrong bits in three segments, either one segment has none
    and another at most one, or each has exactly one. So a key holds an exact
    segment and a codeword of another; or the codewords of the first two and
    one half of the third, of which a single wrong bit leaves the other half
    intact. One side uses a segment's own codeword and the other tries all near
    ones: the probing side does so for a lone codeword, and of two codewords
    each side tries those near one, which takes far fewer keys than all pairs.
    """

    @F.arrow_udf("array<bigint>")
    def keys(values: pa.Array) -> pa.Array:
        prints, patterns = values.to_numpy(zero_copy_only=False).astype(np.int64), error_patterns()
        cut = [prints >> low & ((1 << width) - 1) for low, width in SEGMENTS]
        near = [near_codewords(s, patterns) for s in cut]
        own, out = [n[:, :1] for n in near], []
        tried = near if probe else own
        for kind, (exact, fuzzy) in enumerate(itertools.permutations(range(3), 2)):
            out.append(np.where(tried[fuzzy] < 0, -1, (kind << 22 | cut[exact][:, None]) << 12 | tried[fuzzy]))
        first, second = (own[0], near[1]) if probe else (near[0], own[1])
        pairs = np.where((first < 0) | (second < 0), -1, first << 12 | second)
        for kind, half in ((6, cut[2] & 0x3FF), (7, cut[2] >> 10)):
            out.append(np.where(pairs < 0, -1, (kind << 24 | pairs) << 11 | half[:, None]))
        table = np.concatenate(out, axis=1)
        ends = np.concatenate([[0], np.cumsum((table >= 0).sum(axis=1))])
        return pa.ListArray.from_arrays(ends.astype(np.int32), table[table >= 0])

    return keys(fingerprints)


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs of different fingerprints (``fp``) within ``max_bits`` of each other, by their ``first_id``. Pairs may repeat.

    Each fingerprint has up to some hundred keys, which Spark's estimate of a table's size leaves out. So the join is
    told to merge sorted keys; left to the estimate, it would gather all keys in the driver to broadcast them.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the search covers up to {MAX_BITS} differing bits")
    index = prints.select(F.col("fp").alias("fp_a"), F.col("first_id").alias("a"), F.explode(search_keys(F.col("fp"), False)).alias("key"))
    probe = prints.select(F.col("fp").alias("fp_b"), F.col("first_id").alias("b"), F.explode(search_keys(F.col("fp"), True)).alias("key"))
    close = (F.col("fp_a") < F.col("fp_b")) & (F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp_b"))) <= max_bits)
    return index.join(probe.hint("merge"), (index.key == probe.key) & close).select("a", "b")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits, and ``component_id`` is the smallest id that links lead to. Equal
    fingerprints are searched once, so copies aren't paired. Ids are whole
    numbers; rows with a null id are kept, and belong to the component of
    their fingerprint. Other columns of ``docs`` are left out.
    """
    rows = written(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("fp")), "fingerprints")
    prints = written(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    found = connected_components(near_pairs(prints.where("first_id IS NOT NULL"), max_bits), "a", "b")
    component = F.coalesce("component_id", "first_id").alias("component_id")
    groups = written(prints.join(found.hint("merge"), F.col("first_id") == F.col("node"), "left").select("fp", component), "components")
    return rows.join(groups.hint("merge"), "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def one_of_each_group(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row of each group of near-duplicates, with all its columns: the one with the smallest id.

    Groups are linked by fingerprint and rows are told apart by a number of
    their own, so ids may be null or repeated. A row without an id stays if no
    row of its group has one. Texts are shuffled once to meet the numbers that
    stay, at every size, as those grow with the corpus.
    """
    number = F.monotonically_increasing_id().alias("row")  # holds only once it is written
    rows = docs.select(F.struct("*").alias("doc"), number, fingerprint(F.col(text), shingle_words).alias("fp"))
    rows = written(rows, "numbered-documents")
    row_id = F.col("doc").getField(doc_id)
    first = F.min(F.struct(row_id.isNull().alias("unnamed"), row_id.alias("id"), F.col("row"))).alias("first")
    prints = written(rows.groupBy("fp").agg(first), "distinct-fingerprints")
    found = connected_components(near_pairs(prints.select("fp", F.col("fp").alias("first_id")), max_bits), "a", "b")
    grouped = prints.join(found.hint("merge"), F.col("fp") == F.col("node"), "left").groupBy(F.coalesce("component_id", "fp"))
    kept = written(grouped.agg(F.min("first").alias("first")).select("first.row"), "kept")
    return rows.join(kept.hint("merge"), "row", "left_semi").select("doc.*")


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint in hex digits and the group of near-duplicates that it belongs to."""
    found = near_duplicates(read(spark, base_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
