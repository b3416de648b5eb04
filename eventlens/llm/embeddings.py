"""Near-duplicate vectors by iterative quantisation.

A rotation is learned that turns vectors into balanced binary codes, so that
close vectors differ in few bits. Codes are cut into bands, each with a hash
table of its own, and a band that differs in at most one bit leads from one
vector to the other. What is found is measured again on the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.sampling import sample_keys
from eventlens.llm.tables import connected_components, written
from eventlens.plans.common import read

#: Vectors that the rotations are learned from; all vectors are indexed.
SAMPLE_VECTORS = 20_000
#: Codes per vector, each from a rotation of its own, of up to 64 bits in bands of 16.
ROTATIONS = 2
CODE_BITS, BAND_BITS = 64, 16
TURNS = 50
#: Spread, in standard deviations, that the bits of a linked pair may have around what its angle predicts.
DEVIATIONS = 5


def learn_rotations(sample: np.ndarray, rotations: int = ROTATIONS, seed: int = 7) -> np.ndarray:
    """Projections to ``rotations`` binary codes, stacked by column.

    Each starts at random and alternates between the codes that fit the
    rotated vectors best and the rotation that fits the codes best.
    """
    size = sample.shape[1]
    bits = min(CODE_BITS, size)
    _, axes = np.linalg.eigh(sample.T @ sample)
    axes = axes[:, ::-1][:, :bits]  # the directions of most variance
    flat, random, out = sample @ axes, np.random.default_rng(seed), []
    for _ in range(rotations):
        turn = np.linalg.qr(random.standard_normal((bits, bits)))[0]
        for _ in range(TURNS):
            left, _, right = np.linalg.svd(flat.T @ np.where(flat @ turn >= 0, 1.0, -1.0))
            turn = left @ right
        out.append(axes @ turn)
    return np.hstack(out)


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def codes(vector: Column, projections: np.ndarray) -> Column:
    """The binary codes of a vector, 64 bits to a number."""

    @F.arrow_udf("array<bigint>")
    def coded(vectors: pa.Array) -> pa.Array:
        bits = matrix(vectors, projections.shape[0]) @ projections >= 0
        width = min(CODE_BITS, projections.shape[0])
        padded = np.zeros((len(bits), projections.shape[1] // width, 64), dtype=bool)
        padded[:, :, :width] = bits.reshape(len(bits), -1, width)
        numbers = np.packbits(padded, axis=2, bitorder="little").view("<i8")
        return pa.ListArray.from_arrays(np.arange(len(bits) + 1, dtype=np.int32) * padded.shape[1], numbers.ravel())

    return coded(vector)


def bands(code: Column, rotations: int, bits: int) -> list[Column]:
    """The bands of a vector's codes, one for each hash table."""
    mask = F.lit((1 << BAND_BITS) - 1)
    return [F.shiftrightunsigned(code[which], low).bitwiseAND(mask) for which in range(rotations) for low in range(0, bits, BAND_BITS)]


def band_keys(code: Column, rotations: int, bits: int, probe: bool) -> Column:
    """Table keys of a vector: one for each band, and for a probe also those with one set bit of the band cleared.

    Of two bands that differ in one bit, clearing it leads from one of them to the other.
    """
    keys = []
    for table, band in enumerate(bands(code, rotations, bits)):
        key = F.lit(table << BAND_BITS).cast("long") + band
        keys.append(key)
        if probe:
            keys += [F.when(band.bitwiseAND(F.lit(1 << b)) != 0, key - F.lit(1 << b)) for b in range(min(BAND_BITS, bits))]
    return F.array_compact(F.array(*keys))


def first_meeting(key: Column, rotations: int, bits: int) -> Column:
    """Whether ``a`` and ``b`` meet at ``key`` and in no table before, so that each pair counts once however many bands it shares."""
    table, first = F.shiftright(key, BAND_BITS), F.lit(False)
    pairs = zip(bands(F.col("code_a"), rotations, bits), bands(F.col("code_b"), rotations, bits), strict=True)
    for number, (band_a, band_b) in reversed(list(enumerate(pairs))):
        # equal bands lead both ways, others only one way
        here = (table == number) & ((band_a != band_b) | (F.col("a") < F.col("b")))
        first = F.when(F.bit_count(band_a.bitwiseXOR(band_b)) <= 1, here).otherwise(first)
    return first


def close_codes(coded: DataFrame, bits: int, most: int) -> DataFrame:
    """Pairs ``a < b`` of ``first_id`` that share a band but for one bit and differ in ``most`` bits at most, each pair once."""
    code, vector_id = F.col("code"), F.col("first_id")
    index = coded.select(vector_id.alias("a"), code.alias("code_a"), F.explode(band_keys(code, ROTATIONS, bits, False)).alias("key"))
    probe = coded.select(vector_id.alias("b"), code.alias("code_b"), F.explode(band_keys(code, ROTATIONS, bits, True)).alias("key"))
    apart = sum((F.bit_count(F.col("code_a")[i].bitwiseXOR(F.col("code_b")[i])) for i in range(ROTATIONS)), F.lit(0))
    met = index.join(probe, (index.key == probe.key) & (apart <= most) & first_meeting(index.key, ROTATIONS, bits))
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def cosine(left: Column, right: Column) -> Column:
    """Cosine of two vectors without nulls, in double precision."""

    @F.arrow_udf("double")
    def measured(a: pa.Array, b: pa.Array) -> pa.Array:
        size = len(a[0]) if len(a) else 1
        x, y = matrix(a, size), matrix(b, size)
        return pa.array((x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1)))

    return measured(left, right)


def search(usable: DataFrame, classes: DataFrame, size: int, threshold: float, sample: int) -> DataFrame:
    """``digest``, ``n_links`` and ``component_id`` of each class of equal vectors, all of length ``size``."""
    firsts = usable.join(classes.where("first_id IS NOT NULL").drop("size"), "digest").where("vec_id = first_id")
    firsts = firsts.select("first_id", "members", "vector").dropDuplicates(["first_id"])
    chosen = F.broadcast(sample_keys(classes.where("first_id IS NOT NULL"), "first_id", sample))  # bounded by ``sample``
    learned = usable.join(chosen, F.col("vec_id") == F.col("first_id"), "left_semi").select("vector").toArrow()["vector"]
    learned = matrix(learned.combine_chunks(), size)
    learned = learned / np.linalg.norm(learned, axis=1, keepdims=True)
    projections = learn_rotations(learned)
    coded = written(firsts.withColumn("code", codes(F.col("vector"), projections)), "vector-codes")

    bits = min(CODE_BITS, size)
    share = float(np.arccos(np.clip(threshold, -1, 1)) / np.pi)
    total = bits * ROTATIONS
    most = int(np.ceil(total * share + DEVIATIONS * np.sqrt(total * share * (1 - share))))
    met = close_codes(coded, bits, most)
    left = coded.select(F.col("first_id").alias("a"), F.col("vector").alias("vector_a"), F.col("members").alias("members_a"))
    right = coded.select(F.col("first_id").alias("b"), F.col("vector").alias("vector_b"), F.col("members").alias("members_b"))
    near = met.join(left, "a").join(right, "b").withColumn("cosine", cosine(F.col("vector_a"), F.col("vector_b")))
    links = written(near.where(F.col("cosine") >= threshold).select("a", "b", "members_a", "members_b"), "vector-links")

    ends = links.select(F.col("a").alias("node"), F.col("members_b").alias("n"))
    ends = ends.unionByName(links.select(F.col("b").alias("node"), F.col("members_a").alias("n")))
    degree = ends.groupBy("node").agg(F.sum("n").alias("n"))
    linked = connected_components(links, "a", "b").join(degree, "node", "left")
    return classes.join(linked, F.col("first_id") == F.col("node"), "left").select(
        "digest",
        (F.col("members") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "first_id").alias("component_id"),
    )


def near_duplicates(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", threshold: float = 0.95, sample: int = SAMPLE_VECTORS
) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row.

    Vectors with a cosine of ``threshold`` or more are linked; pairs are
    searched by their codes, so few may be missed but none is wrong. Equal
    vectors form one class and are searched once, and count as links of each
    other. Only vectors of one length are compared, and each length is searched
    with rotations of its own. Vectors that are null or zero, or hold null or
    non-finite components, link with nothing. Other columns of ``vectors`` are
    left out.
    """
    raw = F.col(embedding).cast("array<double>")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = vectors.select(F.col(vec_id).alias("vec_id"), raw.alias("vector")).withColumn("length", length)
    good = F.coalesce((F.col("length") > 0) & (F.col("length") < float("inf")), F.lit(False))  # null or NaN fails too
    # 0 and -0 are equal; the digest stands for the vector, so that equal ones meet without being sorted
    digest = F.when(good, F.sha2(F.array_join(F.transform("vector", lambda x: x + 0.0), ","), 256))
    rows = written(rows.select("vec_id", "vector", F.size("vector").alias("size"), digest.alias("digest")), "vectors")
    alone = rows.where("digest IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))

    usable = rows.where("digest IS NOT NULL")
    classes = usable.groupBy("digest", "size").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("members"))
    classes = written(classes, "vector-classes")
    several = classes.where("first_id IS NOT NULL").groupBy("size").count().where("count > 1")
    sizes = sorted(row.size for row in several.collect())
    single = classes.where(~F.col("size").isin(sizes))  # nothing else to link with
    summary = single.select("digest", (F.col("members") - 1).alias("n_links"), F.col("first_id").alias("component_id"))
    for size in sizes:
        same = F.col("size") == size
        summary = summary.unionByName(search(usable.where(same), classes.where(same), size, threshold, sample))
    return usable.select("vec_id", "digest").join(written(summary, "vector-summary"), "digest").drop("digest").unionByName(alone)


def vector_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding with its near-duplicates counted, its group, and whether it is the one of the group to keep."""
    found = near_duplicates(read(spark, base_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id")).select("vec_id", "n_links", "component_id", "kept")
