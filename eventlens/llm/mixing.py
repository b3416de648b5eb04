"""Mixing sources to target weights.

A mix gives each source words by its weight, as water fills basins: no source
may be repeated more often than allowed, and what a clamped source can't give
is shared out among the others by their weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.tables import written
from eventlens.operators.windows import running_total
from eventlens.plans.common import read

#: A source's documents are drawn in so many buckets, so that no source is sorted in one task.
BUCKET_BITS = 12
WORD = r"[^\x20\x09-\x0D]"


def count_words(text: Column) -> Column:
    """Words between ASCII white space; 0 for null. No list of them is made, so texts may be long."""
    marks = F.translate(F.regexp_replace(text, f"{WORD}++", "x"), " \t\n\x0b\x0c\r", "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, total: Column, max_epochs: float) -> DataFrame:
    """Add ``target`` to sources with a ``size`` and a ``weight``: their parts of ``total``.

    A source gets at most ``max_epochs`` times its size. In each round those
    whose part by weight reaches that are clamped, and what is left is shared
    among the rest, until no more are. Only sums come back between rounds. If
    all are clamped, the targets stay below ``total``.
    """
    cap, weight = F.col("size") * max_epochs, F.col("weight").cast("double")
    level, clamped = -1.0, -1
    while True:
        full = cap <= weight * level
        sums = sources.agg(
            F.count_if(full).alias("clamped"), F.sum(F.when(full, cap)).alias("given"),
            F.sum(F.when(~full, weight)).alias("weight"), total.cast("double").alias("total"),
        ).first()
        if sums.clamped == clamped or not sums.weight:
            return sources.withColumn("target", F.when(full, cap).otherwise(weight * max(level, 0.0)))
        level, clamped = (sums.total - (sums.given or 0.0)) / sums.weight, sums.clamped


def mix(docs: DataFrame, weights: DataFrame, key: str, source: str, size: str, share: float, max_epochs: float, seed: int = 0) -> DataFrame:
    """``key``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` of every row of ``docs``.

    The mix holds ``share`` times all sizes. ``weights`` has one row for each
    source (``source``, ``weight``), and null is a source too; one that it
    lacks weighs 0. All documents are taken whole as often as the target holds
    the whole source. For the rest of the target they are taken once more in
    an order drawn by ``seed`` and key, and the last of them only in part. So
    ``taken`` of a source adds up to its target, rounded, and a document
    is taken at most ``max_epochs`` times, rounded up. Reruns take the same;
    rows that agree in key and size may change places. Sizes that are null
    count as 0. Other columns of ``docs`` are left out.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"))
    rows = written(rows, "document-sizes")
    known = weights.select(F.col("source").alias("_source"), "weight")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("size"))
    sizes = sizes.join(known, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    sizes = written(sizes.fillna(0, "weight"), "source-sizes")
    targets = fill_targets(sizes, F.sum("size") * share, max_epochs)
    targets = targets.select(F.col("source").alias("_source"), F.col("size").alias("source_size"), "target")

    draw = F.xxhash64("key", F.lit(seed))
    ordered = running_total(
        rows.withColumn("_draw", draw), ["source"], [F.col("_draw"), F.col("key"), F.col("size")],
        F.shiftright("_draw", 64 - BUCKET_BITS), F.col("size"), out="_reached", null_safe=True,
    )
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    again = F.greatest(F.least(rest - (F.col("_reached") - F.col("size")), F.col("size")), F.lit(0))
    return ordered.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("key").alias(key), F.col("source").alias(source), F.col("size").alias(size), "source_size", "target",
        (epochs * F.col("size") + again).alias("taken"),
    )


def mixed_texts(docs: DataFrame, mixed: DataFrame, key: str, text: str, size: str) -> DataFrame:
    """The texts of a mix: each row of ``docs`` once for each time that it is taken, with its number in ``repeat``, from 0.

    The last time it may hold only the first words of the text. ``mixed``
    comes from :func:`mix` with sizes in words, and keys must be unique.
    Documents that the mix doesn't take are left out, and so are those without
    a word.
    """
    plan = mixed.where("taken > 0").select(F.col(key).alias("_key"), F.col(size).alias("_size"), F.col("taken").alias("_taken"))
    times = F.ceil(F.col("_taken") / F.col("_size")).cast("int")
    repeated = docs.join(plan, F.col(key) == F.col("_key")).withColumn("repeat", F.explode(F.sequence(F.lit(0), times - 1)))
    words = F.col("_taken") - F.col("repeat") * F.col("_size")
    space = r"[\x20\x09-\x0D]"
    first = F.array_join(F.slice(F.split(F.regexp_replace(text, f"^{space}+", ""), f"{space}+"), 1, words.cast("int")), " ")
    return repeated.withColumn(text, F.when(words < F.col("_size"), first).otherwise(F.col(text))).drop("_key", "_size", "_taken")


def document_mix_job(spark: SparkSession, base_dir: str, cycle: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2) -> DataFrame:
    """How many words a training mix takes from every document, with its sources weighing ``cycle`` in turn by name."""
    docs = read(spark, base_dir, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    names = read(spark, base_dir, "documents").select("source").distinct()
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(cycle)  # one row a source
    weights = names.select("source", F.element_at(F.array(*map(F.lit, cycle)), (place + 1).cast("int")).alias("weight"))
    mixed = mix(docs, weights, "doc_id", "source", "size", share, max_epochs)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
