"""Per-key sequence operators that stay parallel when one key is huge.

A plain ``Window.partitionBy(key)`` puts every row of a key in one task, so a
key holding a third of the data would hold a third of the job. These operators
cut each key's sequence into buckets of a monotone column (usually a time
bucket), run the window inside ``(key, bucket)`` and stitch buckets together
through a small per-bucket table: its size is the number of non-empty
``(key, bucket)`` pairs, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def time_bucket(ts: Column, seconds: int) -> Column:
    """Epoch-aligned bucket number of ``ts``: monotone in ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def _attach(df: DataFrame, table: DataFrame, cols: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Left-join a per-(key, bucket) table back onto the rows.

    With non-null keys this is a plain equi-join on the same columns the
    window partitioned by, so when the table is too large to broadcast the
    rows keep their partitioning and only the small table is shuffled.
    ``null_safe`` matches null keys too, at the cost of that reuse.
    """
    if not null_safe:
        return df.join(table, list(cols), "left")
    renamed = table
    for c in cols:
        renamed = renamed.withColumnRenamed(c, f"_r_{c}")
    cond = None
    for c in cols:
        term = df[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    out = df.join(renamed, cond, "left")
    return out.drop(*[f"_r_{c}" for c in cols])


def sequence_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    bucket_descending: bool = False,
    out: str = "pos",
    null_safe: bool = False,
) -> DataFrame:
    """Number each key's rows 1..n in ``order`` (a ``row_number`` per key), skew-safe.

    ``bucket`` must not decrease along ``order`` (or not increase, with
    ``bucket_descending``), e.g. the hour of the ordering timestamp. Keys
    and bucket must be non-null unless ``null_safe`` is set.
    """
    keys = list(keys)
    part = keys + [BUCKET]
    staged = df.withColumn(BUCKET, bucket)
    w = Window.partitionBy(*part).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = staged.withColumn("_local", F.row_number().over(w)).withColumn("_bsize", F.count(F.lit(1)).over(whole))
    bucket_order = F.col(BUCKET).desc() if bucket_descending else F.col(BUCKET).asc()
    # read off the same window as the rows, so both branches share one shuffle of the input
    sizes = local.groupBy(*part).agg(F.max("_bsize").alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    joined = _attach(local, offsets, part, null_safe)
    return joined.withColumn(out, (F.col("_local") + F.col("_offset")).cast("bigint")).drop(
        "_local", "_offset", "_bsize", BUCKET
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    value: Column,
    out: str = "running_total",
    null_safe: bool = False,
) -> DataFrame:
    """Running sum of ``value`` per key in ``order``, including the current row, skew-safe.

    Keys and bucket must be non-null unless ``null_safe`` is set.
    """
    keys = list(keys)
    part = keys + [BUCKET]
    staged = df.withColumn(BUCKET, bucket).withColumn("_v", value)
    w = Window.partitionBy(*part).orderBy(*order)
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = staged.withColumn("_local", F.sum("_v").over(frame)).withColumn("_btotal", F.sum("_v").over(whole))
    # read off the same window as the rows, so both branches share one shuffle of the input
    totals = local.groupBy(*part).agg(F.max("_btotal").alias("_t"))
    offsets = totals.withColumn(
        "_offset",
        F.sum("_t").over(Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
    ).drop("_t")
    joined = _attach(local, offsets, part, null_safe)
    zero = F.lit(0).cast(joined.schema["_local"].dataType)
    total = F.coalesce(F.col("_local"), zero) + F.coalesce(F.col("_offset"), zero)
    return joined.withColumn(out, total.cast(joined.schema["_local"].dataType)).drop(
        "_local", "_offset", "_v", "_btotal", BUCKET
    )


def next_value(
    df: DataFrame, keys: Sequence[str], value: str, order: Sequence[Column], bucket: Column, out: str, null_safe: bool = False
) -> DataFrame:
    """Add the ``value`` of each row's successor per key in ``order``, skew-safe; a key's last row gets null.

    ``bucket`` must not decrease along ``order``. Inside a bucket this is
    ``lead``; the last row of a bucket takes the first value of the key's next
    non-empty bucket. ``value`` must be non-null, and keys too unless
    ``null_safe`` is set.
    """
    keys = list(keys)
    part = keys + [BUCKET]
    staged = df.withColumn(BUCKET, bucket)
    w = Window.partitionBy(*part).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = staged.withColumn("_lead", F.lead(value).over(w)).withColumn("_bfirst", F.first(value).over(whole))
    # read off the same window as the rows, so both branches share one shuffle of the input
    firsts = local.groupBy(*part).agg(F.max("_bfirst").alias("_first"))
    following = firsts.withColumn(
        "_next_first", F.lead("_first").over(Window.partitionBy(*keys).orderBy(BUCKET))
    ).drop("_first")
    joined = _attach(local, following, part, null_safe)
    return joined.withColumn(out, F.coalesce(F.col("_lead"), F.col("_next_first"))).drop(
        "_lead", "_next_first", "_bfirst", BUCKET
    )


def next_time(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: Sequence[str],
    bucket_seconds: int = 3600,
    out: str = "next_ts",
    null_safe: bool = False,
) -> DataFrame:
    """Add the ``ts`` of each row's successor per key in ``(ts, *tiebreak)`` order; see :func:`next_value`."""
    order = [F.col(ts), *map(F.col, tiebreak)]
    return next_value(df, keys, ts, order, time_bucket(F.col(ts), bucket_seconds), out, null_safe)


def expiring_counter(
    df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int, bucket_seconds: int = 3600, out: str = "n"
) -> DataFrame:
    """Number each key's rows in ``ts`` order, from 1 again after a gap of more than ``gap_seconds``, skew-safe.

    Rows are numbered inside ``(key, hour)`` buckets. Rows before a bucket's
    first gap go on from the bucket before it, unless the gap lies between the
    two. Keys and ``ts`` must be non-null.
    """
    keys = list(keys)
    part = keys + [BUCKET]
    w = Window.partitionBy(*part).orderBy(ts)
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def expired(before: Column, after: Column) -> Column:
        return F.unix_micros(after) - F.unix_micros(before) > gap_seconds * 1_000_000

    local = df.withColumn(BUCKET, time_bucket(F.col(ts), bucket_seconds)).withColumn("_row", F.row_number().over(w))
    local = local.withColumn("_restart", F.when(expired(F.lag(ts).over(w), F.col(ts)), F.col("_row") - 1))
    local = local.select(
        "*", F.max("_restart").over(so_far).alias("_base"), F.max("_restart").over(whole).alias("_last_base"),
        F.count(F.lit(1)).over(whole).alias("_size"), F.min(ts).over(whole).alias("_first"), F.max(ts).over(whole).alias("_last"),
    )
    # read off the same window as the rows, so both branches share one shuffle of the input
    buckets = local.groupBy(*part).agg(*[F.max(c).alias(c) for c in ("_last_base", "_size", "_first", "_last")])
    # only buckets with rows near a border can share a run; the second more covers the rounding of far-off times to buckets
    near, size = (gap_seconds + 1) * 1_000_000, bucket_seconds * 1_000_000
    from_start = F.unix_micros("_first") - F.col(BUCKET) * size
    to_end = (F.col(BUCKET) + 1) * size - F.unix_micros("_last")
    buckets = buckets.where((from_start <= near) | (to_end <= near))
    by_bucket = Window.partitionBy(*keys).orderBy(BUCKET)
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    buckets = buckets.withColumn("_fresh", F.when(expired(F.lag("_last").over(by_bucket), F.col("_first")), F.col("_before")))
    # the rows of the key that came before the run in which the previous bucket ended
    run_base = F.max(F.greatest("_fresh", F.col("_before") + F.col("_last_base"))).over(earlier)
    carried = F.when(F.col("_fresh").isNull(), F.col("_before") - F.coalesce(run_base, F.lit(0))).otherwise(0)
    joined = _attach(local, buckets.select(*part, carried.alias("_carried")), part)
    number = F.col("_row") + F.coalesce(-F.col("_base"), "_carried", F.lit(0))
    return joined.select(*df.columns, number.cast("bigint").alias(out))


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap_seconds: int,
    latest: Column | None = None,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Activity sessions per key: a gap of more than ``gap_seconds`` starts a new one.

    Returns ``keys, session_start, session_end, events`` and, when ``latest``
    is given, the greatest value of that expression in the session (a struct
    whose first field is the time picks the newest event). Rows with a null
    ``ts`` are ignored. Sessions are first cut inside ``(key, hour)`` buckets;
    only the first and last segment of a bucket can merge with a neighbour
    bucket, so the stitching window sees at most two rows per bucket. The
    whole computation is one flow from a single read of the input.
    """
    keys = list(keys)
    part = keys + [BUCKET]
    gap = F.lit(gap_seconds * 1_000_000)
    rows = df.where(F.col(ts).isNotNull()).withColumn(BUCKET, time_bucket(F.col(ts), bucket_seconds))
    if latest is not None:
        rows = rows.withColumn("_latest", latest)
    w = Window.partitionBy(*part).orderBy(ts)
    prev = F.lag(ts).over(w)
    rows = rows.withColumn(
        "_new", F.when(prev.isNull() | ((F.unix_micros(F.col(ts)) - F.unix_micros(prev)) > gap), 1).otherwise(0)
    )
    rows = rows.withColumn("_seg", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    aggs = [F.min(ts).alias("session_start"), F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("events")]
    if latest is not None:
        aggs.append(F.max("_latest").alias("latest"))
    segs = rows.groupBy(*part, "_seg").agg(*aggs)
    segs = segs.withColumn("_nseg", F.max("_seg").over(Window.partitionBy(*part)))
    # Only a bucket's first and last segments can merge with neighbours. They
    # share one window partition per key (two rows per bucket); every inner
    # segment keeps its bucket's partition and is a session by itself.
    edge = (F.col("_seg") == 1) | (F.col("_seg") == F.col("_nseg"))
    segs = segs.withColumn("_edge", edge).withColumn("_grp", F.when(edge, F.lit(-1)).otherwise(F.col(BUCKET)))
    ew = Window.partitionBy(*keys, "_grp").orderBy(BUCKET, "_seg")
    prev_end = F.lag("session_end").over(ew)
    starts = F.when(
        ~F.col("_edge") | prev_end.isNull()
        | ((F.unix_micros(F.col("session_start")) - F.unix_micros(prev_end)) > gap), 1
    ).otherwise(0)
    segs = segs.withColumn("_new", starts)
    segs = segs.withColumn("_sid", F.sum("_new").over(ew.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    segs = segs.withColumn("_k", F.when(F.col("_edge"), F.col("_sid")).otherwise(F.col("_seg")))
    final_aggs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
    ]
    if latest is not None:
        final_aggs.append(F.max("latest").alias("latest"))
    out_cols = keys + ["session_start", "session_end", "events"] + (["latest"] if latest is not None else [])
    return segs.groupBy(*keys, "_grp", "_k").agg(*final_aggs).select(*out_cols)


def running_sum(df: DataFrame, key: str, value: str, order: Sequence[str], bucket: Column | None = None,
                out: str = "running_sum") -> DataFrame:
    """One output per input row carrying the key's total so far (inclusive)."""
    if bucket is None:
        frame = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(out, F.sum(value).over(frame))
    return running_total(df, [key], [F.col(c) for c in order], bucket, F.col(value), out)


def latest_points(df: DataFrame, series: Sequence[str], order: str, n: int | Column, out: str = "rank") -> DataFrame:
    """Newest ``n`` rows per series by ``order`` descending, numbered from 1.

    The filter on ``row_number`` lets Spark keep only the top rows per series
    in each task before the shuffle.
    """
    w = Window.partitionBy(*series).orderBy(F.col(order).desc())
    ranked = df.withColumn(out, F.row_number().over(w))
    limit = n if isinstance(n, Column) else F.lit(n)
    return ranked.where(F.col(out) <= limit)


def suffix_sums(df: DataFrame, order: str, values: Sequence[str], buckets: int | None = None, prefix: str = "ge_",
                keys: Sequence[str] = ()) -> DataFrame:
    """For each row, the sums of ``values`` over all rows (of its ``keys`` group) whose ``order`` is at least its own.

    A distributed prefix sum: ``percentile_approx`` cuts the ``order`` range
    into about ``buckets`` ranges (as many as shuffle partitions, if not given), each row's running sum is
    taken inside its range, and the totals of the higher ranges (one row per
    group and range) are added. No step holds more than one range or the
    range totals. Rows with equal ``keys`` and ``order`` must already be
    merged into one row. Also adds ``total_<value>``, the group total.
    """
    keys = list(keys)
    buckets = buckets or max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = df.agg(F.percentile_approx(order, fractions, 10000).alias("_cuts"))
    staged = df.crossJoin(F.broadcast(cuts)).withColumn(
        "_range", F.size(F.filter("_cuts", lambda c: c < F.col(order)))
    ).drop("_cuts")
    totals = staged.groupBy(*keys, "_range").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    ranges = Window.partitionBy(*keys).orderBy(F.col("_range").desc())
    higher = ranges.rowsBetween(Window.unboundedPreceding, -1)
    everything = ranges.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        *keys, "_range",
        *[F.coalesce(F.sum(f"_t_{v}").over(higher), F.lit(0)).alias(f"_o_{v}") for v in values],
        *[F.sum(f"_t_{v}").over(everything).alias(f"total_{v}") for v in values],
    )
    inside = Window.partitionBy(*keys, "_range").orderBy(F.col(order).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = staged.select("*", *[F.sum(v).over(inside).alias(f"_l_{v}") for v in values])
    joined = local.join(F.broadcast(offsets), [*keys, "_range"])
    return joined.select(
        *df.columns,
        *[(F.col(f"_l_{v}") + F.col(f"_o_{v}")).alias(f"{prefix}{v}") for v in values],
        *[F.col(f"total_{v}") for v in values],
    )
