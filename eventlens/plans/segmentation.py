"""Dictionary segmentation of Chinese text.

Every dictionary word of two or more characters that occurs in a text is
listed, overlapping freely, ordered by start position and then length. The
dictionary is looked up by its words' first two characters, so a place in a
text costs something more only if a word may start there. No Python runs per
row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans.common import read
from eventlens.sinks.files import sink_table


def segment_corpus(df: DataFrame, column: str, dictionary: DataFrame, word: str = "word", out: str = "seg") -> DataFrame:
    """Add ``out``: dictionary words found in ``column`` (null text gives null, empty text an empty list).

    One pass over the input. Rows get an id and are spread over an explicit
    number of partitions (the text is small before expansion, so adaptive
    execution would otherwise merge it into a few tasks). Each place of a text
    becomes a row with as many characters as the longest word has; only the
    first one carries the text and the other columns. These rows meet the
    words that start with the same two characters (a bounded reference table,
    broadcast by adaptive execution), and one aggregate per row id, on the
    partitioning already in place, rebuilds the rows with their sorted hits.
    """
    words = dictionary.select(F.col(word).alias("_w")).where(F.char_length("_w") >= 2).distinct()
    longest = words.agg(F.max(F.char_length("_w"))).first()[0] or 2
    words = words.withColumn("_start", F.left("_w", F.lit(2)))
    spread = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.withColumn("_row", F.monotonically_increasing_id()).repartition(spread, "_row")
    ahead = F.regexp_extract_all(F.col(column), F.lit(f"(?s)(?=(.{{2,{longest}}}))"), 1)
    places = rows.select("_row", *df.columns, F.posexplode_outer(ahead).alias("_at", "_ahead"))
    carrier = F.coalesce(F.col("_at") == 0, F.lit(True))
    places = places.select(
        "_row", "_at", "_ahead", F.left("_ahead", F.lit(2)).alias("_start"), carrier.alias("_carrier"),
        *[F.when(carrier, F.col(c)).alias(c) for c in df.columns],
    )
    starts_here = (places["_start"] == words["_start"]) & F.startswith("_ahead", "_w")
    matched = places.join(words, starts_here, "left").where(F.col("_carrier") | F.col("_w").isNotNull())
    hit = F.struct("_at", F.char_length("_w").alias("_len"), "_w")
    gathered = matched.groupBy("_row").agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in df.columns],
        F.max(F.when(F.col("_carrier"), F.col(column).isNull())).alias("_null_text"),
        F.sort_array(F.collect_list(F.when(F.col("_w").isNotNull(), hit))).alias("_hits"),
    )
    seg = F.when(~F.col("_null_text"), F.transform("_hits", lambda h: h["_w"]))
    return gathered.select(*df.columns, seg.alias(out))


def write_segmented(df: DataFrame, name: str) -> None:
    """Overwrite the segmented output table."""
    sink_table(df, name)


def news_segmentation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    news = read(spark, base_dir, "news").select("content", "label")
    return segment_corpus(news, "content", read(spark, base_dir, "lexicon")).select("content", "label", "seg")


NEWS_SEGMENTATION_SQL = """
WITH n AS (SELECT row_number() OVER () AS rid, content, label FROM news),
lex AS (SELECT DISTINCT word FROM lexicon WHERE length(word) >= 2),
mx AS (SELECT max(length(word)) AS ml FROM lex),
c AS (SELECT rid, p, l, substring(content, p, l) AS w
      FROM n, mx, unnest(generate_series(1, length(content))) AS a(p), unnest(generate_series(2, ml)) AS b(l)
      WHERE p + l - 1 <= length(content)),
m AS (SELECT rid, list(w ORDER BY p, l) AS seg FROM c JOIN lex ON lex.word = c.w GROUP BY rid)
SELECT n.content, n.label, CASE WHEN n.content IS NULL THEN NULL ELSE coalesce(m.seg, []) END AS seg
FROM n LEFT JOIN m USING (rid)
"""
