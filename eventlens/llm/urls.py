"""URL filter: explicit rules first, then a small model for the rest.

Rules name a host, which covers its subdomains, and the start of a path. Urls
without a rule are judged by logistic regression on hashed character n-grams
of host and path, trained from a small table of labelled urls.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans.common import read

ALLOW, BLOCK = "allow", "block"
#: Rules by host and path, as in ``host/path``.
RULES = (
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
)
GRAMS = (3, 4, 5)
FEATURES = 1 << 16
STEPS, RATE, DECAY = 1000, 3.0, 1e-5

#: Labelled urls: advertising, gambling, adult, pharmacy and link-farm sites on one side, ordinary sites on the other.
UNWANTED_URLS = (
    "https://ads.example.com/click/12", "http://m.ads-server.example.org/fr/9", "https://track-ads.example.net/en/77",
    "https://www.adult-video.example.com/en/4", "http://adult-chat.example.org/de/18", "https://xxx-adult.example.net/fr/3",
    "https://casino-online.example.com/en/5", "http://www.best-casino.example.org/es/61", "https://casino-bonus.example.net/win/2",
    "https://win-big.example.com/en/90", "http://free-win.example.org/fr/12", "https://poker-win.example.net/de/7",
    "https://cheap-meds.example.com/en/31", "http://cheap-watches.example.org/de/44", "https://buy-cheap.example.net/es/8",
    "https://diet-pills.example.com/en/6", "http://pills-shop.example.org/fr/71", "https://blue-pills.example.net/buy/5",
    "https://sports-bets.example.com/en/2", "http://bets-live.example.org/es/35", "https://free-games-bets.example.net/fr/1",
    "https://free-money.example.com/en/14", "http://free-loans.example.org/de/28", "https://get-free.example.net/es/3",
    "https://spam-links.example.com/en/10", "http://link-farm.example.org/fr/55", "https://seo-spam.example.net/de/19",
    "https://click-farm.example.com/es/21", "http://m.spam-list.example.org/en/83", "https://blog.content-farm.example.net/en/46",
    "https://adult-pics.example.com/de/64.html", "http://adult.example.org/es/15", "https://m.ads-click.example.com/es/8.html",
    "http://www.ads-pop.example.net/en/93", "https://casino.example.org/de/50.html", "http://blog.pills.example.com/es/27",
    "https://spam.example.net/es/66.html", "http://free-bets-now.example.com/de/81", "https://cheap-flights-cheap.example.org/en/39",
)
ORDINARY_URLS = (
    "https://news.example.com/en/12", "http://www.weather.example.org/de/9", "https://blog.garden.example.net/en/77",
    "https://library.example.com/fr/4", "http://museum.example.org/de/18", "https://history.example.net/fr/3",
    "https://recipes.example.com/en/5", "http://www.physics.example.org/es/61", "https://m.maps.example.net/en/2",
    "https://school.example.com/en/90", "http://m.travel.example.org/fr/12", "https://bridge.example.net/de/7",
    "https://thoughts.example.com/en/31", "http://thunder.example.org/de/44", "https://nation.example.net/es/8",
    "https://station.example.com/en/6.html", "http://theory.example.org/fr/71/", "https://other.example.net/en/5.html",
    "https://blog.theatre.example.com/en/2", "http://www.thread.example.org/es/35", "https://m.within.example.net/fr/1",
    "https://archive.example.com/de/14", "http://letters.example.org/de/28.html", "https://rivers.example.net/es/3/",
    "https://www.open-data.example.com/en/10", "http://city-council.example.org/fr/55", "https://long-read.example.net/de/19",
    "https://docs.example.com/es/21", "http://m.train-times.example.org/en/83", "https://blog.old-books.example.net/en/46",
    "https://forest.example.com/de/64.html", "http://coast.example.org/es/15", "https://m.breath.example.com/es/8.html",
    "http://www.northern.example.net/en/93", "https://thirst.example.org/de/50.html", "http://blog.weaver.example.com/es/27",
    "https://earth.example.net/es/66.html", "http://motion.example.com/de/81", "https://another-tale.example.org/en/39",
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path. Both are empty if the url is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def grams(host: str, path: str) -> np.ndarray:
    """Hashed n-grams of one url, each counted once. Numbers are all alike."""
    text = re.sub(r"[0-9]+", "0", f"^{host}{path}$").encode()
    return np.unique([zlib.crc32(text[i : i + n]) % FEATURES for n in GRAMS for i in range(len(text) - n + 1)] or [0])


def train(unwanted: Sequence[str] = UNWANTED_URLS, ordinary: Sequence[str] = ORDINARY_URLS) -> np.ndarray:
    """Weights of all n-grams, the bias last, by gradient descent."""
    urls = [url.partition("://")[2].partition("/") for url in (*unwanted, *ordinary)]
    rows = [grams(host, slash + path) for host, slash, path in urls]
    row, column = np.repeat(np.arange(len(rows)), list(map(len, rows))), np.concatenate(rows)
    scale = 1 / np.sqrt(np.array(list(map(len, rows))))
    label = np.arange(len(rows)) < len(unwanted)
    weights = np.zeros(FEATURES + 1)
    for _ in range(STEPS):
        logits = weights[-1] + scale * np.bincount(row, weights[column], len(rows))
        error = (1 / (1 + np.exp(-logits)) - label) / len(rows)
        weights *= 1 - RATE * DECAY
        weights[:-1] -= RATE * np.bincount(column, (error * scale)[row], FEATURES)
        weights[-1] -= RATE * error.sum()
    return weights


def unwanted_score(host: Column, path: Column, weights: np.ndarray) -> Column:
    """The probability that a url is unwanted."""

    @F.arrow_udf("double")
    def scored(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [grams(h.as_py() or "", p.as_py() or "") for h, p in zip(hosts, paths, strict=True)]
        logits = np.array([weights[-1] + weights[g].sum() / np.sqrt(len(g)) for g in found], dtype=float)
        return pa.array(1 / (1 + np.exp(-logits)))

    return scored(host, path)


def judge(pages: DataFrame, url: str = "url", rules: Sequence[tuple[str, str]] = RULES, weights: np.ndarray | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict``; columns of these names are replaced.

    The rule decides where one fits, else the model: a score of 0.5 or more blocks.
    A url without host and path scores 0.
    """
    host, path = split_url(F.col(url))
    split = pages.withColumns({"host": host, "path": path})
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    model = unwanted_score(F.col("host"), F.col("path"), train() if weights is None else weights)
    score = F.when((F.col("host") == "") & (F.col("path") == ""), F.lit(0.0)).otherwise(model)
    judged = split.withColumns({"rule": rule["rule"], "verdict": rule["verdict"], "score": score})
    by_model = F.when(F.col("score") >= 0.5, BLOCK).otherwise(ALLOW)
    return judged.withColumn("verdict", F.coalesce("verdict", by_model))


def page_verdicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every page: may its url be crawled into the corpus, and which rule says so."""
    return judge(read(spark, base_dir, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "score"
    )
