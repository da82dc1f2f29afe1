"""URL filter: allow and block rules, and a classifier for URLs that no rule decides.

The classifier is a logistic regression on hashed three-character runs of host
and path.  It learns from a small table of labelled URLs; those that rules
decide serve as such a table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkit.llm.arrays import shingles
from feedkit.llm.frames import map_texts

BUCKETS = 1 << 14
#: Labelled URLs that train the classifier at most.
TRAINING_ROWS = 10_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


@dataclass(frozen=True)
class UrlModel:
    """The chance that a URL is to be blocked, from weights of hashed character runs."""

    weights: np.ndarray
    bias: float

    def scores(self, urls: Sequence[str]) -> np.ndarray:
        return self.predict(*features(urls))

    def predict(self, rows: np.ndarray, starts: np.ndarray, share: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.add.reduceat(self.weights[rows], starts) * share + self.bias, -30, 30)))


def features(urls: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight rows of all character runs, where each URL's begin, and the factor that evens out lengths."""
    texts = [b"\1" + u.encode() + b"\2\0\0" for u in urls]
    starts = np.cumsum([0, *map(len, texts)])
    rows = shingles(np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64) + np.uint64(1), 3) % np.uint64(BUCKETS)
    return rows.astype(np.int64), starts[:-1], 1 / np.sqrt(np.diff(starts))


def train(urls: Sequence[str], blocked: Sequence[bool], steps: int = 300, rate: float = 2.0, decay: float = 1e-4) -> UrlModel:
    """Fit by gradient descent.  Without URLs of both labels, all get the label there is, or are allowed."""
    if len(set(blocked)) < 2:
        return UrlModel(np.zeros(BUCKETS), 5.0 if any(blocked) else -5.0)
    rows, starts, share = features(urls)
    lengths, target = np.diff(np.append(starts, len(rows))), np.array(blocked, float)
    # Both labels weigh the same, however many rows have them.
    weight = np.where(target > 0, 0.5 / target.sum(), 0.5 / (1 - target).sum())
    model = UrlModel(np.zeros(BUCKETS), 0.0)
    for _ in range(steps):
        error = model.predict(rows, starts, share) - target
        slope = np.bincount(rows, np.repeat(error * weight * share, lengths), BUCKETS)
        model = UrlModel(model.weights - rate * (slope + decay * model.weights), model.bias - rate * float((error * weight).sum()))
    return model


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z lower-cased, and path; both empty for a null or one without '://'."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def deciding_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits: its host is the URL's or a parent domain of it, and its path begins the URL's."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        inside = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(inside & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES, model: UrlModel | None = None) -> DataFrame:
    """A verdict for each page's URL: page_id, host, path, rule, verdict (allow or block).

    Rules decide where one fits, and the classifier elsewhere.  Without a
    model, one is trained on up to ``TRAINING_ROWS`` of the URLs that rules
    decide, chosen by a hash.  URLs that are null or malformed have an empty
    host and path and are judged like any other; each row gets its own verdict.
    """
    host, path = split_url(F.col("url").cast("string"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    split = split.withColumn("rule", deciding_rule(F.col("host"), F.col("path"), list(rules)))
    verdict = F.create_map(*(F.lit(x) for item in rules.items() for x in item))[F.col("rule")] if rules else F.lit(None).cast("string")
    split = split.withColumn("ruled", verdict).withColumn("address", F.concat("host", "path"))
    if model is None:
        known = split.where("ruled is not null").select("address", "ruled").distinct().orderBy(F.xxhash64("address"), "address").limit(TRAINING_ROWS).toArrow()
        model = train(known.column("address").to_pylist(), [v == "block" for v in known.column("ruled").to_pylist()])
    scored = map_texts(split, "score double", lambda urls: (None, (model.scores(urls),)), keep=("page_id", "host", "path", "rule", "ruled"), reads=("address",))
    judged = F.coalesce("ruled", F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", judged.alias("verdict"), "score")


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL."""
    return filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
