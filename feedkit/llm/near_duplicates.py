"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents with equal shingle sets are one from the start.  Of the rest, those
that agree on a band of their signatures are candidates.  A candidate pair's
signatures are compared batch by batch; it is dropped as soon as the posterior
probability that its similarity reaches the threshold falls below the chosen
miss probability.  Survivors are verified on their full shingle sets.

A band's documents are first compared with one of them alone.  Only where this
leaves a band split between components are the documents of the smaller ones
compared with the others, in blocks, likeliest pairs first.  These are verified
on the spot, and a block reports only links that join components.  So no link
between groups is lost, and thousands of copies never become all their pairs.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkit.llm.arrays import chunks, each_group, shingles, whole_groups, word_hashes
from feedkit.llm.components import components
from feedkit.llm.frames import blocked, documents, map_texts, saved

#: 24 bands of 4 hashes find a pair of similarity 0.8 but for 3 in a million.
BANDS, ROWS = 24, 4
HASHES = BANDS * ROWS
BATCH = 24
MISS_PROBABILITY = 1e-5
BLOCK = 1024

_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(1, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, HASHES, np.uint32)


def shingle_sets(texts: list[bytes | None], size: int):
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle, one without words none."""
    texts = [t or b"" for t in texts]
    for a, b in chunks(texts):
        words, first = word_hashes(texts[a:b])
        grams = shingles(words, size)
        for i, j in zip(first[:-1], first[1:], strict=True):
            yield np.unique(grams[i : j - size + 1] if j - i >= size else shingles(words[i:j], size)[:1])


def signature(grams: np.ndarray) -> bytes:
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    values = (grams >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(values), 4096):
        low = np.minimum(low, (values[k : k + 4096, None] * _FACTORS + _OFFSETS).min(axis=0))
    return low.astype(np.uint16).tobytes()


@lru_cache
def least_matches(compared: int, threshold: float, miss: float) -> int:
    """Fewest matches of so many hashes after which a similarity of ``threshold`` or more has at least probability ``miss``.

    With a uniform prior, that probability is the chance of at most m
    successes in compared + 1 trials of probability ``threshold``.
    """
    n, total = compared + 1, 0.0
    for m in range(n):
        total += comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        if total >= miss:
            return m
    return n


def may_reach(left: np.ndarray, right: np.ndarray, threshold: float, miss: float) -> tuple[np.ndarray, np.ndarray]:
    """For rows of signatures side by side: which pairs survive all batches, and their matches."""
    alive = np.arange(len(left))
    matches = np.zeros(len(left), np.int64)
    for k in range(0, HASHES, BATCH):
        matches[alive] += (left[alive, k : k + BATCH] == right[alive, k : k + BATCH]).sum(axis=1)
        alive = alive[matches[alive] >= least_matches(k + BATCH, threshold, miss)]
    survives = np.zeros(len(left), bool)
    survives[alive] = True
    return survives, matches


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted shingle sets have a Jaccard similarity of ``percent`` or more."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def _signatures(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint16).reshape(-1, HASHES)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, miss: float = MISS_PROBABILITY) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    Returns for each row doc_id, n_shingles, component_id (the smallest doc_id
    that links reach, its own included) and kept (whether that is its own).
    Texts that are null, empty or without words are linked with nothing.  Rows
    without a doc_id stay and are linked with nothing; rows that repeat a
    doc_id count as one document each and share its links.
    """
    docs = documents(docs).withColumn("text", F.col("text").cast("binary"))

    def sketch(texts):
        rows = [(len(s), blake2b(s.tobytes(), digest_size=16).digest(), signature(s)) for s in shingle_sets(texts, shingle)]
        return None, tuple(zip(*rows, strict=True))

    sketches = saved(map_texts(docs, "n_shingles long, set_id binary, signature binary", sketch))
    sets = saved(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_id").agg(F.min("doc_id").alias("id"), F.any_value("signature").alias("signature"))
    )
    bands = F.array(*(F.xxhash64(F.lit(b), F.substring("signature", 2 * ROWS * b + 1, 2 * ROWS)) for b in range(BANDS)))
    keys = sets.select("id", F.explode(bands).alias("band"))
    hubs = keys.groupBy("band").agg(F.min("id").alias("other"), F.count("*").alias("n")).where("n > 1")
    pairs = keys.join(hubs, "band").where("id <> other").select("id", "other").distinct()

    links = saved(_links(_likely(pairs, sets, percent, miss), docs, shingle, percent))
    labels = components(links)
    more = saved(_across(keys, sets, labels, docs, shingle, percent, miss))
    if not more.isEmpty():
        labels = components(links.unionByName(more))

    found = sets.select("set_id", "id").join(labels, "id", "left").select("set_id", F.coalesce("component", "id").alias("component_id"))
    alone = F.col("n_shingles") == 0
    return (
        sketches.drop("signature").join(found, "set_id", "left")
        .select("doc_id", "n_shingles", F.when(alone | F.col("doc_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _likely(pairs: DataFrame, sets: DataFrame, percent: int, miss: float) -> DataFrame:
    """Pairs whose signatures leave a similarity above the threshold possible."""

    @F.pandas_udf("boolean")
    def possible(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(may_reach(_signatures(left), _signatures(right), percent / 100, miss)[0])

    left = sets.select("id", F.col("signature").alias("left"))
    right = sets.select(F.col("id").alias("other"), F.col("signature").alias("right"))
    return pairs.join(left, "id").join(right, "other").where(possible("left", "right")).select("id", "other")


def _links(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough, as edges a, b."""
    left = docs.select(F.col("doc_id").alias("id"), F.col("text").alias("left"))
    right = docs.select(F.col("doc_id").alias("other"), F.col("text").alias("right"))

    def verify(batches):
        for batch in batches:
            # Partners that many pairs share are worked out once.
            texts = {t: None for column in ("left", "right") for t in batch[column]}
            sets = dict(zip(texts, shingle_sets(list(texts), shingle), strict=True))
            keep = []
            for a, b in zip(batch["left"], batch["right"], strict=True):
                keep.append(similar(sets[a], sets[b], percent))
            yield batch.loc[keep, ["id", "other"]].set_axis(["a", "b"], axis=1)

    return pairs.join(left, "id").join(right, "other").mapInPandas(verify, "a long, b long")


def _across(keys: DataFrame, sets: DataFrame, labels: DataFrame, docs: DataFrame, shingle: int, percent: int, miss: float) -> DataFrame:
    """Links a, b between different components of a band, enough to join all that are linked."""
    own = keys.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = own.groupBy("band", "component").agg(F.count("*").alias("n"))
    # Two documents of one band have been compared already.
    split = parts.groupBy("band").agg(F.max(F.struct("n", "component")).alias("most"), F.count("*").alias("parts"), F.sum("n").alias("n")).where("parts > 1 and n > 2")
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    rows = own.join(split.select("band", F.col("most.component").alias("main")), "band").join(sets.select("id", "signature"), "id").join(texts, "id")
    left, right = rows.where("component <> main").drop("main"), rows.drop("main")

    def compare(group: pd.DataFrame) -> pd.DataFrame | None:
        on = group["left"].to_numpy(bool)
        if not on.any() or on.all():
            return None
        ids, texts, signatures = group["id"].to_numpy(), group["text"].tolist(), _signatures(group["signature"])
        component, known, found = group["component"].to_numpy().copy(), {}, []

        def shingles_of(i: int) -> np.ndarray:
            if i not in known:
                known[i] = next(shingle_sets([texts[i]], shingle))
            return known[i]

        rights = np.flatnonzero(~on)
        for i in np.flatnonzero(on).tolist():
            others = rights[component[rights] != component[i]]
            passes, matches = may_reach(np.broadcast_to(signatures[i], (len(others), HASHES)), signatures[others], percent / 100, miss)
            others = others[passes][np.argsort(-matches[passes], kind="stable")]
            for j in others.tolist():
                if component[i] != component[j] and similar(shingles_of(i), shingles_of(j), percent):
                    found.append((ids[i], ids[j]))
                    component[component == component[j]] = component[i]
        return pd.DataFrame(found, columns=["a", "b"])

    def run(batches):
        for whole in whole_groups(batches, ["band", "left_block", "right_block"]):
            yield from each_group(whole, ["band", "left_block", "right_block"], compare)

    return blocked(left, right, "band", BLOCK).mapInPandas(run, "a long, b long").distinct()


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose sets of four-word shingles have a similarity of 0.8 or more."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle=4)
