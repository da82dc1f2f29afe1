"""Quality classifier on random-indexing word vectors.

Each word has a fixed sparse random vector; its meaning vector is the sum of
the random vectors of the words around it in the training documents.  A
document is the mean of its words' meaning vectors, and a network of two layers
tells good from poor.  The network's confidence is corrected by a temperature
that is fitted on training documents set aside.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkit.llm.arrays import LOWER, chunks, mix, running_sums, span_hashes, word_spans
from feedkit.llm.frames import documents, map_texts
from feedkit.llm.sampling import fold, trained

#: Words are hashed into so many rows of the vector table; collisions share a row.
VOCABULARY = 1 << 14
SIZE = 48
#: A document's two mean vectors, and the likeness of words so many places apart, which gives away repetition.
LAGS = 2
FEATURES = 2 * SIZE + LAGS
HIDDEN = 32
#: Labelled documents that train the classifier at most.
TRAINING_ROWS = 6_000
THRESHOLD = 0.5


def word_rows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table rows of each word and of its last three bytes, as rare words are known by their endings; where each text begins."""
    data, starts, ends, first = word_spans(texts)
    whole = span_hashes(running_sums(LOWER[data]), starts, ends) % np.uint64(VOCABULARY)
    tail = [np.where(ends - k > starts, data[np.maximum(ends - 1 - k, 0)], 0).astype(np.uint64) for k in range(3)]
    ending = mix(tail[0] | tail[1] << np.uint64(8) | tail[2] << np.uint64(16)) % np.uint64(VOCABULARY)
    return whole.astype(np.int32), ending.astype(np.int32), first


def pooled(texts: list[bytes | None], vectors: np.ndarray) -> np.ndarray:
    """Mean vectors of each text's words and endings, and how like a word the next ones are; zeros for a text without words."""
    texts = [t or b"" for t in texts]
    out = np.zeros((len(texts), FEATURES), np.float32)
    for a, b in chunks(texts, 1 << 19):
        *rows, first = word_rows(texts[a:b])
        counts = np.diff(first)
        full = np.flatnonzero(counts)
        if not len(full):
            continue
        for k, r in enumerate(rows):
            own = vectors[r]
            out[a + full, k * SIZE : (k + 1) * SIZE] = np.add.reduceat(own, first[:-1][full]) / counts[full, None]
            if k == 0:
                for step in range(1, LAGS + 1):
                    like = np.zeros(len(own), np.float32)
                    like[:-step] = np.einsum("ij,ij->i", own[:-step], own[step:])
                    out[a + full, step - 1 - LAGS] = np.add.reduceat(like, first[:-1][full]) / counts[full]
    return out


def random_indexing(texts: list[bytes], reach: int = 2) -> np.ndarray:
    """Meaning vectors: for each row, the sum of the random vectors of the words within ``reach``, scaled to length 1."""
    rng = np.random.default_rng(7)
    index = (rng.random((VOCABULARY, SIZE)) < 1 / 6) * rng.choice([-1.0, 1.0], (VOCABULARY, SIZE))
    index = index.astype(np.float32)
    vectors = np.zeros((VOCABULARY, SIZE), np.float32)
    for a, b in chunks(texts, 1 << 18):
        whole, ending, first = word_rows(texts[a:b])
        text = np.repeat(np.arange(b - a), np.diff(first))
        around = np.zeros((len(whole), SIZE), np.float32)
        for step in range(1, reach + 1):
            same = (text[step:] == text[:-step])[:, None]
            around[step:] += index[ending[:-step]] * same
            around[:-step] += index[ending[step:]] * same
        for rows in (whole, ending):
            order = np.argsort(rows, kind="stable")
            cuts = np.flatnonzero(np.diff(rows[order], prepend=-1))
            if len(cuts):
                vectors[rows[order][cuts]] += np.add.reduceat(around[order], cuts)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


@dataclass(frozen=True)
class Network:
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        return _sigmoid(self.logits(pooled(texts, self.vectors)) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(texts: list[bytes], labels: list[int], steps: int = 400, rate: float = 0.01, decay: float = 1e-3) -> Network:
    """Fit vectors, network (by Adam) and temperature; copies of a text count once.

    With a single label or no texts at all, every score tends to that label or to one half.
    """
    known = dict(zip(texts, labels, strict=True))
    texts, y = list(known), np.array(list(known.values()), np.float32)
    vectors = random_indexing(texts)
    x = pooled(texts, vectors)
    mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (np.zeros(FEATURES), np.ones(FEATURES))
    rng = np.random.default_rng(11)
    aside = rng.random(len(y)) < 0.2
    fit, target = ((x - mean) / scale)[~aside], y[~aside]
    layers = [rng.normal(0, 0.1, (FEATURES, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.1, HIDDEN), np.zeros(())]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    for step in range(1, steps + 1 if len(fit) else 1):
        hidden = np.tanh(fit @ layers[0] + layers[1])
        error = (_sigmoid(hidden @ layers[2] + layers[3]) - target) / len(fit)
        back = error[:, None] * layers[2] * (1 - hidden**2)
        slopes = [fit.T @ back + decay * layers[0], back.sum(axis=0), hidden.T @ error + decay * layers[2], error.sum()]
        for k, slope in enumerate(slopes):
            m, v = 0.9 * moments[k][0] + 0.1 * slope, 0.999 * moments[k][1] + 0.001 * slope**2
            moments[k] = (m, v)
            layers[k] = layers[k] - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    network = Network(vectors, mean.astype(np.float32), scale.astype(np.float32), tuple(np.asarray(w, np.float32) for w in layers), 1.0)
    logits, truth = network.logits(x[aside]), y[aside]
    loss = lambda t: -np.log(np.abs(_sigmoid(logits / t) + truth - 1) + 1e-9).sum()
    best = min(np.geomspace(0.25, 8, 41).tolist(), key=loss) if len(truth) else 1.0
    return Network(network.vectors, network.mean, network.scale, network.layers, best)


def score_quality(docs: DataFrame, model: Network) -> DataFrame:
    """Each document's probability of being good: doc_id, score.

    Texts that are null, empty or without words are all scored alike, as the
    mean of nothing.  Every row is scored by itself, whatever its doc_id.
    """
    docs = documents(docs).withColumn("text", F.col("text").cast("binary"))
    return map_texts(docs, "score double", lambda texts: (None, (model.scores(texts).astype(np.float64),)))


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a third of the ids is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = trained(docs, labels.where(fold(3) != 1), "quality", TRAINING_ROWS, train)
    scored = score_quality(docs, model)
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
