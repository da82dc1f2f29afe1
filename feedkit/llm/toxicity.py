"""Toxic documents by compression distance.

Two zstandard dictionaries are trained on labelled documents: one on ordinary
text, the other on the same text and on the words and beginnings of words that
set toxic documents apart.  A text is cut into short windows, and each is compressed with both.  A window
that the second dictionary makes shorter holds something that toxic text
repeats and ordinary text lacks.  The bytes saved are calibrated to a
probability on labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkit.llm.arrays import LOWER, chunks, running_sums, span_hashes, word_spans
from feedkit.llm.frames import documents, map_texts
from feedkit.llm.sampling import fold, trained

WINDOW = 48
#: Labelled documents that train the classifier at most.
TRAINING_ROWS = 8_000
#: Bytes of each dictionary's ordinary text.
ORDINARY_BYTES = 8_192
THRESHOLD = 0.3
#: Bytes of the word beginnings that are counted, and the marks that don't belong to a word.
LEAST_PART, LONGEST_PART = 4, 16
MARKS = b".,;:!?\"'()#*$%&|<>"
#: How likely a single part may be taken for telling by chance.
CHANCE = 0.01


@dataclass(frozen=True)
class Toxicity:
    ordinary: bytes
    toxic: bytes
    #: Weights of the saving in the best window, of the log of the savings per 1000 bytes, and of 1.
    weights: tuple[float, float, float]

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        return _sigmoid(savings(texts, self.ordinary, self.toxic) @ np.array(self.weights))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@lru_cache(maxsize=8)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(
        1, source_size=WINDOW, dict_size=len(dictionary), min_match=6, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False
    )
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


def savings(texts: list[bytes | None], ordinary: bytes, toxic: bytes) -> np.ndarray:
    """For each text: the most bytes that the toxic dictionary saves in a window, the log of what it saves per 1000 bytes, and 1."""
    texts = [t or b"" for t in texts]
    out = np.zeros((len(texts), 3))
    out[:, 2] = 1
    for a, b in chunks(texts):
        data, starts, _, first = word_spans(texts[a:b])
        if not len(starts):
            continue
        # Windows begin with the white space before a word, so that words look alike wherever they stand.
        data = np.append(np.uint8(32), np.where(data < 0x0E, np.uint8(32), LOWER[data]))
        grid = starts[np.searchsorted(starts, np.arange(0, starts[-1] + 1, WINDOW))]
        heads = starts[first[:-1][np.diff(first) > 0]]
        cuts = np.union1d(grid, heads)
        lengths = np.diff(np.append(cuts, len(data) - 1)) + 1
        segments = np.stack([cuts, lengths], axis=1).astype(np.uint64)
        windows = zstandard.BufferWithSegments(data.tobytes(), segments.tobytes())
        sizes = [np.fromiter(map(len, _compressor(d).multi_compress_to_buffer(windows, threads=0)), np.int64, len(cuts)) for d in (ordinary, toxic)]
        saved = np.maximum(sizes[0] - sizes[1], 0)
        text = np.searchsorted(first, np.searchsorted(starts, cuts), side="right") - 1
        np.maximum.at(out[:, 0], a + text, saved)
        # Short texts count as somewhat longer, so that a single window doesn't decide.
        out[a:b, 1] = np.log1p(1000 * np.bincount(text, saved, b - a) / np.array([len(t) + 100 for t in texts[a:b]]))
    return out


def _beginnings(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Beginnings of the words, without the marks around them: lower-cased data, index of the text, hash, start and end."""
    data, starts, ends, first = word_spans(texts)
    data, text = LOWER[data], np.repeat(np.arange(len(texts)), np.diff(first))
    place, mark = np.arange(len(data)), np.isin(data, np.frombuffer(MARKS, np.uint8))
    starts = np.minimum.accumulate(np.where(mark, len(data), place)[::-1])[::-1][starts]
    ends = np.maximum.accumulate(np.where(mark, -1, place))[ends - 1] + 1
    sums, found = running_sums(data), []
    for n in range(LEAST_PART, LONGEST_PART + 1):
        long = ends - starts >= n
        found.append((text[long], span_hashes(sums, starts[long], starts[long] + n) ^ np.uint64(n), starts[long], starts[long] + n))
    return data, *map(np.concatenate, zip(*found, strict=True))


def _holders(texts: list[bytes], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of word beginnings, or the wanted ones, with the number of texts that hold each, and that hold it again."""
    held, again = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for a, b in chunks(texts, 1 << 18):
        _, text, part, _, _ = _beginnings(texts[a:b])
        if wanted is not None:
            known = np.isin(part, wanted)
            text, part = text[known], part[known]
        order = np.lexsort((text, part))
        text, part = text[order], part[order]
        new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (part[1:] != part[:-1]))[: len(part)])
        held.append(part[new])
        again.append(part[new][np.diff(np.append(new, len(part))) > 1])
    parts, n = np.unique(np.concatenate([*held, *([] if wanted is None else [wanted])]), return_counts=True)
    twice = np.bincount(np.searchsorted(parts, np.concatenate(again)), minlength=len(parts))
    return parts, n - (wanted is not None), twice


def _evidence(toxic: np.ndarray, plain: np.ndarray, share: float) -> np.ndarray:
    """Log-likelihood ratio of more toxic texts among the holders than their ``share`` of all texts."""
    n = np.maximum(toxic + plain, 1)
    ratio = toxic * np.log(np.maximum(toxic, 1) / (n * share)) + plain * np.log(np.maximum(plain, 1) / (n * (1 - share)))
    return np.where(toxic > share * n, ratio, 0)


def telling_parts(texts: dict[bytes, int]) -> dict[bytes, int]:
    """Words and beginnings of words that set toxic texts apart, the most telling last, with the length that is telling by itself.

    Counted are the texts that hold a part, and those that hold it repeatedly.
    Each part has to be significant by itself, given how many are tried, so
    that frequent ones don't keep out those of a rarer kind or language.
    """
    toxic, plain = ([t for t, label in texts.items() if bool(label) == kind] for kind in (True, False))
    if not toxic or not plain:
        return {}
    share = len(toxic) / len(texts)
    parts, held, again = _holders(toxic)
    limit = np.log(max(1, len(parts)) / CHANCE)
    # Even without ordinary holders, fewer toxic ones than this are not significant.
    enough = -held * np.log(share) > limit
    parts, held, again = parts[enough], held[enough], again[enough]
    _, plain_held, plain_again = _holders(plain, parts)
    evidence = np.maximum(_evidence(held, plain_held, share), _evidence(again, plain_again, share))
    weight = dict(zip(parts[evidence > limit].tolist(), evidence[evidence > limit].tolist(), strict=True))
    found: dict[bytes, float] = {}
    for a, b in chunks(toxic, 1 << 18):
        data, _, part, start, end = _beginnings(toxic[a:b])
        part, at = np.unique(part, return_index=True)
        for h, i in zip(part.tolist(), at.tolist(), strict=True):
            if h in weight:
                found[data[start[i] : end[i]].tobytes()] = weight[h]
    longer: dict[bytes, float] = {}
    for part, x in found.items():
        for n in range(LEAST_PART, len(part)):
            longer[part[:n]] = max(x, longer.get(part[:n], 0))
    # A beginning that tells no more than a longer one stands in the dictionary with it.
    chosen = sorted((p for p, x in found.items() if x > longer.get(p, 0)), key=lambda p: (found[p], p))
    return {p: next(n for n in range(LEAST_PART, len(p) + 1) if p[:n] in found) for p in chosen}


def common_parts(words: dict[bytes, int], text: bytes, least: int = 4) -> list[bytes]:
    """The longest parts of the words, with the spaces around them, that occur in a text and don't hold the telling beginning."""
    parts = []
    for word, telling in words.items():
        word, reach = b" " + word + b" ", 0
        for i in range(len(word) - least + 1):
            end = max(reach, i + least - 1)
            most = telling if i <= 1 else len(word)
            while end < most and word[i : end + 1] in text:
                end += 1
            if end > reach and end - i >= least:
                parts.append(word[i:end])
                reach = end
    return list(dict.fromkeys(parts))


def train(texts: list[bytes], labels: list[int]) -> Toxicity:
    """Train both dictionaries, and calibrate the savings by logistic regression.

    Copies of a text count once.  Without toxic texts the dictionaries are
    equal and every score is the share of toxic texts, which is next to 0.
    """
    known = dict(zip(texts, labels, strict=True))
    plain = [LOWER[np.frombuffer(t, np.uint8)].tobytes() for t, label in known.items() if not label]
    try:
        ordinary = zstandard.train_dictionary(ORDINARY_BYTES, plain).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from, so all of it is the dictionary
        ordinary = b" ".join(plain)[-ORDINARY_BYTES:] or b" the and "
    # Ordinary words share parts with the telling ones; both dictionaries hold these, so that they save nothing.
    words = telling_parts(known)
    ordinary += b"\0".join([b"", *common_parts(words, b" ".join(plain)), b""])
    toxic = ordinary + b" " + b" ".join(words) + b" "
    x, y = savings(list(known), ordinary, toxic), np.array(list(known.values()), float)
    weights = np.zeros(3)
    for _ in range(50):
        p = _sigmoid(x @ weights)
        slope = x.T @ (p - y) + 0.1 * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return Toxicity(ordinary, toxic, tuple(weights.tolist()))


def score_toxicity(docs: DataFrame, model: Toxicity) -> DataFrame:
    """Each document's probability of being toxic: doc_id, score.

    Texts that are null, empty or without words save nothing and get the
    lowest score.  Every row is scored by itself, whatever its doc_id.
    """
    docs = documents(docs).withColumn("text", F.col("text").cast("binary"))
    return map_texts(docs, "score double", lambda texts: (None, (model.scores(texts),)))


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a quarter of the ids is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = trained(docs, labels.where(fold(4) != 2), "toxic", TRAINING_ROWS, train)
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
