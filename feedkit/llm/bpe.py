"""Byte-level BPE encoding and decoding of whole documents.

A text is split into pieces by the GPT-2 pattern.  The pairs of neighbouring
tokens of a piece are kept in a segment tree over its byte positions; the root
names the leftmost pair of lowest rank.  Merging it updates the leaves of the
live neighbours and the path above them, so a piece of n bytes takes
O(n log n) steps even when it is one endless word.  Pieces of similar length
are encoded side by side in numpy, and each worker remembers the pieces that
it has met.
"""

from __future__ import annotations

import base64
import json
import os
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from feedkit.llm.arrays import chunks, ranges, safe_hashes
from feedkit.llm.frames import documents, map_texts

# The code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
OTHER, LETTER, NUMBER, SPACE, END = range(5)
NO_PAIR = np.iinfo(np.int64).max
#: Pieces that a worker remembers before it starts afresh (about 200 bytes each).
REMEMBERED = 500_000


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def split_pieces(texts: Sequence[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of several texts at once.

    Returns the joined texts, the starts and ends of all pieces in it, their
    hashes, and where the pieces of each text begin.  Pieces are runs of
    letters, of numbers or of other characters, each with one space before it
    if there is one; contractions such as 's; and the white space that is left.
    """
    joined = "\0".join(texts) + "\0"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    begins = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=begins[1:])
    kind = character_classes()[codes]
    kind[begins[1:] - 1] = END
    opens = np.ones(len(codes) + 3, bool)
    opens[1 : len(codes)] = kind[1:] != kind[:-1]
    opens[begins] = opens[begins[1:] - 1] = True
    last_space = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] < SPACE))
    opens[last_space] = True
    opens[last_space[codes[last_space] == 0x20] + 1] = False
    quotes = np.flatnonzero((codes[:-1] == 0x27) & opens[: len(codes) - 1] & (kind[1:] == LETTER))
    if len(quotes):
        after, then = codes[quotes + 1], codes[np.minimum(quotes + 2, len(codes) - 1)]
        one = np.isin(after, [ord(c) for c in "stmd"])
        two = np.isin(after.astype(np.int64) << 32 | then, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
        opens[quotes[one | two] + 1] = False
        opens[quotes[one] + 2] = opens[quotes[two] + 3] = True
    starts = np.flatnonzero(opens[: len(codes)])
    ends = np.append(starts[1:], len(codes))
    real = kind[starts] != END
    starts, ends = starts[real], ends[real]
    return joined, starts, ends, safe_hashes(codes, starts, ends), np.searchsorted(starts, begins)


class Merges:
    """The merge table of a vocabulary: which neighbouring tokens join, in which order, into which token."""

    def __init__(self, tokens: dict[bytes, int], pairs: dict[tuple[int, int], tuple[int, int]], whole: bool):
        self.tokens = tokens if whole else {}
        self.of_byte = np.array([tokens[bytes([b])] for b in range(256)], np.int64)
        keys = np.fromiter((a << 20 | b for a, b in pairs), np.int64, len(pairs))
        order = np.argsort(keys)
        self.keys = np.append(keys[order], NO_PAIR)
        ranked = np.array(list(pairs.values()), np.int64).reshape(-1, 2)[order]
        self.ranks, self.merged = np.append(ranked[:, 0], 0), np.append(ranked[:, 1], 0)
        self.bytes = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            self.bytes[i] = token

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of joining two tokens, NO_PAIR if they don't join, and the token made."""
        wanted = left << 20 | right
        at = np.searchsorted(self.keys, wanted)
        return np.where((self.keys[at] == wanted) & (left >= 0) & (right >= 0), self.ranks[at], NO_PAIR), self.merged[at]

    def encode(self, pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, one after the other, and the number of ids of each."""
        out: list[np.ndarray | None] = [None] * len(pieces)
        by_size: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            whole = self.tokens.get(piece)
            if whole is not None:
                out[i] = np.array([whole])
            else:
                by_size.setdefault(max(1, (len(piece) - 1).bit_length()), []).append(i)
        for bits, members in by_size.items():
            rows = max(1, 1 << max(0, 18 - bits))
            for k in range(0, len(members), rows):
                part = members[k : k + rows]
                ids, counts = self._merge([pieces[i] for i in part], 1 << bits)
                for i, found in zip(part, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
                    out[i] = found
        counts = np.fromiter(map(len, out), np.int64, len(out))
        return (np.concatenate(out) if out else np.zeros(0, np.int64)), counts

    def _merge(self, pieces: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge pieces of up to ``size`` bytes (a power of two), each with a segment tree of its own."""
        n = len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        flat = np.frombuffer(b"".join(p.ljust(size, b"\0") for p in pieces), np.uint8).reshape(n, size)
        place = np.arange(size)
        # One spare column at the end stands for "no neighbour".
        token = np.full((n, size + 1), -1, np.int64)
        token[:, :size] = np.where(place < lengths[:, None], self.of_byte[flat], -1)
        after = np.tile(np.append(np.minimum(place + 1, size), size), (n, 1))
        before = np.tile(np.append(np.where(place > 0, place - 1, size), size), (n, 1))
        tree = np.full((n, 2 * size), NO_PAIR, np.int64)

        def leaf(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
            rank, _ = self.find(left, right)
            return np.where(rank == NO_PAIR, NO_PAIR, rank * size + at)

        tree[:, size:] = leaf(token[:, :size], token[:, 1:], place)
        half = size
        while half > 1:
            level = tree[:, half : 2 * half]
            half //= 2
            tree[:, half : 2 * half] = np.minimum(level[:, ::2], level[:, 1::2])
        live = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(live):
            at = tree[live, 1] % size
            gone = after[live, at]
            _, made = self.find(token[live, at], token[live, gone])
            right, left = after[live, gone], before[live, at]
            token[live, at], token[live, gone] = made, -1
            after[live, at], before[live, right] = right, at
            # The removed token, the merged one and its left neighbour get new leaves; their paths are updated together.
            node = np.concatenate([gone, at, left])
            value = np.concatenate([np.full(len(live), NO_PAIR), leaf(made, token[live, right], at), leaf(token[live, left], made, left)])
            there = node < size
            rows, node = np.tile(live, 3)[there], node[there] + size
            tree[rows, node] = value[there]
            for _ in range(size.bit_length() - 1):
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            live = live[tree[live, 1] != NO_PAIR]
        kept = token[:, :size] >= 0
        return token[:, :size][kept], kept.sum(axis=1)


@lru_cache(maxsize=2)
def ranked_merges(path: str) -> Merges:
    """Merges of a rank file: two tokens join if their bytes are a token, the lowest rank first."""
    with open(path, "rb") as file:
        tokens = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    pairs = {}
    for token, rank in tokens.items():
        for cut in range(1, len(token)):
            a, b = tokens.get(token[:cut]), tokens.get(token[cut:])
            if a is not None and b is not None:
                pairs[a, b] = (rank, rank)
    return Merges(tokens, pairs, whole=True)


@lru_cache(maxsize=2)
def listed_merges(path: str) -> Merges:
    """Merges of a tokenizer's JSON file, which lists them in order."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    # Printable characters stand for themselves, other bytes for characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    chars = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    ids = model["vocab"]
    tokens = {bytes(map(chars.__getitem__, t)): i for t, i in ids.items() if all(c in chars for c in t)}
    pairs = {}
    for rank, merge in enumerate(model["merges"]):
        a, b = merge.split(" ") if isinstance(merge, str) else merge
        pairs[ids[a], ids[b]] = (rank, ids[a + b])
    return Merges(tokens, pairs, whole=bool(model.get("ignore_merges")))


class Encoder:
    """Encodes batches of texts and remembers the ids of pieces."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.forget()

    def forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 16, np.int64)
        self.counts = np.zeros(1 << 16, np.int64)
        self.used = 0

    def _learn(self, hashes: list[int], pieces: list[bytes]) -> None:
        ids, counts = self.merges.encode(pieces)
        n = len(self.slots)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while n + len(counts) > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.counts = np.concatenate([self.counts, np.zeros_like(self.counts)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.counts[n : n + len(counts)] = counts
        self.starts[n : n + len(counts)] = self.used + np.cumsum(counts) - counts
        self.used += len(ids)
        self.slots.update(zip(hashes, range(n, n + len(counts)), strict=True))

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where each text's ids begin."""
        joined, starts, ends, hashes, first = split_pieces(texts)
        if len(self.slots) > REMEMBERED:
            self.forget()
        codes, distinct = pd.factorize(hashes)
        known = distinct.tolist()
        slots = np.fromiter(map(self.slots.get, known, repeat(-1)), np.int64, len(known))
        new = np.flatnonzero(slots < 0)
        if len(new):
            example = np.empty(len(distinct), np.int64)
            example[codes[::-1]] = np.arange(len(codes))[::-1]
            spans = zip(starts[example[new]].tolist(), ends[example[new]].tolist(), strict=True)
            pieces = [joined[a:b].encode("utf-8", "surrogatepass") for a, b in spans]
            at = len(self.slots)
            self._learn([known[i] for i in new], pieces)
            slots[new] = np.arange(at, at + len(new))
        slots = slots[codes]
        counts = self.counts[slots]
        total = np.zeros(len(counts) + 1, np.int64)
        np.cumsum(counts, out=total[1:])
        return self.ids[ranges(self.starts[slots], counts)], total[first]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file (.tiktoken ranks or a tokenizer's .json)."""
    return Encoder(listed_merges(path) if path.endswith(".json") else ranked_merges(path))


def encoded(texts: Sequence[str | None], path: str) -> Iterator[np.ndarray]:
    """Token ids of each text; a null text has none."""
    texts = [t if isinstance(t, str) else "" for t in texts]
    for a, b in chunks(texts):
        ids, first = encoder(path).encode(texts[a:b])
        yield from (ids[i:j] for i, j in zip(first[:-1], first[1:], strict=True))


def decode(ids: np.ndarray, path: str) -> bytes:
    return b"".join(map(encoder(path).merges.bytes.__getitem__, ids.tolist()))


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Each document's token ids and the bytes they decode to: doc_id, ids, decoded.

    Null and empty texts have no ids.  Every input row gives one row, whether
    its doc_id is null, repeated or not; other columns are ignored.
    """

    def run(texts):
        ids = list(encoded(texts, vocabulary))
        return None, (ids, [decode(i, vocabulary) for i in ids])

    return map_texts(documents(docs), "ids array<int>, decoded binary", run)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Like ``encode_documents``, with the number of ids and digests in place of ids and bytes."""

    def run(texts):
        rows = [(len(ids), sha256(ids.astype("<u4").tobytes()).hexdigest(), sha256(decode(ids, vocabulary)).hexdigest()) for ids in encoded(texts, vocabulary)]
        return None, tuple(zip(*rows, strict=True))

    return map_texts(documents(docs), "n_tokens long, ids_sha256 string, decoded_sha256 string", run)


def encode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the multilingual vocabulary of the folder TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)
