"""Alignment of two tokenizers' tokens over the same bytes.

Wherever tokens of both end at the same byte, a group of tokens closes.  A byte
range of a document gives a fragment: an open beginning, closed groups, and an
open end.  Two neighbouring fragments join into one, and how they are bracketed
doesn't matter; so very long documents are cut into ranges, encoded in separate
tasks and put together as a tree.  Each tokenizer is cut where it starts
afresh, which is not always the same place.

Two tokens whose bytes overlap are linked.  How often a pair of ids is linked in
the whole corpus tells which translation of an id is the usual one.  Links are
counted per block of documents first, so a pair that occurs everywhere is moved
once per block.
"""

from __future__ import annotations

import os
import pickle
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from hashlib import sha256

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkit.llm import bpe
from feedkit.llm.arrays import chunks
from feedkit.llm.frames import documents, map_texts, saved

#: Characters of a range; longer documents are encoded in several tasks.
RANGE = 1 << 16
#: Fragments joined by one task in each turn.
FAN_IN = 16
#: Links of a block of documents, and documents that a task holds at once.
BLOCK, DOCUMENTS = 1_000_000, 1000
# Byte-level BPE starts afresh where white space follows something else, the other tokenizer where a space does.
_A_CUT, _B_CUT = re.compile(r"(?<=\S)[ \n]"), re.compile(r"(?<=[^ ]) (?=.)", re.DOTALL)
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
RESULT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, block long, links binary, pairs array<long>, counts array<long>"


@dataclass(frozen=True)
class Tokens:
    """Token ids of one side, with the byte of the document at which each ends."""

    ids: np.ndarray
    ends: np.ndarray

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(np.concatenate([self.ids, other.ids]), np.concatenate([self.ends, other.ends]))

    def between(self, after: int, to: int) -> Tokens:
        a, b = np.searchsorted(self.ends, [after, to], side="right")
        return Tokens(self.ids[a:b], self.ends[a:b])


NONE = Tokens(np.zeros(0, np.int64), np.zeros(0, np.int64))


@dataclass(frozen=True)
class Groups:
    """Closed groups: their text ``a1,a2|b1;`` and so on, number, and the pairs of ids linked in them."""

    text: str = ""
    n: int = 0
    links: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def __add__(self, other: Groups) -> Groups:
        return Groups(self.text + other.text, self.n + other.n, np.concatenate([self.links, other.links]))


@lru_cache(maxsize=None)
def _marked(bits: int) -> list[str]:
    """Ids of up to so many bits, each followed by a comma, and by the marks that end the first and the second side of a group."""
    return [f"{i}{mark}" for i in range(1 << bits) for mark in ",|;"]


def closed(a: Tokens, b: Tokens) -> Groups:
    """The groups of tokens that begin and end at the same bytes."""
    if not len(a.ids):
        return Groups()
    at = np.searchsorted(b.ends, a.ends)
    same = b.ends[at] == a.ends
    ends = a.ends[same]
    # Between two neighbouring ends lies the overlap of exactly one token of either side.
    every = np.concatenate([a.ends[~same], b.ends])
    every.sort(kind="stable")
    links = a.ids[np.searchsorted(a.ends, every)] << 32 | b.ids[np.searchsorted(b.ends, every)]
    group = [np.searchsorted(ends, side.ends) for side in (a, b)]
    marks = [3 * side.ids + mark * np.append(g[1:] != g[:-1], True) for side, g, mark in ((a, group[0], 1), (b, group[1], 2))]
    order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
    names = _marked(int(max(a.ids.max(), b.ids.max())).bit_length())
    return Groups("".join(map(names.__getitem__, np.concatenate(marks)[order].tolist())), len(ends), links)


@dataclass(frozen=True)
class Fragment:
    """What a byte range tells: the tokens up to its first common end, closed groups, and the tokens after its last one.

    Without a common end all tokens are in ``head``.  ``whole`` is false where a
    tokenizer's bytes differ from the text.
    """

    head: tuple[Tokens, Tokens]
    groups: Groups
    tail: tuple[Tokens, Tokens]
    cut: bool
    whole: bool = True
    n: tuple[int, int] = (0, 0)

    def __add__(self, other: Fragment) -> Fragment:
        left = self.tail if self.cut else self.head
        met = fragment(left[0] + other.head[0], left[1] + other.head[1])
        head, groups, tail = met.head, met.groups, met.tail
        if self.cut:
            head = self.head
            groups, tail = (self.groups + closed(*met.head) + met.groups, met.tail) if met.cut else (self.groups, met.head)
        if other.cut:
            groups, tail = groups + other.groups, other.tail
        return Fragment(head, groups, tail, self.cut or met.cut, self.whole and other.whole, (self.n[0] + other.n[0], self.n[1] + other.n[1]))

    def document(self) -> Groups:
        """All groups, if the fragment is a whole document: its first byte begins a group and its last one ends one."""
        return closed(*self.head) + self.groups


def fragment(a: Tokens, b: Tokens, whole: bool = True) -> Fragment:
    ends, n = np.intersect1d(a.ends, b.ends, assume_unique=True), (len(a.ids), len(b.ids))
    if not len(ends):
        return Fragment((a, b), Groups(), (NONE, NONE), False, whole, n)
    first, last, end = ends[0], ends[-1], np.iinfo(np.int64).max
    part = lambda after, to: (a.between(after, to), b.between(after, to))
    return Fragment(part(-1, first), closed(*part(first, last)), part(last, end), True, whole, n)


@lru_cache(maxsize=2)
def _pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(len(model))]
    return model, [bytes([int(m[1], 16)]) if (m := _BYTE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]


@lru_cache(maxsize=4)
def _lengths(path: str) -> np.ndarray:
    return np.array(list(map(len, bpe.encoder(path).merges.bytes if path.endswith(".json") else _pieces(path)[1])))


def encoded(texts: list[tuple[str, str]], a_path: str, b_path: str) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Ids of both tokenizers for pairs of texts, the second without its first space; whether the second's bytes are the text's."""
    model, pieces = _pieces(b_path)
    # A few texts at a time, as both encoders need many times the text's size in between.
    few = [texts[i:j] for i, j in chunks([a for a, _ in texts], 1 << 17)]
    for a, text in ((a, text) for part in few for a, (_, text) in zip(bpe.encoded([a for a, _ in part], a_path), part, strict=True)):
        b = model.encode(text, num_threads=1)
        yield a.astype(np.int64), np.array(b, np.int64), b"".join(map(pieces.__getitem__, b)) == b" " + text.encode()


def packed(keep: Iterable[tuple[int, Groups, tuple[int, int], bool]], kind: int) -> tuple[list[int], list[list]]:
    """Result rows of finished documents; a block's first row also lists the block's pairs and how often each is linked."""
    rows, columns, block, size = [], [[] for _ in range(9)], [], 0
    task = TaskContext.get().partitionId() if TaskContext.get() else 0

    def close() -> None:
        pairs, at, counts = np.unique(np.concatenate(block), return_inverse=True, return_counts=True)
        _BLOCKS[task] = _BLOCKS.get(task, 0) + 1
        number = (task << 31 | _BLOCKS[task]) << 1 | kind
        for k, part in enumerate(np.split(at.astype("<i4"), np.cumsum([len(b) for b in block])[:-1])):
            columns[5].append(number)
            columns[6].append(part.tobytes())
            columns[7].append(pairs if k == 0 else None)
            columns[8].append(counts if k == 0 else None)

    for i, groups, n, whole in keep:
        rows.append(i)
        groups, n = (groups, n) if whole else (Groups(), (0, 0))
        digest = sha256(groups.text[:-1].encode()).hexdigest() if groups.n else ""
        for column, value in zip(columns, (*n, groups.n, len(groups.links), digest), strict=False):
            column.append(value)
        block.append(groups.links)
        size += len(groups.links)
        if size >= BLOCK:
            close()
            block, size = [], 0
    if block:
        close()
    return rows, columns


#: Blocks that this worker has made in each task.
_BLOCKS: dict[int, int] = {}


def _short(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Documents of a single range."""

    def run(texts):
        lengths = _lengths(a_path), _lengths(b_path)

        def aligned():
            for i, (text, (a, b, whole)) in enumerate(zip(texts, encoded([(" " + t if t else "", t or "") for t in texts], a_path, b_path), strict=True)):
                whole = whole and bool(text)
                yield i, closed(*(Tokens(t, np.cumsum(n[t])) for t, n in zip((a, b), lengths, strict=True))) if whole else Groups(), (len(a), len(b)), whole

        return packed(aligned(), 0)

    return map_texts(docs, RESULT, run, most_rows=DOCUMENTS)


def ranges(text: str, size: int) -> list[tuple[int, int, int, int]]:
    """Where both tokenizers begin and end in each range of a text of about ``size`` characters, after a space put before it."""
    cuts, at = [(0, 0)], size
    while at < len(text):
        a, b = _A_CUT.search(text, max(at, cuts[-1][0] + 1)), _B_CUT.search(text, max(at, cuts[-1][1] + 1))
        if not a or not b:
            break
        cuts.append((a.start(), b.start()))
        at = max(cuts[-1]) + size
    return [(*here, *then) for here, then in zip(cuts, [*cuts[1:], (len(text), len(text))], strict=True)]


def _long(docs: DataFrame, a_path: str, b_path: str, size: int) -> DataFrame:
    """Documents of many ranges, each encoded by itself; the fragments are joined by several tasks in turns."""

    def cut(texts):
        rows, columns = [], [[], [], [], []]
        for i, text in enumerate(texts):
            text, before, byte = " " + text, 0, 0
            for part, (a, b, a_end, b_end) in enumerate(ranges(text, size)):
                start = min(a, b)
                byte += len(text[before:start].encode())
                before = start
                rows.append(i)
                for column, value in zip(columns, (part, text[start : max(a_end, b_end)], [a - start, b - start, a_end - start, b_end - start], byte), strict=True):
                    column.append(value)
        return rows, columns

    def read(texts, places, starts):
        lengths, found = (_lengths(a_path), _lengths(b_path)), []
        sides = [(t[a:a_end], t[b + 1 : b_end]) for t, (a, b, a_end, b_end) in zip(texts, places, strict=True)]
        for text, place, start, (a, b, whole) in zip(texts, places, starts, encoded(sides, a_path, b_path), strict=True):
            begins = [start + len(text[:p].encode()) for p in place[:2]]
            found.append(fragment(*(Tokens(t, p + np.cumsum(n[t])) for t, n, p in zip((a, b), lengths, begins, strict=True)), whole))
        return None, (list(map(pickle.dumps, found)),)

    def join(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        parts = group.sort_values("part")["fragment"].map(pickle.loads)
        return pd.DataFrame({"doc": [key[0]], "doc_id": group["doc_id"].iloc[:1].to_numpy(), "part": [key[1]], "fragment": [pickle.dumps(reduce(Fragment.__add__, parts))]})

    def finish(fragments):
        done = map(pickle.loads, fragments)
        return packed(((i, f.document() if f.whole else Groups(), f.n, f.whole) for i, f in enumerate(done)), 1)

    # Rows get a number of their own, as ids may repeat; it is stored, so that it stays.
    docs = saved(docs.withColumn("doc", F.monotonically_increasing_id()))
    parts = saved(map_texts(docs, "part int, text string, places array<int>, start long", cut, keep=("doc", "doc_id")))
    held = map_texts(parts.repartition("doc", "part"), "fragment binary", read, keep=("doc", "doc_id", "part"), reads=("text", "places", "start"))
    most = parts.agg(F.max("part")).first()[0] or 0
    while most > 0:
        held = held.groupBy("doc", F.floor(F.col("part") / FAN_IN).cast("int").alias("next")).applyInPandas(join, held.schema)
        most //= FAN_IN
    return map_texts(held, RESULT, finish, reads=("fragment",), most_rows=FAN_IN)


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str, size: int = RANGE) -> DataFrame:
    """How the tokens of two vocabularies align: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``a_path`` is a byte-level BPE (.json), ``b_path`` a sentencepiece model;
    both read the text after one space.  ``n_best`` counts the links whose pair
    is the most frequent one of its second id in the corpus, ``count_sum`` adds
    up how frequent the links' pairs are.  Texts that are null, empty, or that
    the second tokenizer doesn't keep byte for byte give zeros and an empty
    digest.  Every row gives one row, whether its doc_id is null, repeated or
    not; other columns are ignored.
    """
    docs = documents(docs)
    long = F.coalesce(F.length("text") > size, F.lit(False))
    found = saved(_short(docs.where(~long), a_path, b_path))
    if not docs.where(long).isEmpty():
        found = found.unionByName(saved(_long(docs.where(long), a_path, b_path, size)))
    pairs = found.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "pair"))
    pairs = pairs.select("block", "place", F.col("pair.pairs").alias("pair"), F.col("pair.counts").alias("n"))
    totals = saved(pairs.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))))
    best = totals.groupBy("b").agg(F.max("total").alias("most"))
    known = totals.join(best, "b").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))

    def count(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(known["place"].to_numpy())
        total, best = known["total"].to_numpy()[order], known["best"].to_numpy(bool)[order]
        links = [np.frombuffer(x, "<i4") for x in rows["links"]]
        return rows.drop(columns=["links", "block"]).assign(n_best=[int(best[x].sum()) for x in links], count_sum=[int(total[x].sum()) for x in links])

    rows = found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "block", "links")
    out = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    looked_up = pairs.select(F.col("block").alias("held_in"), "place", "pair").join(known, "pair").drop("pair")
    return rows.groupBy("block").cogroup(looked_up.groupBy("held_in")).applyInPandas(count, out)


def align_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align a byte-level and a sentencepiece vocabulary of the folder TOKENIZER_DIR over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
