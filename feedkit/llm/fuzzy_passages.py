"""Passages that repeat across documents with small changes, by collinear chaining.

Seeds are runs of ``SEED`` words; of every ``WINDOW`` consecutive ones the
smallest hash is kept, so a shared passage shares seeds.  Each occurrence of a
seed is matched with its first occurrence in the corpus alone, so matches grow
with the text and not with the square of a passage's copies.  Where neighbouring
seeds first occur in different places, as in a passage made of common phrases,
their runs are matched with the runs' own first occurrences too.  The matches of
two documents are chained in the order of both, with a cost for gaps, by a
Fenwick tree of prefix maxima.  Chains are then aligned word by word on the
text around them, which yields exact ends and skips false matches.  What a
document shares with different earlier documents is put together where it
meets, since a passage's seeds may first occur in different places.
"""

from __future__ import annotations

from bisect import bisect_left
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkit.llm.arrays import LOWER, chunks, mix, ranges, safe_hashes, sampled, shingles, whole_groups, word_spans
from feedkit.llm.frames import documents, map_texts, saved

SEED, WINDOW = 6, 16
#: Least length of a passage, in words, and of a part of it shared with one document.
PASSAGE, PART = 50, 20
#: Bytes around a chain that the alignment may extend into.
MARGIN = 400
#: A differing word costs as much as so many equal ones gain.
PENALTY = 4


def seeds(texts: list[bytes | None]) -> tuple[np.ndarray, ...]:
    """Sampled seeds: index of the text, hash, number of the first word and its byte offset."""
    texts, found = [t or b"" for t in texts], []
    for a, b in chunks(texts):
        data, starts, ends, first = word_spans(texts[a:b])
        counts = np.diff(first)
        windows = np.maximum(counts - SEED - WINDOW + 2, 0)
        if not windows.any():
            continue
        keys = shingles(safe_hashes(LOWER[data], starts, ends), SEED)
        at = np.unique(sampled(keys, WINDOW)[ranges(first[:-1], windows)])
        text = np.searchsorted(first, at, side="right") - 1
        begins = np.cumsum([0, *(len(t) + 1 for t in texts[a : b - 1])])
        found.append((text + a, keys[at].view(np.int64), at - first[text], starts[at] - begins[text]))
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else tuple(np.zeros(0, np.int64) for _ in range(4))


def mixed_runs(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs of neighbouring seeds, up to ``PASSAGE`` words long, that first occurred in different places.

    Reads the repeated seeds of whole documents, sorted by place.  The key of a
    run stands for its seeds and their distances, so it tells by itself whether
    the seeds' first occurrences are apart.
    """
    doc, place, word, offset, other, at = (rows[c].to_numpy() for c in ("doc_id", "place", "word", "offset", "other", "at_word"))
    seed = rows["seed"].to_numpy().view(np.uint64)
    # Where a text repeats itself, first occurrences lag behind by up to a period, which chains bridge.
    apart = np.cumsum(np.append(0, (other[1:] != other[:-1]) | (np.abs(np.diff(at - word)) > WINDOW)))
    i, key, found = np.arange(len(rows)), mix(seed), []
    for n in range(1, PASSAGE):
        inside = i + n < len(rows)
        i, key = i[inside], key[inside]
        j = i + n
        going = (doc[j] == doc[i]) & (place[j] - place[i] == n) & (word[j] + SEED - word[i] <= PASSAGE)
        i, j, key = i[going], j[going], key[going]
        key = mix(key + mix(seed[j] + (word[j] - word[i]).astype(np.uint64)))
        mixed = apart[j] != apart[i]
        a, b = i[mixed], j[mixed]
        found.append(pd.DataFrame({"run": key[mixed].view(np.int64), "doc_id": doc[a], "word": word[a], "offset": offset[a], "last_word": word[b], "last_offset": offset[b]}))
        if not len(i):
            break
    return pd.concat(found)


def best_chains(start: np.ndarray, end: np.ndarray, at: np.ndarray, at_end: np.ndarray) -> list[list[int]]:
    """Chains of segments that lie in the same order in both documents.

    A segment gains its length and a gap costs its mean length.  Segments come
    sorted by start; the tree holds, for the starts in the other document, the
    best chain so far with its ends added, from which the gap follows.
    """
    n = len(start)
    rank = np.unique(at, return_inverse=True)[1] + 1
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (n + 1)
    score, back = [0.0] * n, [-1] * n
    for i in range(n):
        best, k = (-np.inf, -1), int(rank[i]) - 1
        while k:
            best = max(best, tree[k])
            k &= k - 1
        score[i] = float(end[i] - start[i])
        if best[0] - (start[i] + at[i]) / 2 > 0:
            score[i] += best[0] - (start[i] + at[i]) / 2
            back[i] = best[1]
        value, k = (score[i] + (end[i] + at_end[i]) / 2, i), int(rank[i])
        while k <= n:
            tree[k] = max(tree[k], value)
            k += k & -k
    used, chains = set(), []
    for i in sorted(range(n), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(i)
            i = back[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def chain_matches(rows: pd.DataFrame) -> pd.DataFrame:
    """Chains of at least two seeds, from the matches of whole document pairs sorted by word."""
    doc, other, word, at = (rows[c].to_numpy() for c in ("doc_id", "other", "word", "at_word"))
    # Matches that continue on one diagonal are one segment.
    new = np.append(True, (doc[1:] != doc[:-1]) | (other[1:] != other[:-1]) | (at[1:] - word[1:] != at[:-1] - word[:-1]) | (word[1:] - word[:-1] > PASSAGE))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(rows)) - 1
    pair = np.flatnonzero(np.append(True, (doc[first][1:] != doc[first][:-1]) | (other[first][1:] != other[first][:-1])))
    ends = []
    for a, b in zip(pair.tolist(), [*pair[1:].tolist(), len(first)], strict=True):
        if b - a == 1:
            ends.append((first[a], last[a]))
            continue
        i, j = first[a:b], last[a:b]
        ends += [(i[c[0]], j[c[-1]]) for c in best_chains(word[i], word[j] + SEED, at[i], at[j] + SEED)]
    i, j = np.array(ends).T
    i, j = i[i != j], j[i != j]
    offset, at_offset = rows["offset"].to_numpy(), rows["at_offset"].to_numpy()
    return pd.DataFrame({"doc_id": doc[i], "other": other[i], "word": word[i], "start": offset[i], "end": offset[j], "at": at_offset[i], "at_end": at_offset[j]})


def in_order(places: np.ndarray) -> np.ndarray:
    """Indices of a longest increasing subsequence."""
    if (places[1:] > places[:-1]).all():
        return np.arange(len(places))
    ends: list[int] = []
    at: list[int] = []
    back = []
    for i, place in enumerate(places.tolist()):
        k = bisect_left(ends, place)
        back.append(at[k - 1] if k else -1)
        ends[k : k + 1], at[k : k + 1] = [place], [i]
    chain, i = [], at[-1]
    while i >= 0:
        chain.append(i)
        i = back[i]
    return np.array(chain[::-1])


def align(left: np.ndarray, right: np.ndarray, seeded: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Stretches of ``left`` that occur in ``right`` in order, but for few changed words.

    Words are equal along the diagonals of the chain's seeds, or where word
    triples that are unique on both sides lie in the same order.  A stretch
    ends where differing words cost more than the equal ones beyond them gain.
    """
    a, b = shingles(left, 3)[:-2], shingles(right, 3)[:-2]
    (ua, ia, ca), (ub, ib, cb) = (np.unique(x, return_index=True, return_counts=True) for x in (a, b))
    _, x, y = np.intersect1d(ua[ca == 1], ub[cb == 1], assume_unique=True, return_indices=True)
    i, j = ia[ca == 1][x], ib[cb == 1][y]
    order = np.argsort(i)
    i = i[order][in_order(j[order])]
    for shift in {x - y for x, y in seeded}:
        at = np.arange(max(0, shift), min(len(a), len(b) + shift))
        i = np.append(i, at[a[at] == b[at - shift]])
    same = np.bincount(i, minlength=len(left) + 1) - np.bincount(i + 3, minlength=len(left) + 1)
    equal = np.cumsum(same)[:-1] > 0
    for shift in {x - y for x, y in seeded}:
        at = np.arange(max(0, shift), min(len(left), len(right) + shift))
        equal[at[left[at] == right[at - shift]]] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[False], equal, [False]]).astype(np.int8)))
    # Every stretch scores best as it is: no start or end of it costs more than it gains.
    found: list[tuple[int, int, int, int]] = []
    score = until = 0
    for s, e in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        score -= PENALTY * (s - until)
        low, high = score, score + e - s
        k = len(found) - 1
        while k >= 0:
            if found[k][2] >= low:
                k -= 1
            elif found[k][3] < high:
                s, low = found[k][0], found[k][2]
                del found[k:]
                k -= 1
            else:
                break
        found.append((s, e, low, high))
        score, until = high, e
    return [(s, e) for s, e, *_ in found if e - s >= PART]


def hide_cut_words(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray, first: np.ndarray, base: np.ndarray, start: np.ndarray, last: np.ndarray, side: int) -> None:
    """Make the words at the edges of slices equal to no other, in place, where the text goes on beyond the edge.

    Copies are sliced at the same places, so parts of words would be equal and
    a passage could begin or end within a word, or even within a character.
    """
    before = np.minimum(start, MARGIN)
    i, j = first[:-1], first[1:] - 1
    goes_on = (start > MARGIN) & (begin[i] == base[:-1])
    hashes[i[goes_on]] = side
    # A slice that is shorter than asked for ends with its text.
    goes_on = (base[1:] - 1 - base[:-1] == before + last + MARGIN - start) & (end[j] == base[1:] - 1)
    hashes[j[goes_on]] = side


def repeated_passages(docs: DataFrame, words: int = PASSAGE) -> DataFrame:
    """Passages of at least ``words`` words that an earlier document holds, exactly or with small changes.

    Returns doc_id (of the later copy), start and end (offsets in the UTF-8
    text), n_words and sources (documents with a smaller doc_id that hold it or
    a part of it).  The first copy is never listed.  Null, empty and shorter
    texts hold no passage, rows without a doc_id take no part, and rows that
    repeat a doc_id aren't compared with each other.
    """
    docs = documents(docs).where("doc_id is not null").select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))

    def find(texts):
        text, seed, word, offset = seeds(texts)
        # The checksum keeps the texts of a repeated doc_id apart.
        sums = np.array([crc32(t) >> 1 for t in texts], np.int64) << 32
        place = sums[text] + np.arange(len(text)) - np.searchsorted(text, text)
        return text, (seed, place, word.astype(np.int32), offset.astype(np.int32))

    found = map_texts(docs, "seed long, place long, word int, offset int", find)
    first = found.groupBy("seed").agg(F.min(F.struct("doc_id", "word", "offset")).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = saved(found.join(first, "seed").selectExpr("seed", "doc_id", "place", "word", "offset", "first.doc_id other", "first.word at_word", "first.offset at_offset"))

    def runs(batches):
        for rows in whole_groups(batches, ["doc_id"]):
            yield mixed_runs(rows.drop_duplicates(["doc_id", "place"]))

    ordered = repeated.drop("at_offset").repartition("doc_id").sortWithinPartitions("doc_id", "place")
    mixed = saved(ordered.mapInPandas(runs, "run long, doc_id long, word int, offset int, last_word int, last_offset int"))
    first_run = mixed.groupBy("run").agg(F.min(F.struct("doc_id", "word", "offset", "last_word", "last_offset")).alias("first"), F.count("*").alias("n")).where("n > 1")
    ends = mixed.join(first_run, "run").where("doc_id > first.doc_id").selectExpr(
        "doc_id", "first.doc_id other",
        "stack(2, word, offset, first.word, first.offset, last_word, last_offset, first.last_word, first.last_offset) as (word, offset, at_word, at_offset)",
    )
    matches = repeated.where("doc_id > other").select("doc_id", "other", "word", "offset", "at_word", "at_offset").unionByName(ends)

    def chain(batches):
        for rows in whole_groups(batches, ["doc_id", "other"]):
            yield chain_matches(rows.drop_duplicates(["doc_id", "other", "word", "at_word"], ignore_index=True))

    ordered = matches.repartition("doc_id", "other").sortWithinPartitions("doc_id", "other", "word")
    chains = saved(ordered.mapInPandas(chain, "doc_id long, other long, word int, start int, end int, at int, at_end int"))

    def cut(start: str, end: str) -> F.Column:
        return F.expr(f"substring(text, greatest({start} - {MARGIN}, 0) + 1, {end} + {MARGIN} - greatest({start} - {MARGIN}, 0))")

    own = chains.join(docs, "doc_id").withColumn("left", cut("start", "end")).drop("text")
    both = own.join(docs.withColumnRenamed("doc_id", "other"), "other").withColumn("right", cut("at", "at_end")).drop("text")

    def verify(first_words, starts, ends, ats, at_ends, lefts, rights):
        rows, columns = [], []
        for a, b in chunks(lefts, 1 << 19):
            sides = []
            for texts in (lefts[a:b], rights[a:b]):
                data, begin, end, first = word_spans(texts)
                sides.append((safe_hashes(LOWER[data], begin, end), begin, end, first, np.cumsum([0, *(len(t) + 1 for t in texts)])))
            for side, (places, lasts) in enumerate(((starts, ends), (ats, at_ends))):
                hide_cut_words(*sides[side], np.array(places[a:b]), np.array(lasts[a:b]), side)
            (own, begin, end, at, base), (others, begin2, _, at2, base2) = sides
            for k in range(b - a):
                start, place = starts[a + k], ats[a + k]
                # A slice starts MARGIN bytes before the chain, or with the text.
                before, before2 = min(MARGIN, start), min(MARGIN, place)
                i, j, i2, j2 = at[k], at[k + 1], at2[k], at2[k + 1]
                seeded = [
                    (int(np.searchsorted(begin[i:j], base[k] + before + x)), int(np.searchsorted(begin2[i2:j2], base2[k] + before2 + y)))
                    for x, y in ((0, 0), (ends[a + k] - start, at_ends[a + k] - place))
                ]
                for s, e in align(own[i:j], others[i2:j2], seeded):
                    shift, offset = first_words[a + k] - seeded[0][0], start - before - int(base[k])
                    rows.append(a + k)
                    columns.append((s + shift, e + shift, int(begin[i + s]) + offset, int(end[i + e - 1]) + offset))
        return np.array(rows, np.int64), tuple(zip(*columns, strict=True)) if columns else ([], [], [], [])

    reads = ("word", "start", "end", "at", "at_end", "left", "right")
    parts = map_texts(both, "first int, until int, begins int, ends int", verify, keep=("doc_id", "other"), reads=reads)
    shared = parts.groupBy("doc_id").agg(F.collect_list(F.struct("first", "until", "begins", "ends", "other")).alias("parts"))

    def join(lists):
        rows, columns = [], []
        for k, parts in enumerate(lists):
            whole: list[dict] = []
            for p in sorted(parts, key=lambda p: (p["first"], p["until"])):
                if whole and p["first"] <= whole[-1]["until"] + 2:
                    last = whole[-1]
                    last["until"], last["ends"] = max(last["until"], p["until"]), max(last["ends"], p["ends"])
                    last["sources"].add(p["other"])
                else:
                    whole.append(p | {"sources": {p["other"]}})
            for p in whole:
                if p["until"] - p["first"] >= words:
                    rows.append(k)
                    columns.append((p["begins"], p["ends"], p["until"] - p["first"], sorted(p["sources"])))
        return np.array(rows, np.int64), tuple(zip(*columns, strict=True)) if columns else ([], [], [], [])

    return map_texts(shared, "start int, end int, n_words int, sources array<long>", join, reads=("parts",))


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents with the given passages cut out of ``text``; all rows and other columns stay."""
    spans = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    # Each kept part runs from the end of one passage to the start of the next.
    parts = F.expr("""transform(sequence(0, size(cuts)), i -> substring(cast(row.text as binary),
        if(i = 0, 0, cuts[i - 1].end) + 1, if(i = size(cuts), octet_length(row.text), cuts[i].start) - if(i = 0, 0, cuts[i - 1].end)))""")
    rest = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part)).cast("string")
    # The row's own columns are kept apart, whatever their names.
    held = docs.select("doc_id", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")).join(spans, "doc_id", "left")
    return held.select(F.col("row").withField("text", F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(rest)).alias("row")).select("row.*")


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with earlier ones."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
