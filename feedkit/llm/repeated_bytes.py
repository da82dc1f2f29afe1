"""Removing long byte strings that occur earlier in the corpus.

Every byte that lies in a string of ``size`` bytes with an earlier occurrence
goes; the first occurrence stays.  The suffixes of the whole corpus are never
sorted in one place.  Each window of ``size`` bytes names an anchor, the short
string within it whose hash is smallest.  Equal windows have equal anchors, so
windows that share an anchor hold all matches among themselves.  Consecutive
windows with one anchor travel as one stretch, at first by its hashes alone:
most anchors occur once and most shared stretches are equal throughout, which
settles them.  Only stretches that share an anchor and differ are compared by
their bytes.

That comparison sorts the suffixes, up to ``size`` bytes, and builds the array
of longest previous factors.  The earlier suffix that shares most with a given
one is its nearest neighbour in suffix order, on one side or the other, that
starts earlier in the corpus.  Where that match has ``size`` bytes, they go.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkit.llm.arrays import chunks, ranges, running_sums, sampled, span_hashes, whole_groups
from feedkit.llm.frames import documents, map_texts, saved

ANCHOR_BYTES = 24
#: Suffixes that are compared byte by byte at a time.
COMPARED_AT_A_TIME = 1 << 16


def stretches(texts: list[bytes | None], size: int, anchor_bytes: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows with one anchor: index of the text, start, length, hash of the anchor and of the stretch."""
    found = []
    texts = [t or b"" for t in texts]
    for a, b in chunks(texts):
        part = texts[a:b]
        lengths = np.fromiter(map(len, part), np.int64, b - a)
        begins = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(part), np.uint8)
        windows = np.maximum(lengths - size + 1, 0)
        if not windows.any():
            continue
        sums = running_sums(data)
        at = np.arange(len(data) - anchor_bytes + 1)
        keys = span_hashes(sums, at, at + anchor_bytes)
        starts = ranges(begins, windows)
        anchor = sampled(keys, size - anchor_bytes + 1)[starts]
        cuts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        first, last = starts[cuts], starts[np.append(cuts[1:], len(starts)) - 1]
        text = np.searchsorted(begins, first, side="right") - 1
        found.append((text + a, first - begins[text], last - first + size, keys[anchor[cuts]].view(np.int64), span_hashes(sums, first, last + size).view(np.int64)))
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else tuple(np.zeros(0, np.int64) for _ in range(5))


def later_copies(keys: list[np.ndarray], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by keys and place, and which rows in it have an equal key earlier in the corpus."""
    order = np.lexsort((start, doc, *keys[::-1]))
    new = np.append(True, np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)) if len(order) else np.zeros(0, bool)
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    # A row that is given twice is no copy of itself.
    return order, (doc[order] != doc[order][first]) | (start[order] != start[order][first])


def smaller_before(numbers: list[int]) -> np.ndarray:
    """For each place, the nearest one before it that holds a smaller number; -1 where there is none."""
    found: list[int] = []
    for i, number in enumerate(numbers):
        near = i - 1
        while near >= 0 and numbers[near] > number:
            near = found[near]
        found.append(near)
    return np.array(found, np.int64)


def longest_previous_factors(suffixes: np.ndarray) -> np.ndarray:
    """For suffixes in corpus order, one a row: how many leading bytes each shares with an earlier one at most.

    The last byte of every row closes it and isn't compared.
    """
    order = np.argsort(suffixes.view(f"S{suffixes.shape[1]}").ravel(), kind="stable")
    longest = np.zeros(len(order), np.int64)
    before = smaller_before(order.tolist())
    after = len(order) - 1 - smaller_before(order[::-1].tolist())[::-1]
    for near in (before, np.where(after < len(order), after, -1)):
        matched = np.flatnonzero(near >= 0)
        for i in range(0, len(matched), COMPARED_AT_A_TIME):
            part = matched[i : i + COMPARED_AT_A_TIME]
            same = suffixes[order[part]] == suffixes[order[near[part]]]
            same[:, -1] = False
            longest[order[part]] = np.maximum(longest[order[part]], same.argmin(axis=1))
    return longest


def repeated_windows(contexts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that have an earlier occurrence, for stretches in corpus order: index of the stretch and start in it."""
    lengths = np.fromiter(map(len, contexts), np.int64, len(contexts))
    begins = np.cumsum(lengths) - lengths
    data = np.frombuffer(b"".join(contexts), np.uint8)
    starts = ranges(begins, lengths - size + 1)
    # A closing byte keeps trailing zeros significant in numpy's strings.
    suffixes = np.ones((len(starts), size + 1), np.uint8)
    suffixes[:, :size] = np.lib.stride_tricks.sliding_window_view(data, size)[starts]
    found = starts[longest_previous_factors(suffixes) == size]
    text = np.searchsorted(begins, found, side="right") - 1
    return text, found - begins[text]


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by spans."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]


def remove_repeats(docs: DataFrame, size: int = 100, anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """Each document without its repeated bytes: doc_id, n_bytes, kept (binary) and spans (the start and end of removed runs).

    Texts count as UTF-8; null texts are empty.  Earlier means a smaller
    doc_id, or an earlier start in the same document.  Rows without a doc_id
    have no place in that order and stay whole.  Rows that repeat a doc_id are
    taken for the same document, so they are no copies of each other.
    """
    docs = documents(docs).select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    known, unknown = docs.where("doc_id is not null"), docs.where("doc_id is null")

    def cut(ids, texts):
        text, start, length, anchor, context = stretches(texts, size, anchor_bytes)
        # Copies within the batch are settled here, so that a string found everywhere reaches the shuffle once per batch.
        order, copy = later_copies([anchor, context], np.array(ids, np.int64)[text], start)
        copied = np.empty(len(order), bool)
        copied[order] = copy
        return text, (start.astype(np.int32), length.astype(np.int32), np.where(copied, context ^ start, anchor), context, copied)

    runs = map_texts(known, "start int, length int, anchor long, context long, copied boolean", cut, reads=("doc_id", "text"))

    def settle(batches):
        for rows in whole_groups(batches, ["anchor"]):
            done = rows["copied"].to_numpy(bool)
            yield rows.loc[done, ["doc_id", "start", "length", "anchor"]].assign(open=False)
            rows = rows[~done]
            anchor, context = rows["anchor"].to_numpy(), rows["context"].to_numpy()
            order, copy = later_copies([anchor, context], rows["doc_id"].to_numpy(), rows["start"].to_numpy())
            if not len(order):
                continue
            a, c = anchor[order], context[order]
            cuts = np.flatnonzero(np.append(True, a[1:] != a[:-1]))
            group = np.repeat(np.arange(len(cuts)), np.diff(np.append(cuts, len(a))))
            differs = c[cuts][group] != c[np.append(cuts[1:], len(a)) - 1][group]
            use = copy | differs
            yield rows.iloc[order[use]][["doc_id", "start", "length", "anchor"]].assign(open=~copy[use])

    ordered = runs.repartition("anchor").sortWithinPartitions("anchor")
    marks = saved(ordered.mapInPandas(settle, "doc_id long, start int, length int, anchor long, open boolean"))

    wanted = marks.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "anchor")).alias("wanted"))
    pieces = known.join(wanted, "doc_id").select("doc_id", "text", F.explode("wanted").alias("w"))
    pieces = pieces.select("doc_id", "w.start", "w.anchor", F.expr("substring(text, w.start + 1, w.length)").alias("bytes"))

    def compare(batches):
        for rows in whole_groups(batches, ["anchor"]):
            rows = rows.drop_duplicates(["doc_id", "start"]).sort_values(["doc_id", "start"])
            text, at = repeated_windows(rows["bytes"].tolist(), size)
            if len(text):
                # Neighbouring windows of one stretch make one span.
                new = np.append(True, (text[1:] != text[:-1]) | (at[1:] != at[:-1] + 1))
                last = np.append(np.flatnonzero(new)[1:], len(text)) - 1
                start = rows["start"].to_numpy()[text[new]] + at[new]
                yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[text[new]], "start": start, "length": at[last] - at[new] + size})

    compared = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compare, "doc_id long, start int, length int")
    spans = marks.where("not open").select("doc_id", "start", "length").unionByName(compared)
    spans = spans.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("length").alias("lengths"))

    def remove(texts, starts, lengths):
        kept, removed = [], []
        for text, start, length in zip(texts, starts, lengths, strict=True):
            runs = []
            if start:
                start = np.array(start)
                runs = [(a, min(b, len(text))) for a, b in zip(*(x.tolist() for x in merged(start, start + np.array(length))), strict=True) if a < len(text)]
            edges = [0, *(x for run in runs for x in run), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)) if runs else text)
            removed.append([{"start": a, "end": b} for a, b in runs])
        return None, ([len(t) for t in texts], kept, removed)

    schema = "n_bytes long, kept binary, spans array<struct<start: int, end: int>>"
    empty = F.array().cast("array<int>")
    rows = known.join(spans, "doc_id", "left").unionByName(unknown.select("*", empty.alias("starts"), empty.alias("lengths")))
    return map_texts(rows, schema, remove, reads=("text", "starts", "lengths"))


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occur earlier: counts and a digest of the rest."""
    rest = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    return rest.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
