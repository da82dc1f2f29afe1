"""Packing tokenized documents into training sequences of fixed capacity.

Documents longer than a sequence are cut so that every piece but the first
fills one.  The other pieces are dealt to partitions of bounded size, and each
partition packs its own by best-fit decreasing.  Dual feasible functions give a
lower bound on the sequences that all pieces need.  While the whole is above it,
partitions whose sequences have room for one less give up theirs, even if they
can't be packed better by themselves: small pieces of others may fill them.  They
are mixed and packed again in partitions of twice the size.  A new packing
counts only if it takes fewer sequences than the one it replaces.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkit.llm.arrays import ranges
from feedkit.llm.bpe import encoded
from feedkit.llm.frames import documents, map_texts, saved
from feedkit.session import ship_package

CAPACITY = 1024
#: Pieces that one task packs at first, give or take the evenness of a random deal; each exchange doubles it.
PARTITION_PIECES = 100_000
EXCHANGES = 3


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing of these lengths needs."""
    return histogram_bound(np.bincount(lengths, minlength=capacity + 1), capacity)


def histogram_bound(count: np.ndarray, capacity: int) -> int:
    """The bound from the number of pieces of each length, by the best of two families of dual feasible functions.

    The first lifts lengths above capacity - t to a full sequence and drops
    those below t; the second rounds lengths to multiples of capacity / k.
    """
    size = np.arange(capacity + 1)
    best = 0
    for t in range(capacity // 2 + 1):
        value = np.where(size > capacity - t, capacity, np.where(size < t, 0, size))
        best = max(best, -(-int(count @ value) // capacity))
    for k in range(1, 33):
        whole = (size * (k + 1)) % capacity == 0
        value = np.where(whole, size * k, (size * (k + 1)) // capacity * capacity)
        best = max(best, -(-int(count @ value) // (capacity * k)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece, and the number of sequences.

    Open sequences are kept by the room they have left; the bits of one
    integer tell which amounts of room occur.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = n = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at, n = capacity, n, n + 1
        sequence[i], offset[i] = at, capacity - room
        left = room - length
        if left:
            open_by_room[left].append(at)
            rooms |= 1 << left
    return sequence, offset, n


def pack(pieces: DataFrame, capacity: int = CAPACITY, partition_pieces: int = PARTITION_PIECES, exchanges: int = EXCHANGES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Pieces lie in their sequence without gaps from offset 0.  An empty table
    stays empty.  Columns named piece_id, sequence_id or offset are replaced.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    pieces = saved(pieces.drop("sequence_id", "offset").withColumn("piece_id", F.monotonically_increasing_id()))
    full = pieces.where(F.col("length") == capacity).select("piece_id", F.col("piece_id").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    # At first, every piece has a sequence of its own.
    rest = pieces.where(F.col("length") < capacity).select("piece_id", F.col("length").cast("long").alias("length"), F.col("piece_id").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        ids, lengths = group["piece_id"].to_numpy(), group["length"].to_numpy()
        names, sequence = np.unique(group["sequence_id"].to_numpy(), return_inverse=True)
        offset = group["offset"].to_numpy()
        packed, places, n = best_fit_decreasing(lengths, capacity)
        if n < len(names):
            sequence, offset, names = packed, places, np.zeros(n, np.int64)
            # A sequence is named after its first piece, so that names differ between partitions.
            names[sequence[offset == 0]] = ids[offset == 0]
        # Pieces that fill their sequences have nothing to gain from others.
        gap = len(names) - (-(-int(lengths.sum()) // capacity))
        return pd.DataFrame({"piece_id": ids, "length": lengths, "sequence_id": names[sequence], "offset": offset, "open": gap > 0})

    done = full
    for turn in range(exchanges + 1):
        parts = max(1, -(-rest.count() // (partition_pieces << turn)))
        dealt = rest.withColumn("part", F.pmod(F.xxhash64("sequence_id", F.lit(turn)), F.lit(parts)))
        packed = saved(dealt.groupBy("part").applyInPandas(run, "piece_id long, length long, sequence_id long, offset long, open boolean"))
        count = np.zeros(capacity + 1, np.int64)
        for length, n in rest.groupBy("length").count().collect():  # one row per length
            count[length] = n
        certified = packed.where("offset = 0").count() <= histogram_bound(count, capacity)
        last = certified or parts == 1 or turn == exchanges
        done = done.unionByName((packed if last else packed.where(~F.col("open"))).select("piece_id", "sequence_id", "offset"))
        if last:
            break
        rest = packed.where("open").drop("open")
    return pieces.join(done, "piece_id").drop("piece_id")


def token_pieces(docs: DataFrame, vocabulary: str, end_token: int, capacity: int = CAPACITY) -> DataFrame:
    """Documents as pieces of ``capacity`` tokens at most: doc_id, piece, start, length, ids_crc32.

    A document is its token ids and the end token; a null text has the end
    token alone.  If it is longer than a sequence, its first piece takes what
    the full ones leave.  Every input row is cut by itself, repeated or not.
    """

    def run(texts: Sequence[str | None]):
        counts, starts, lengths, sums = [], [], [], []
        for ids in encoded(texts, vocabulary):
            data = np.append(ids, end_token).astype("<u4")
            first = len(data) % capacity or capacity
            cuts = [0, *range(first, len(data) + 1, capacity)]
            counts.append(len(cuts) - 1)
            starts += cuts[:-1]
            lengths += np.diff(cuts).tolist()
            sums += [crc32(data[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
        counts = np.array(counts)
        return np.repeat(np.arange(len(counts)), counts), (ranges(np.zeros(len(counts), np.int64), counts).astype(np.int32), starts, lengths, sums)

    return map_texts(documents(docs), "piece int, start long, length long, ids_crc32 long", run)


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document, tokenized by the tokenizer of the folder TOKENIZER_DIR, into sequences of 1024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary, end_token=2))
