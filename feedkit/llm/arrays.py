"""Numpy building blocks shared by the text operators.

Texts of one batch are laid end to end in a single array, so that hashing and
windowing run over all of them at once; every function here works on such an
array and never on more than one batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pandas as pd

#: Characters or bytes that are worked on at once, unless one text is longer.
CHUNK = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def chunks(texts: Sequence, limit: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts whose lengths add up to ``limit`` at most, or one longer text."""
    start = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > limit:
            yield start, i
            start, total = i, 0
        total += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK + 4096), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= 4 * CHUNK:
            _powers[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` times powers of an odd base (mod 2^64), from which any span's hash follows."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(values)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end) of the array behind ``sums``; equal spans hash alike."""
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts])


#: Longer spans are hashed anew: in long self-similar ones, sums of powers modulo 2^64 can cancel out.
LONG_SPAN = 256


def safe_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Like ``span_hashes`` over ``values``, but safe for spans of any length, each of which is read whole."""
    hashes = span_hashes(running_sums(values), starts, ends)
    for i in np.flatnonzero(ends - starts > LONG_SPAN).tolist():
        hashes[i] = int.from_bytes(blake2b(values[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    return hashes


_WORD = np.ones(256, bool)
_WORD[[0x20, *range(0x09, 0x0E)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_spans(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs without white space) of UTF-8 texts: all bytes, word starts and ends, and where each text's words begin."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = _WORD[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    begins = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=begins[1:])
    return data, starts, ends, np.searchsorted(starts, begins)


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, A to Z lower-cased, and where each text's words begin in that array."""
    data, starts, ends, first = word_spans(texts)
    return safe_hashes(LOWER[data], starts, ends), first


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` consecutive word hashes, one for each start; words beyond the end count as absent."""
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    h = np.zeros(len(words), np.uint64)
    for j in range(size):
        h = h * np.uint64(_BASE) + padded[j : j + len(words)]
    return mix(h)


def window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """Smallest key of every ``width`` consecutive keys."""
    done, low = 1, keys
    while done < width:
        step = min(done, width - done)
        low = np.minimum(low[:-step], low[step:])
        done += step
    return low


def sampled(keys: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` keys, the position of its smallest, the leftmost of equals.

    Equal windows choose the same relative position, so whatever two texts
    share over a whole window, they share a sampled position of it.
    """
    bits = np.uint64(max(1, int(len(keys)).bit_length()))
    low = np.uint64((1 << int(bits)) - 1)
    tagged = (keys & ~low) | np.arange(len(keys), dtype=np.uint64)
    return (window_minima(tagged, width) & low).astype(np.int64)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers of the ranges [start, start + count), one after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def whole_groups(batches: Iterable[pd.DataFrame], key: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Frames that hold whole groups, from batches of a partition that is sorted by ``key``."""
    key, held = list(key), []
    for batch in batches:
        if not len(batch):
            continue
        same = (batch[key] == batch[key].iloc[-1]).all(axis=1).to_numpy()
        cut = len(batch) - int(np.argmin(same[::-1])) if not same.all() else 0
        if cut == 0 and held and not (held[-1][key].iloc[-1] == batch[key].iloc[0]).all():
            yield pd.concat(held, ignore_index=True)
            held = []
        if cut:
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held = []
        held.append(batch.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def each_group(frame: pd.DataFrame, key: Sequence[str], apply: Callable[[pd.DataFrame], pd.DataFrame | None]) -> Iterator[pd.DataFrame]:
    """Apply a function to each run of rows that are equal in ``key``."""
    values = frame[list(key)].to_numpy()
    cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(frame)], strict=True):
        found = apply(frame.iloc[a:b])
        if found is not None and len(found):
            yield found
