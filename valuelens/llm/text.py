"""Words and their hashes for whole Arrow batches of text, without a loop per word.

A batch's texts lie behind each other in one UTF-8 buffer; every function here
works on that buffer with numpy. Words are split at ASCII bytes only, which
never occur inside a multi-byte character.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _RANDOM.integers(1, 2**63, (2, 256), dtype=np.uint64) | np.uint64(1)
_OFFSET = _RANDOM.integers(1, 2**63, (2, 64), dtype=np.uint64) | np.uint64(1)
_SPAN = 1 << 16


def _powers(base: int) -> np.ndarray:
    out = np.ones(_SPAN + 1, dtype=np.uint64)
    np.cumprod(np.full(_SPAN, base, dtype=np.uint64), out=out[1:])
    return out


_STEP = 0x9E3779B97F4A7C15
_POWER = _powers(_STEP)
_INVERSE = _powers(pow(_STEP, -1, 2**64))

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.isin(np.arange(256), [32, *range(9, 14)])
#: ASCII bytes that are neither lower-case letters nor digits.
NOT_ALNUM = (np.arange(256) < 128) & ~np.isin(np.arange(256), [*range(48, 58), *range(97, 123)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Texts:
    """Texts behind each other: the bytes, and where each text starts (and the last ends)."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Texts:
        """Null texts count as empty; ``lower`` turns A-Z into a-z."""
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
        column = column.cast(pa.large_string()).fill_null("")
        _, bounds, data = column.buffers()
        bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1] \
            if len(column) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
        return cls(_LOWER[data] if lower else data, bounds - bounds[0])


@dataclass
class Words:
    """All words of some texts: where each starts and ends, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1, dtype=np.int32), self.counts)


def split_words(texts: Texts, breaks: np.ndarray = WHITE) -> Words:
    """Maximal runs of bytes outside ``breaks``, never across two texts."""
    inside = ~breaks[texts.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = np.flatnonzero(np.diff(texts.bounds))
    at, last = texts.bounds[full], texts.bounds[full + 1] - 1
    begins[at], ends[last] = inside[at], inside[last]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, texts.bounds))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_words(texts: Texts, words: Words, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word's bytes; seeds 0 and 1 are independent."""
    out = np.empty(len(words.starts), dtype=np.uint64)
    at, value = 0, _BYTE[seed]
    while at < len(out):
        base = words.starts[at]
        to = int(np.searchsorted(words.ends, base + _SPAN, "right"))
        if to == at:  # one word longer than the tables
            out[at] = xxhash.xxh3_64_intdigest(texts.data[base:words.ends[at]].tobytes(), seed)
            at += 1
            continue
        part = texts.data[base:words.ends[to - 1]]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(value[part] * _POWER[:len(part)], out=sums[1:])
        starts, ends = words.starts[at:to] - base, words.ends[at:to] - base
        out[at:to] = (sums[ends] - sums[starts]) * _INVERSE[starts]
        at = to
    return mixed(out)


def hash_runs(values: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` (at most 64) neighbouring values."""
    n = max(0, len(values) - length + 1)
    out = np.zeros(n, dtype=np.uint64)
    for j in range(length):
        out += values[j:j + n] * _OFFSET[seed][j]
    return mixed(out)


def runs_within(owner: np.ndarray, length: int) -> np.ndarray:
    """Whether the run of ``length`` words at each position stays in one text."""
    n = max(0, len(owner) - length + 1)
    return owner[:n] == owner[length - 1:length - 1 + n]


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the half-open intervals."""
    change = np.bincount(starts, minlength=size + 1)[:size + 1].astype(np.int64)
    change -= np.bincount(ends, minlength=size + 1)[:size + 1]
    return np.cumsum(change[:size]) > 0
