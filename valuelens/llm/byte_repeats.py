"""Removal of long byte strings that earlier documents have, by suffix arrays.

In a suffix array, all occurrences of a string stand next to each other. Those
that begin with the same bytes are compared by document: all but the earliest
document's go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from valuelens.llm.repeats import (ASK, SPANS, Finder, Runs, Sequence, by_bucket, hash_bytes,
                                   local_leaders, message)
from valuelens.llm.text import Texts

_SHORT = 25
_RUN = 32


def suffix_array(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes at ``starts`` by their first ``length`` bytes (at least 8, all within ``data``).

    The second array tells which suffixes, in that order, begin otherwise than the one before.
    """
    padded = np.append(data, np.zeros(7, np.uint8))
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view(">u8").ravel().astype(np.uint64)
    key, done = eight[starts], 8
    order = np.argsort(key)
    ranked = key[order]
    while True:
        new = np.ones(len(order), dtype=bool)
        new[1:] = ranked[1:] != ranked[:-1]
        if done == length:
            return order, new
        # Suffixes that agree so far share a rank; the next four bytes tell them apart.
        done = min(done + 4, length)
        key = np.cumsum(new).astype(np.uint64) << np.uint64(32) | eight[starts[order] + done - 4] >> np.uint64(32)
        again = np.argsort(key)
        order, ranked = order[again], key[again]


def drop_repeated_bytes(docs: DataFrame, length: int = 50, block_bytes: int = 4 << 20) -> DataFrame:
    """Per document, its bytes outside strings that also start in a document with a smaller ``doc_id``.

    Strings have ``length`` (at least 32) UTF-8 bytes, never cross documents and
    are judged on the input, not on what is left. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed stretches) and
    ``kept``, the bytes left, which may begin or end inside a character. A null
    text is empty; a shorter text is kept whole. ``doc_id`` must be unique. A task
    holds about ``block_bytes`` of text at a time.
    """

    def read(table: pa.Table) -> Sequence:
        texts = Texts.of(table["text"])
        return Sequence(texts.data, texts.bounds, table["doc_id"].to_numpy(), length, _SHORT, hash_bytes)

    def ask(block: int, buckets: int, seq: Sequence, runs: Runs) -> list[tuple]:
        # Text that repeats itself makes long runs; cut, their parts recur and are sent once.
        parts = -(-(runs.end - runs.first) // _RUN)
        of = np.repeat(np.arange(len(parts)), parts)
        first = runs.first[of] + _RUN * (np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts))
        runs = Runs(first, np.minimum(first + _RUN, runs.end[of]), runs.key[of], runs.doc[of])
        end = runs.end + length - 1
        data = memoryview(np.ascontiguousarray(seq.symbols))
        pairs = np.frombuffer(b"".join([xxhash.xxh3_128_digest(data[a:b]) for a, b in zip(
            runs.first.tolist(), end.tolist())]), np.uint64).reshape(-1, 2)
        doc = seq.doc_ids[runs.doc]
        lead = local_leaders(pairs, doc)
        rows = [message(block, block, SPANS, runs.first[~lead], end[~lead])]
        start, end, doc = runs.first[lead], end[lead], doc[lead]
        order, at = by_bucket(runs.key[lead], buckets)
        for i, (a, b) in enumerate(zip(at, at[1:])):
            if b > a:
                chosen = order[a:b]
                text = b"".join([data[x:y] for x, y in zip(start[chosen].tolist(), end[chosen].tolist())])
                rows.append(message(block, i, ASK, np.frombuffer(text, np.uint8), doc[chosen], start[chosen],
                                    (end - start)[chosen].astype(np.int32)))
        return rows

    def answer(table: pa.Table) -> list[tuple]:
        rows = table.to_pylist()
        data = np.frombuffer(b"".join(r["a"] for r in rows), np.uint8)
        doc, place = (np.frombuffer(b"".join(r[c] for r in rows), np.int64) for c in "bc")
        size = np.frombuffer(b"".join(r["d"] for r in rows), np.int32).astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum(size)])
        windows = size - length + 1
        piece = np.repeat(np.arange(len(size)), windows)
        at = np.repeat(bounds[:-1] - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
        order, new = suffix_array(data, at, length)
        first, owner = np.flatnonzero(new), doc[piece]
        earliest = np.minimum.reduceat(owner[order], first)
        later = np.empty(len(at), dtype=bool)
        later[order] = owner[order] > np.repeat(earliest, np.diff(np.append(first, len(at))))
        # Neighbouring windows that are all to go make one span.
        follows = np.zeros(len(at) + 1, dtype=bool)
        follows[1:-1] = later[1:] & later[:-1] & (piece[1:] == piece[:-1])
        start = place[piece] + at - bounds[piece]
        head, tail = np.flatnonzero(later & ~follows[:-1]), np.flatnonzero(later & ~follows[1:])
        parts = np.searchsorted(piece[head], np.cumsum([0, *[len(r["b"]) // 8 for r in rows]]))
        return [message(r["block"], r["bucket"], SPANS, start[head[a:b]], start[tail[a:b]] + length)
                for r, a, b in zip(rows, parts, parts[1:]) if b > a]

    def result(table: pa.Table, seq: Sequence, gone: np.ndarray) -> pa.Table:
        removed = np.concatenate([[0], np.cumsum(gone)])[seq.bounds]
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edge = seq.bounds[:-1][np.diff(seq.bounds) > 0]
        begins[edge] = gone[edge]
        spans = np.concatenate([[0], np.cumsum(begins)])[seq.bounds]
        kept = seq.symbols[~gone]
        at = seq.bounds - removed
        return pa.table({
            "doc_id": table["doc_id"], "n_bytes": np.diff(seq.bounds), "n_removed": np.diff(removed),
            "n_spans": np.diff(spans),
            "kept": pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [
                None, pa.py_buffer(at), pa.py_buffer(kept)]).cast(pa.binary())})

    return Finder(read, ask, answer, sift=True).search(
        docs, result, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary",
        block_bytes)
