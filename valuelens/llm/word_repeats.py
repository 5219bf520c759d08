"""Removal of word passages that earlier documents have, by doubling the windows compared.

Whole windows are dear to compare, so windows of half the length go first.
Only those that two documents share are extended to the full length, and what
is unique at one length never reaches the next.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from valuelens.llm.repeats import (ASK, SPANS, Finder, Runs, Sequence, by_bucket, local_leaders,
                                   message, single_windows, smallest_doc)
from valuelens.llm.text import Texts, hash_runs, hash_words, split_words


def _extended(seq: Sequence, runs: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of the runs: where it starts, a 128-bit hash, and its document.

    A window's hash joins those of its two halves, which overlap by a word if
    its length is odd.
    """
    start, of = single_windows(runs)
    half = (seq.window + 1) // 2
    pairs = np.empty((len(start), 2), dtype=np.uint64)
    for seed in (0, 1):
        halves = hash_runs(seq.symbols, half, seed)
        pairs[:, seed] = hash_runs(np.stack([halves[start], halves[start + seq.window - half]], 1).reshape(-1),
                                   2, seed)[::2] if len(start) else 0
    return start, pairs, seq.doc_ids[runs.doc[of]]


def drop_repeated_words(docs: DataFrame, window: int = 13, block_bytes: int = 4 << 20) -> DataFrame:
    """Per document, its words outside windows that also start in a document with a smaller ``doc_id``.

    Words are runs of characters other than ASCII white space. Windows have
    ``window`` words and are judged on the input, not on what is left. Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left with one
    space between them. A null text has no words; a text shorter than a window
    is kept whole. ``doc_id`` must be unique. A task
    holds about ``block_bytes`` of text at a time.
    """

    def read(table: pa.Table) -> Sequence:
        texts = Texts.of(table["text"])
        words = split_words(texts)
        return Sequence(hash_words(texts, words), words.first, table["doc_id"].to_numpy(), window,
                        (window + 1) // 2, hash_runs)

    def ask(block: int, buckets: int, seq: Sequence, runs: Runs) -> list[tuple]:
        start, pairs, doc = _extended(seq, runs)
        lead = local_leaders(pairs, doc)
        later = start[~lead]
        start, pairs, doc = start[lead], pairs[lead], doc[lead]
        order, at = by_bucket(pairs[:, 0], buckets)
        return [message(block, block, SPANS, later, later + window)] + [
            message(block, i, ASK, pairs[order[a:b]], doc[order[a:b]], start[order[a:b]])
            for i, (a, b) in enumerate(zip(at, at[1:])) if b > a]

    def answer(table: pa.Table) -> list[tuple]:
        rows = table.to_pylist()
        docs = [np.frombuffer(r["b"], np.int64) for r in rows]
        every = np.concatenate(docs)
        later = smallest_doc(np.frombuffer(b"".join(r["a"] for r in rows), np.uint64).reshape(-1, 2), every) < every
        at = np.cumsum([0, *map(len, docs)])
        out = []
        for r, a, b in zip(rows, at, at[1:]):
            start = np.frombuffer(r["c"], np.int64)[later[a:b]]
            out.append(message(r["block"], r["bucket"], SPANS, start, start + window))
        return out

    def result(table: pa.Table, seq: Sequence, gone: np.ndarray) -> pa.Table:
        texts = Texts.of(table["text"])
        words = split_words(texts)
        removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
        data, kept = texts.data.tobytes(), []
        keep = np.flatnonzero(~gone)
        at = np.searchsorted(keep, words.first)
        starts, ends = words.starts[keep].tolist(), words.ends[keep].tolist()
        for a, b in zip(at.tolist(), at[1:].tolist()):
            kept.append(b" ".join([data[x:y] for x, y in zip(starts[a:b], ends[a:b])]).decode())
        return pa.table({"doc_id": table["doc_id"], "n_words": words.counts.astype(np.int64),
                         "n_removed": np.diff(removed), "kept": pa.array(kept, pa.string())})

    return Finder(read, ask, answer).search(docs, result, "doc_id long, n_words long, n_removed long, kept string",
                                             block_bytes)
