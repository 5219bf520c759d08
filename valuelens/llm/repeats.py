"""Text that earlier documents already have, found by exchanging short keys between blocks of documents.

Documents are dealt into blocks that one task can hold. A block asks about its
content in rounds, and the tasks that answer see only keys from all blocks:

1. Is this long stretch (cut where the content says so) also in an earlier
   document? Most copied text is settled here.
2. Of what is left, which short keys, one of which lies in every window, occur
   in two documents or more?
3. Which whole windows behind those keys started in an earlier document?

A search that sends text in the third round first asks, by hashes alone, which of
those windows occur in two documents or more. What surrounds a popular passage
differs between documents, so it stays where it is.

Within a block each key is sent once, however many documents share it, so no
task gathers a popular passage. The documents cross the network once: every
round reads the same shuffled blocks. What a round settled travels along with
the next one's questions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.llm.text import covered, mixed

MESSAGE = pa.schema([("block", pa.int32()), ("bucket", pa.int32()), ("kind", pa.int32()),
                     ("a", pa.binary()), ("b", pa.binary()), ("c", pa.binary()), ("d", pa.binary())])
_MESSAGE = "block int, bucket int, kind int, a binary, b binary, c binary, d binary"
#: What a message holds: an open question, or what the rounds settled.
ASK, STRETCHES, KEYS, SPANS, WINDOWS = range(5)
_SLICE = 1 << 20
_PART = 1 << 15


@dataclass
class Sequence:
    """The symbols (bytes or word hashes) of a block's documents, and how to hash ``short`` of them."""

    symbols: np.ndarray
    bounds: np.ndarray
    doc_ids: np.ndarray
    window: int
    short: int
    gram: Callable[[np.ndarray, int], np.ndarray]


@dataclass
class Runs:
    """Neighbouring windows that share their key, the smallest hash of a short run in them."""

    first: np.ndarray
    end: np.ndarray
    key: np.ndarray
    doc: np.ndarray  # the document's number in its block


def single_windows(runs: Runs) -> tuple[np.ndarray, np.ndarray]:
    """Every window of the runs: where it starts, and the number of its run."""
    n = runs.end - runs.first
    start = np.repeat(runs.first - np.cumsum(n) + n, n) + np.arange(n.sum())
    return start, np.repeat(np.arange(len(n)), n)


def narrowed(runs: Runs, keep: np.ndarray) -> Runs:
    """The runs' parts whose windows, in the order of ``single_windows``, are all to be kept."""
    start, of = single_windows(runs)
    follows = np.zeros(len(start) + 1, dtype=bool)
    follows[1:-1] = keep[1:] & keep[:-1] & (of[1:] == of[:-1])
    head = np.flatnonzero(keep & ~follows[:-1])
    return Runs(start[head], start[keep & ~follows[1:]] + 1, runs.key[of[head]], runs.doc[of[head]])


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbouring values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = np.minimum(values[:len(values) - step], values[step:])
        done += step
    return values


def find_runs(seq: Sequence) -> Runs:
    """All runs of windows, document by document; the same content gives the same runs."""
    parts, at, n = [], 0, len(seq.bounds) - 1
    while at < n:
        to = min(n, max(at + 1, int(np.searchsorted(seq.bounds, seq.bounds[at] + _SLICE, "right")) - 1))
        base, bounds = seq.bounds[at], seq.bounds[at:to + 1] - seq.bounds[at]
        if bounds[-1] >= seq.window:
            symbols = seq.symbols[base:seq.bounds[to]]
            key = sliding_min(seq.gram(symbols, seq.short), seq.window - seq.short + 1)
            last = np.maximum(bounds[1:] - seq.window + 1, bounds[:-1])
            head = np.ones(len(key), dtype=bool)
            head[1:] = key[1:] != key[:-1]
            head[bounds[:-1][last > bounds[:-1]]] = True
            head &= covered(bounds[:-1], last, len(key))
            first = np.flatnonzero(head)
            doc = np.searchsorted(bounds, first, "right") - 1
            end = np.minimum(np.append(first[1:], len(key)), last[doc])
            # Smallest hashes are small numbers; mixed, they spread over all buckets.
            parts.append((first + base, end + base, mixed(key[first]), doc + at))
        at = to
    if not parts:
        return Runs(*(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.int64)))
    return Runs(*map(np.concatenate, zip(*parts)))


def _stretches(seq: Sequence, runs: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of runs: each one's first run, its windows' end, and a 128-bit hash of its content."""
    head = (runs.key & np.uint64(7)) == 0
    head[:1] = True
    head[1:] |= runs.doc[1:] != runs.doc[:-1]
    first = np.flatnonzero(head)
    end = runs.end[np.append(first[1:], len(runs.end)) - 1] if len(first) else first
    size, data = seq.symbols.itemsize, memoryview(np.ascontiguousarray(seq.symbols)).cast("B")
    digest = xxhash.xxh3_128_digest
    hashes = b"".join([digest(data[a:b]) for a, b in zip(
        (runs.first[first] * size).tolist(), ((end + seq.window - 1) * size).tolist())])
    return first, end, np.frombuffer(hashes, np.uint64).reshape(-1, 2)


def first_of_equal(pairs: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by 128-bit key, then document; and where each key begins in that order."""
    order = np.lexsort((docs, pairs[:, 1], pairs[:, 0]))
    ranked = pairs[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (ranked[1:] != ranked[:-1]).any(axis=1)
    return order, np.flatnonzero(new)


def smallest_doc(pairs: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each entry, the smallest document among those with the same key."""
    order, new = first_of_equal(pairs, docs)
    out = np.empty(len(docs), dtype=docs.dtype)
    out[order] = np.repeat(docs[order][new], np.diff(np.append(new, len(order))))
    return out


def bucket_bounds(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's share of ascending 64-bit keys begins."""
    limit = [(number << 64) // buckets for number in range(1, buckets)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(limit, np.uint64)), [len(keys)]]).astype(np.int64)


def message(block: int, bucket: int, kind: int, *parts: np.ndarray) -> tuple:
    data = [np.ascontiguousarray(p).tobytes() for p in parts]
    return (block, bucket, kind, *data, *[None] * (4 - len(data)))


def messages(rows: list[tuple]) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(MESSAGE)
    return pa.Table.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, MESSAGE)], schema=MESSAGE)


def settled_bits(answers: pa.Table, kind: int, sizes: np.ndarray | None = None) -> np.ndarray:
    """Settled bits of one kind, buckets in order; ``sizes`` cuts each bucket's padding."""
    rows = sorted((r["bucket"], r["a"]) for r in answers.select(["bucket", "kind", "a"]).to_pylist() if r["kind"] == kind)
    bits = [np.unpackbits(np.frombuffer(data, np.uint8), count=None if sizes is None else int(sizes[bucket]))
            for bucket, data in rows]
    return np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool)


@dataclass
class Finder:
    """The rounds of one search; ``read`` turns a block of documents into symbols.

    ``ask_windows`` gets the runs that may hold repeated windows and returns
    question rows and the spans already known; ``answer_windows`` answers all
    blocks' rows of a bucket with spans. With ``sift``, only runs of windows that
    occur in two documents or more reach ``ask_windows``.
    """

    read: Callable[[pa.Table], Sequence]
    ask_windows: Callable[[int, int, Sequence, Runs], list[tuple]]
    answer_windows: Callable[[pa.Table], list[tuple]]
    sift: bool = False

    def _block(self, table: pa.Table) -> tuple[int, Sequence, Runs]:
        table = table.sort_by([("doc_id", "ascending")])
        seq = self.read(table)
        return table["block"][0].as_py(), seq, find_runs(seq)

    def _later_stretches(self, seq: Sequence, runs: Runs, buckets: int, answers: pa.Table | None):
        """Each stretch's first run and end; with answers, whether an earlier document has it."""
        first, end, pairs = _stretches(seq, runs)
        docs = seq.doc_ids[runs.doc[first]]
        order, new = first_of_equal(pairs, docs)
        leader = order[new]
        if answers is None:
            return first, end, pairs[leader], docs[leader]
        sizes = np.diff(bucket_bounds(pairs[leader][:, 0], buckets))
        elsewhere = settled_bits(answers, STRETCHES, sizes)
        later = np.empty(len(first), dtype=bool)
        later[order] = np.repeat(elsewhere, np.diff(np.append(new, len(order))))
        return first, end, later | (docs > smallest_doc(pairs, docs))

    def ask_stretches(self, buckets: int) -> Callable[[pa.Table], pa.Table]:
        def run(table: pa.Table) -> pa.Table:
            block, seq, runs = self._block(table)
            _, _, pairs, docs = self._later_stretches(seq, runs, buckets, None)
            at = bucket_bounds(pairs[:, 0], buckets)
            return messages([message(block, i, ASK, pairs[a:b], docs[a:b])
                             for i, (a, b) in enumerate(zip(at, at[1:])) if b > a])
        return run

    def answer_stretches(self, table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        docs = [np.frombuffer(r["b"], np.int64) for r in rows]
        every = np.concatenate(docs)
        later = smallest_doc(np.frombuffer(b"".join(r["a"] for r in rows), np.uint64).reshape(-1, 2), every) < every
        at = np.cumsum([0, *map(len, docs)])
        return messages([message(r["block"], r["bucket"], STRETCHES, np.packbits(later[a:b]))
                         for r, a, b in zip(rows, at, at[1:])])

    def _open_runs(self, seq: Sequence, runs: Runs, buckets: int, answers: pa.Table, settled: bool):
        """Runs outside the later stretches, with the spans and bits of those stretches."""
        if settled:
            first, end, _ = _stretches(seq, runs)
            later = settled_bits(answers, STRETCHES)[:len(first)]
        else:
            first, end, later = self._later_stretches(seq, runs, buckets, answers)
        keep = ~np.repeat(later, np.diff(np.append(first, len(runs.first))))
        left = Runs(runs.first[keep], runs.end[keep], runs.key[keep], runs.doc[keep])
        return left, later, runs.first[first][later], end[later] + seq.window - 1

    def ask_keys(self, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def run(table: pa.Table, answers: pa.Table) -> pa.Table:
            if not len(table):
                return messages([])
            block, seq, runs = self._block(table)
            left, later, starts, ends = self._open_runs(seq, runs, buckets, answers, settled=False)
            keys, shared = _distinct_keys(left)
            at = bucket_bounds(keys, buckets)
            return messages([message(block, block, STRETCHES, np.packbits(later))] + [
                message(block, i, ASK, keys[a:b], np.packbits(shared[a:b]))
                for i, (a, b) in enumerate(zip(at, at[1:])) if b > a])
        return run

    @staticmethod
    def answer_keys(table: pa.Table, kind: int = KEYS) -> pa.Table:
        """Which keys two documents or more have; hashes of windows come as 32 bits, other keys as 64."""
        rows = table.to_pylist()
        asked = [r for r in rows if r["kind"] == ASK]
        done = [tuple(r.values()) for r in rows if r["kind"] != ASK]
        if asked:
            keys = [np.frombuffer(r["a"], np.uint32 if kind == WINDOWS else np.uint64) for r in asked]
            shared = np.concatenate([np.unpackbits(np.frombuffer(r["b"], np.uint8), count=len(k))
                                     for r, k in zip(asked, keys)])
            _, code, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
            shared = (count + np.bincount(code, shared) > 1)[code]
            at = np.cumsum([0, *map(len, keys)])
            done += [message(r["block"], r["bucket"], kind, np.packbits(shared[a:b]))
                     for r, a, b in zip(asked, at, at[1:])]
        return messages(done)

    def _shared_runs(self, seq: Sequence, runs: Runs, buckets: int, answers: pa.Table):
        """Runs whose key two documents or more have, and the spans of later stretches."""
        left, _, starts, ends = self._open_runs(seq, runs, buckets, answers, settled=True)
        keys, _ = _distinct_keys(left)
        shared = settled_bits(answers, KEYS, np.diff(bucket_bounds(keys, buckets)))
        keep = shared[np.searchsorted(keys, left.key)] if len(keys) else np.zeros(0, bool)
        return Runs(left.first[keep], left.end[keep], left.key[keep], left.doc[keep]), starts, ends

    @staticmethod
    def _window_hashes(seq: Sequence, runs: Runs) -> Runs:
        """Each window of the runs as a run of its own, with the hash of its whole content as key."""
        start, of = single_windows(runs)
        return Runs(start, start, seq.gram(seq.symbols, seq.window)[start], runs.doc[of])

    def ask_repeats(self, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def run(table: pa.Table, answers: pa.Table) -> pa.Table:
            if not len(table):
                return messages([])
            block, seq, runs = self._block(table)
            keys, shared = _distinct_keys(self._window_hashes(seq, self._shared_runs(seq, runs, buckets, answers)[0]))
            at = bucket_bounds(keys, buckets)
            # A bucket fixes the upper bits. Should the lower half of two hashes agree by
            # chance, a window too many is compared in full.
            return messages([tuple(r.values()) for r in answers.to_pylist()] + [
                message(block, i, ASK, keys[a:b].astype(np.uint32), np.packbits(shared[a:b]))
                for i, (a, b) in enumerate(zip(at, at[1:])) if b > a])
        return run

    def ask_spans(self, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def run(table: pa.Table, answers: pa.Table) -> pa.Table:
            if not len(table):
                return messages([])
            block, seq, runs = self._block(table)
            left, starts, ends = self._shared_runs(seq, runs, buckets, answers)
            if self.sift:
                keys, code = np.unique(self._window_hashes(seq, left).key, return_inverse=True)
                again = settled_bits(answers, WINDOWS, np.diff(bucket_bounds(keys, buckets)))
                left = narrowed(left, again[code])
            return messages([message(block, block, SPANS, starts, ends),
                             *self.ask_windows(block, buckets, seq, left)])
        return run

    def answer_spans(self, table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        done = [tuple(r.values()) for r in rows if r["kind"] != ASK]
        asked = table.filter(pa.array([r["kind"] == ASK for r in rows]))
        return messages(done + (self.answer_windows(asked) if len(asked) else []))

    def search(self, docs: DataFrame, result: Callable[[pa.Table, Sequence, np.ndarray], pa.Table],
               schema: str, block_bytes: int = 4 << 20) -> DataFrame:
        """``result`` of every block, given its documents, their symbols and which of these to remove."""
        total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        n = max(1, -(-total // block_bytes))
        blocks = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int").alias("block"),
                             F.col("doc_id").cast("long").alias("doc_id"), "text")

        def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
            table = table.sort_by([("doc_id", "ascending")])
            seq = self.read(table)
            spans = [r for r in answers.to_pylist() if r["kind"] == SPANS]
            starts, ends = (np.frombuffer(b"".join(r[c] for r in spans), np.int64) for c in "ab")
            return result(table, seq, covered(starts, ends, len(seq.symbols)))

        def answered(asked: DataFrame, answer: Callable[[pa.Table], pa.Table]) -> DataFrame:
            return asked.groupBy("bucket").applyInArrow(lambda table: answer(table), _MESSAGE)

        def with_blocks(answers: DataFrame, run: Callable, schema: str = _MESSAGE) -> DataFrame:
            return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)

        stretches = answered(blocks.groupBy("block").applyInArrow(self.ask_stretches(n), _MESSAGE),
                             self.answer_stretches)
        keys = answered(with_blocks(stretches, self.ask_keys(n)), self.answer_keys)
        if self.sift:
            keys = answered(with_blocks(keys, self.ask_repeats(n)), lambda table: self.answer_keys(table, WINDOWS))
        spans = answered(with_blocks(keys, self.ask_spans(n)), self.answer_spans)
        return with_blocks(spans, finish, schema)


def _distinct_keys(runs: Runs) -> tuple[np.ndarray, np.ndarray]:
    """Ascending keys, and whether two documents or more have each."""
    order = np.argsort(runs.key)
    keys, doc = runs.key[order], runs.doc[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    if not len(first):
        return keys, np.zeros(0, bool)
    return keys[first], np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first)


def local_leaders(pairs: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which entries are from the smallest document that has their content."""
    return docs == smallest_doc(pairs, docs)


def by_bucket(key: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order by key, and where each bucket's share begins in it."""
    order = np.argsort(key, kind="stable")
    return order, bucket_bounds(key[order], buckets)


def hash_bytes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` (at least 8) neighbouring bytes."""
    # Parts of this size stay in the processor's cache.
    parts = [_hash_part(data[at:at + _PART + length - 1], length) for at in range(0, len(data) - length + 1, _PART)]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _hash_part(data: np.ndarray, length: int) -> np.ndarray:
    n, eight = len(data) - length + 1, data.astype(np.uint64)
    for step in (1, 2, 4):
        eight = eight[:-step] | eight[step:] << np.uint64(8 * step)
    out, factor = np.zeros(n, np.uint64), 0x9E3779B97F4A7C15
    for at in [*range(0, length - 8, 8), length - 8]:
        out = (out ^ eight[at:at + n]) * np.uint64(factor)
        out ^= out >> np.uint64(29)
    return mixed(out)
