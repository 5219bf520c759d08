"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Similar sets must share one of their few smallest shingle hashes, so documents
meet in lists by those. In a list, an R-tree over count vectors (how many of a
document's shingles fall into each of some groups) drops pairs early: the sum
of the smaller counts bounds how many shingles two documents, or two branches of
the tree, can share. Pairs that remain are checked on their whole sets.

The first pass takes each document's few smallest hashes and compares it with the
first of those lists only, which settles most groups of copies. The second takes
all lists and compares all that are still apart, so a large group is never
spelled out as pairs and no link between groups is lost.

Shingles that many documents have, such as those of a license, come last in every
set of the second pass, so otherwise unlike documents don't meet by them. Lists
that are long all the same are dealt out over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.llm.components import connected
from valuelens.llm.repeats import ASK, KEYS, bucket_bounds, message, messages, settled_bits
from valuelens.llm.staging import stage
from valuelens.llm.text import Texts, hash_runs, hash_words, mixed, split_words

_GROUPS = 256
_LEAF = 64
_BLOCK = 2 << 20
_FIRST_HASHES = 16
_MESSAGE = "block int, bucket int, kind int, a binary, b binary, c binary, d binary"
_BROADCAST_IDS = 2_000_000
#: A shingle is common if over ``_COMMON`` of about ``_SAMPLE`` documents have it.
_SAMPLE, _COMMON = 10_000, 20
_MOST_COMMON = 200_000


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct shingle hashes of each text, behind each other, and their bounds."""
    texts = Texts.of(column, lower=True)
    words = split_words(texts)
    hashes, counts = hash_words(texts, words), words.counts
    runs = hash_runs(hashes, size)
    number = np.maximum(counts - size + 1, 0)
    owner = np.repeat(np.arange(len(counts)), number)
    at = np.repeat(words.first[:-1] - np.cumsum(number) + number, number) + np.arange(number.sum())
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.array([xxhash.xxh3_64_intdigest(hashes[words.first[i]:words.first[i + 1]].tobytes()) for i in short],
                     np.uint64)
    value, owner = np.append(runs[at], whole), np.append(owner, short)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def _groups(sizes: np.ndarray) -> np.ndarray:
    """Groups for sets of these sizes: a power of two, so that a group expects at most 16 shingles.

    Fuller groups would even out, and unlike sets would look alike.
    """
    return _GROUPS << np.ceil(np.log2(np.maximum(sizes / (16 * _GROUPS), 1))).astype(np.int64)


def _bytes(counts: np.ndarray) -> int:
    """Bytes that hold each of these counts."""
    most = counts.max(initial=0)
    return 1 if most < 1 << 8 else 2 if most < 1 << 16 else 4


class CountVectors:
    """Count vectors of different lengths; a longer one folds onto a shorter one by adding its halves."""

    def __init__(self, data: np.ndarray, lengths: np.ndarray):
        self.lengths, first = lengths, np.cumsum(lengths) - lengths
        self.place, self.folded = np.zeros(len(lengths), np.int64), {}
        self.sizes = np.add.reduceat(data, first, dtype=np.int64) if len(lengths) else lengths
        for groups in np.unique(lengths).tolist():
            rows = [np.flatnonzero(lengths == groups * k) for k in (1, 2)]
            parts = [data[first[r][:, None] + np.arange(groups * k)].astype(np.int32).reshape(len(r), k, groups).sum(axis=1)
                     for k, r in zip((1, 2), rows)]
            where = np.full(len(lengths), -1)
            where[np.concatenate(rows)] = np.arange(sum(map(len, rows)))
            counts = np.concatenate(parts)
            self.folded[groups] = counts.astype(f"u{_bytes(counts)}"), where

    def shared(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """The most shingles that pairs of sets can share; 0 if one has over twice the groups."""
        out = np.zeros(len(one), np.int64)
        groups = np.minimum(self.lengths[one], self.lengths[other])
        for g, (vectors, where) in self.folded.items():
            at = np.flatnonzero((groups == g) & (np.maximum(self.lengths[one], self.lengths[other]) <= 2 * g))
            for part in np.array_split(at, len(at) * g // (1 << 23) + 1):
                out[part] = np.minimum(vectors[where[one[part]]], vectors[where[other[part]]]).sum(axis=1, dtype=np.int64)
        return out

    def short(self, rows: np.ndarray) -> np.ndarray:
        """The vectors of some rows, all folded onto the fewest groups among them."""
        groups = int(self.lengths[rows].min())
        out = np.empty((len(rows), groups), np.int64)
        for g in np.unique(self.lengths[rows]).tolist():
            vectors, where = self.folded[g]
            of = self.lengths[rows] == g
            out[of] = vectors[where[rows[of]]].reshape(of.sum(), -1, groups).sum(axis=1, dtype=np.int64)
        return out.astype(f"u{_bytes(out)}")


def common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Ascending hashes of shingles that many documents have, judged on a sample.

    They only order the sets: whichever are found, the same pairs are similar.
    """
    step, buckets = max(1, docs.count() // _SAMPLE), 64

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value, _ = shingle_sets(batch.column(0), size)
            value = value[value < np.uint64(1 << 63)]  # a set's first hashes are small
            key = (value % np.uint64(buckets)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets, dtype=np.int32)), pa.array(
                [value[key == i].tobytes() for i in range(buckets)], pa.binary())], ["bucket", "shingles"])

    def count(table: pa.Table) -> pa.Table:
        value, number = np.unique(np.frombuffer(b"".join(table["shingles"].to_pylist()), np.uint64), return_counts=True)
        often = number > _COMMON
        return pa.table({"shingle": value[often].view(np.int64), "n": number[often].astype(np.int64)})

    found = (docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0).select("text")
             .mapInArrow(run, "bucket int, shingles binary").groupBy("bucket")
             .applyInArrow(lambda table: count(table), "shingle long, n long")
             .orderBy(F.desc("n")).limit(_MOST_COMMON).select("shingle").toArrow())
    return np.sort(found["shingle"].to_numpy().view(np.uint64))


def _common_last(value: np.ndarray, bounds: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The sets with their common shingles behind the others, both ascending."""
    if not len(common) or not len(value):
        return value
    late = common[np.minimum(np.searchsorted(common, value), len(common) - 1)] == value
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return value[np.argsort(2 * owner + late, kind="stable")]


def describe(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: its set's size, 128-bit digest, first hashes and count vector.

    ``prefix`` has the first hashes with common shingles last; ``smallest`` has the
    smallest of all where those differ, else null.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, size))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value, bounds = shingle_sets(batch.column(1), size)
            ordered = _common_last(value, bounds, common.value)
            n, rows = np.diff(bounds), []
            groups, press = _groups(n), zstandard.ZstdCompressor(level=1)
            first = np.concatenate([[0], np.cumsum(groups)])
            group = np.repeat(first[:-1], n) + (value % np.repeat(groups, n).astype(np.uint64)).astype(np.int64)
            counts = np.bincount(group, minlength=first[-1]).astype(np.uint8)  # hashes spread: about 16 at most
            for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
                prefix = b - a - -(-(b - a) * percent // 100) + 1 if b > a else 0
                some = slice(a, a + min(prefix, _FIRST_HASHES))
                rows.append((xxhash.xxh3_128_digest(value[a:b].tobytes()), ordered[a:a + prefix].tobytes(),
                             None if (ordered[some] == value[some]).all() else value[some].tobytes(),
                             press.compress(counts[first[i]:first[i + 1]])))
            digest, prefix, smallest, vector = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(n.astype(np.int64)), pa.array(digest, pa.binary()),
                 pa.array(prefix, pa.binary()), pa.array(smallest, pa.binary()), pa.array(vector, pa.binary())],
                ["doc_id", "n_shingles", "digest", "prefix", "smallest", "vector"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, prefix binary, smallest binary, vector binary")


class CountTree:
    """An R-tree over count vectors; a node keeps its members' largest counts and the range of their sizes.

    Members are ordered by size, those of one component together, so branches of unlike
    sizes and what is linked already are passed over whole.
    """

    def __init__(self, vectors: np.ndarray, component: np.ndarray, percent: int):
        self.percent, self.nodes, self.component = percent, {}, component
        self.sizes = vectors.sum(axis=1, dtype=np.int64)
        self.vectors = vectors.astype(np.uint16 if self.sizes.max() < 1 << 16 else np.int64)  # holds sums too
        _, code = np.unique(component, return_inverse=True)
        least = np.full(code.max() + 1, self.sizes.max())
        np.minimum.at(least, code, self.sizes)
        self.order = np.lexsort((self.sizes, code, least[code]))
        self._build(0, len(vectors))

    def _build(self, first: int, end: int) -> None:
        rows = self.order[first:end]
        own, sizes = self.component[rows], self.sizes[rows]
        same = int(own[0]) if (own == own[0]).all() else None
        if end - first > _LEAF:
            middle = (first + end) // 2
            self._build(first, middle)
            self._build(middle, end)
            most = np.maximum(self.nodes[first, middle][0], self.nodes[middle, end][0])
        else:
            most = self.vectors[rows].max(axis=0)
        self.nodes[first, end] = most, sizes.min(), sizes.max(), same

    def needed(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Shared shingles, times 100 + percent, that two sets of these sizes need."""
        return self.percent * (one + other)

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of rows of different components whose summed smaller counts allow the similarity."""
        root = 0, len(self.order)
        waiting = [(root, root)]
        while waiting:
            one, other = waiting.pop()
            (most, size, top, same), (most2, size2, top2, same2) = self.nodes[one], self.nodes[other]
            if same is not None and same == same2 or 100 * min(top, top2) < self.percent * max(size, size2):
                continue
            bound = np.minimum(most, most2).sum(dtype=np.int64)
            if one != other and (100 + self.percent) * bound < self.needed(size, size2):
                continue
            parts = [[n] if n[1] - n[0] <= _LEAF else [(n[0], sum(n) // 2), (sum(n) // 2, n[1])] for n in (one, other)]
            if len(parts[0]) == len(parts[1]) == 1:
                a, b = self.order[slice(*one)], self.order[slice(*other)]
                shared = np.minimum(self.vectors[a][:, None], self.vectors[b][None]).sum(axis=2, dtype=self.vectors.dtype)
                close = (100 + self.percent) * shared.astype(np.int64) >= self.needed(self.sizes[a][:, None], self.sizes[b][None])
                close &= self.component[a][:, None] != self.component[b]
                if one == other:
                    close = np.triu(close, 1)
                x, y = np.nonzero(close)
                yield a[x], b[y]
            else:
                waiting += [(p, q) for p in parts[0] for q in parts[1] if one != other or p <= q]


def dealt(key: np.ndarray, doc: np.ndarray, parts: np.ndarray, leads: np.ndarray,
          everything: bool) -> tuple[np.ndarray, np.ndarray]:
    """Deal the members of long lists into pieces: which member goes where, and the piece's key.

    With ``everything`` each two parts of a list are one piece, so that any two
    members meet; else each part is one, and the list's leader is in all.
    """
    own = (mixed(doc.astype(np.uint64)) % parts.astype(np.uint64)).astype(np.int64)
    copies = parts - 1 if everything else np.where(leads, parts, 1)
    of = np.repeat(np.arange(len(key)), copies)
    other = np.arange(len(of)) - np.repeat(np.cumsum(copies) - copies, copies)
    own, parts = own[of], parts[of]
    if everything:
        other += other >= own
        number = np.minimum(own, other) * parts + np.maximum(own, other)
    else:
        number = np.where(leads[of], other, own)
    return of, mixed(key[of] + mixed(number.astype(np.uint64) + np.uint64(1)))


def candidates(sets: DataFrame, percent: int, everything: bool, most: int = 16_384) -> DataFrame:
    """Pairs ``a``, ``b`` of different ``component`` that may be similar.

    With ``everything`` false each document meets only the smallest of the lists of its
    smallest hashes. Lists of over ``most`` documents are dealt into pieces of about that size.
    """
    if not everything:
        sets = sets.withColumn("prefix", F.coalesce("smallest", F.substring("prefix", 1, 8 * _FIRST_HASHES)))
    held = sets.agg(F.sum(F.octet_length("prefix") + F.octet_length("vector"))).first()[0] or 0
    n = max(1, held // _BLOCK)
    blocks = sets.select(F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int").alias("block"),
                         "doc_id", "component", "prefix", "vector")

    def lists(table: pa.Table) -> tuple[int, pa.Table, np.ndarray, np.ndarray]:
        table = table.sort_by([("doc_id", "ascending")])
        prefix = table["prefix"].to_pylist()
        key = mixed(np.frombuffer(b"".join(prefix), np.uint64))  # small hashes, spread over all buckets
        row = np.repeat(np.arange(len(prefix)), [len(p) // 8 for p in prefix])
        order = np.argsort(key, kind="stable")
        return table["block"][0].as_py(), table, key[order], row[order]

    def ask(table: pa.Table) -> pa.Table:
        block, table, key, row = lists(table)
        component = table["component"].to_numpy()[row]
        keys, first, count = np.unique(key, return_index=True, return_counts=True)
        least, last = (f.reduceat(component, first) if len(first) else component for f in (np.minimum, np.maximum))
        at = bucket_bounds(keys, n)
        return messages([message(block, i, ASK, keys[a:b], least[a:b], (least != last)[a:b], count[a:b].astype(np.int32))
                         for i, (a, b) in enumerate(zip(at, at[1:])) if b > a])

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = [np.frombuffer(r["a"], np.uint64) for r in rows]
        component = np.frombuffer(b"".join(r["b"] for r in rows), np.int64)
        apart = np.frombuffer(b"".join(r["c"] for r in rows), bool)
        _, code = np.unique(np.concatenate(keys), return_inverse=True)
        order = np.argsort(code, kind="stable")
        first = np.flatnonzero(np.diff(code[order], prepend=-1))
        least = np.minimum.reduceat(component[order], first)
        apart = np.logical_or.reduceat(apart[order], first) | (least != np.maximum.reduceat(component[order], first))
        count = np.bincount(code, np.frombuffer(b"".join(r["d"] for r in rows), np.int32)).astype(np.int64)
        parts = np.where(apart & (count > most), -(-2 * count // most), 1)
        at, out = np.cumsum([0, *map(len, keys)]), []
        for r, a, b in zip(rows, at, at[1:]):
            own = code[a:b]
            long = np.flatnonzero(parts[own] > 1)
            out.append(message(r["block"], r["bucket"], KEYS, np.packbits(apart[own]), long, parts[own[long]], least[own[long]]))
        return messages(out)

    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return messages([])
        block, table, key, row = lists(table)
        keys, code = np.unique(key, return_inverse=True)
        at = bucket_bounds(keys, n)
        shared = settled_bits(answers, KEYS, np.diff(at))[code]
        parts, leader = np.ones(len(keys), np.int64), np.zeros(len(keys), np.int64)
        for r in answers.to_pylist():
            long = at[r["bucket"]] + np.frombuffer(r["b"], np.int64)
            parts[long], leader[long] = np.frombuffer(r["c"], np.int64), np.frombuffer(r["d"], np.int64)
        key, row, code = key[shared], row[shared], code[shared]
        doc, component = table["doc_id"].to_numpy(), table["component"].to_numpy()
        bucket, long = np.searchsorted(at, code, "right") - 1, parts[code] > 1
        if long.any():  # each piece is a bucket of its own, numbered below 0
            of, piece = dealt(key[long], doc[row[long]], parts[code[long]],
                              component[row[long]] == leader[code[long]], everything)
            key, row = np.append(key[~long], piece), np.append(row[~long], row[long][of])
            bucket = np.append(bucket[~long], -1 - (piece >> np.uint64(33)).astype(np.int64))
            order = np.lexsort((key, bucket))
            key, row, bucket = key[order], row[order], bucket[order]
        press, unpress = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()
        vector = [unpress.decompress(v) for v in table["vector"].to_pylist()]
        first, out = np.flatnonzero(np.diff(bucket, prepend=n)), []
        for a, b in zip(first, np.append(first[1:], len(bucket))):
            rows, code = np.unique(row[a:b], return_inverse=True)
            counts = [vector[r] for r in rows]
            out.append(message(block, int(bucket[a]), 0, key[a:b], code.astype(np.int32),
                               np.stack([doc[rows], component[rows], [len(c) for c in counts]]),
                               np.frombuffer(press.compress(b"".join(counts)), np.uint8)))
        return messages(out)

    def meet(table: pa.Table) -> pa.Table:
        rows, base, unpress = table.to_pylist(), 0, zstandard.ZstdDecompressor()
        keys, members, known, vectors = [], [], [], []
        for r in rows:
            keys.append(np.frombuffer(r["a"], np.uint64))
            members.append(np.frombuffer(r["b"], np.int32).astype(np.int64) + base)
            known.append(np.frombuffer(r["c"], np.int64).reshape(3, -1))
            vectors.append(np.frombuffer(unpress.decompress(r["d"]), np.uint8))
            base += known[-1].shape[1]
        doc, component, lengths = np.concatenate(known, axis=1)
        vectors = CountVectors(np.concatenate(vectors), lengths)
        key, member = np.concatenate(keys), np.concatenate(members)
        order = np.lexsort((doc[member], key))
        key, member = key[order], member[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        if everything:
            last = np.append(first[1:], len(key))
            two = first[last - first == 2]
            found = [np.stack([member[two], member[two + 1]])]
            for a, b in zip(first[last - first > 2].tolist(), last[last - first > 2].tolist()):
                own = component[member[a:b]]
                if (own != own[0]).any():
                    found += [np.stack([member[a:b][x], member[a:b][y]])
                              for x, y in CountTree(vectors.short(member[a:b]), own, percent).pairs()]
            pair = np.concatenate(found, axis=1)
        else:
            pair = np.stack([member, np.repeat(member[first], np.diff(np.append(first, len(key))))])
        pair = np.unique(pair[:, component[pair[0]] != component[pair[1]]], axis=1)
        sizes = vectors.sizes[pair].sum(axis=0)
        close = (100 + percent) * vectors.shared(*pair) >= percent * sizes
        x, y = doc[pair[:, close]]
        return pa.table({"a": np.maximum(x, y), "b": np.minimum(x, y)})

    shared = (blocks.groupBy("block").applyInArrow(ask, _MESSAGE).groupBy("bucket")
              .applyInArrow(answer, _MESSAGE))
    return (blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(send, _MESSAGE)
            .groupBy("bucket").applyInArrow(meet, "a long, b long").distinct())


def verified(docs: DataFrame, pairs: DataFrame, size: int, percent: int, most: int = 500) -> DataFrame:
    """The pairs whose whole sets are similar enough; a task holds about ``most`` sets at a time."""
    pairs = stage(pairs, "pairs")
    parts = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / most).alias("parts"))
    sent = (pairs.join(parts, "b").select("b", F.pmod(F.xxhash64("a"), "parts").alias("part"), F.col("a").alias("doc_id"))
            .unionAll(parts.select("b", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                                   F.col("b").alias("doc_id"))))
    wanted = sent.select("doc_id").distinct()
    if pairs.count() * 2 <= _BROADCAST_IDS:
        wanted = F.broadcast(wanted)

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value, bounds = shingle_sets(batch.column(1), size)
            data = memoryview(value).cast("B") if len(value) else b""
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(
                [bytes(data[8 * a:8 * b]) for a, b in zip(bounds, bounds[1:])], pa.binary())], ["doc_id", "set"])

    def check(table: pa.Table) -> pa.Table:
        center = table["b"][0].as_py()
        rows = dict(zip(table["doc_id"].to_pylist(), table["set"].to_pylist()))
        own, out = np.frombuffer(rows.pop(center), np.uint64), []
        for doc, data in rows.items():
            other = np.frombuffer(data, np.uint64)
            at = np.minimum(np.searchsorted(own, other), len(own) - 1)
            shared = np.count_nonzero(own[at] == other)
            if 100 * shared >= percent * (len(own) + len(other) - shared):
                out.append(doc)
        return pa.table({"a": pa.array(out, pa.int64()), "b": pa.array([center] * len(out), pa.int64())})

    whole = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(sets, "doc_id long, set binary")
    return sent.join(whole, "doc_id").groupBy("b", "part").applyInArrow(lambda table: check(table), "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, most: int = 16_384) -> DataFrame:
    """Per document, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` it is linked with.

    Two documents link if their sets of ``size``-word shingles share at least
    ``percent`` percent of their union; links add up. Words are runs of
    characters other than ASCII white space, with A-Z as a-z. A text of fewer
    words is one shingle; one without words, or null, has none and links with
    nothing. ``doc_id`` must be unique, ``percent`` from 50 to 100. A task compares
    about ``most`` documents that share a shingle at a time.
    """
    if not 50 <= percent <= 100:  # count vectors of sets over twice as large are not compared
        raise ValueError("percent must be from 50 to 100")
    known = stage(describe(docs, size, percent), "shingle-sets")
    same = known.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = known.join(same, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first"))
    alone = stage(known.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
                  .select("doc_id", "prefix", "smallest", "vector"), "distinct-sets")
    links = stage(verified(docs, candidates(alone.withColumn("component", F.col("doc_id")), percent, False, most),
                           size, percent), "links")
    groups = connected(links)
    apart = alone.join(groups, F.col("doc_id") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    rest = verified(docs, candidates(apart, percent, True, most), size, percent)
    groups = connected(links.unionAll(rest))
    return (copies.join(groups, F.col("first") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents of which no near duplicate has a smaller ``doc_id``; see ``near_duplicates``."""
    extra = (near_duplicates(docs, size, percent).where("component_id != doc_id")
             .select(F.col("doc_id").alias("_extra")))
    return docs.join(extra, F.col("doc_id") == F.col("_extra"), "left_anti")
