"""Best-fit packing of token sequences into training sequences of a fixed size.

Best-fit decreasing places the longest pieces first, each into the open
sequence it fills most tightly. Pieces of one length are interchangeable, so
the plan is made from the count of each length alone, whose size never grows
with the corpus: one lookup in a segment tree over remaining capacities places
a whole run of equal pieces. The plan is the same as for placing the pieces one
by one over the entire corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.llm.staging import stage_numbered
from valuelens.llm.tokens import encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SLOTS = ("_length long, _first long, _count long, _sequence long, _each long, _base long")


class OpenSequences:
    """Runs of equally filled sequences under a segment tree over remaining capacities."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self._leaves + room
        while node:
            self._count[node] += by
            node //= 2

    def put(self, room: int, first: int, count: int) -> None:
        """Add ``count`` sequences from number ``first`` on, each with ``room`` left."""
        if room and count:
            self._runs[room].append((first, count))
            self._change(room, 1)

    def take(self, need: int) -> tuple[int, int, int] | None:
        """Remove and return the tightest run with at least ``need`` left: room, first, count."""
        node = self._leaves + need
        while not self._count[node]:
            while node & 1:  # a right child: everything further right lies above
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node *= 2
            if not self._count[node]:
                node += 1
        room = node - self._leaves
        self._change(room, -1)
        return room, *self._runs[room].pop()


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Best-fit decreasing over ``counts`` pieces of each length from 1 to ``capacity``.

    Each row places a run of equal pieces: length, number of the first piece
    among those of its length, pieces, first sequence, pieces per sequence, and
    the position of a sequence's first piece. A run's room at least halves each
    time pieces go in and a length splits at most one run, so there are fewer
    than ``4 * capacity * log2(capacity)`` rows, however many pieces there are.
    """
    opened, rows, sequences = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        done, total = 0, counts[length]
        while done < total:
            found = opened.take(length)
            if found is None:
                new = -(-(total - done) // (capacity // length))
                found = capacity, sequences, new
                sequences += new
            room, first, count = found
            each = room // length
            full = min(count, (total - done) // each)
            if full:
                rows.append((length, done, full * each, first, each, capacity - room))
                opened.put(room - each * length, first, full)
                done += full * each
            if full < count and 0 < total - done < each:
                rest = total - done
                rows.append((length, done, rest, first + full, rest, capacity - room))
                opened.put(room - rest * length, first + full, 1)
                full, done = full + 1, total
            opened.put(room, first + full, count - full)
    return rows


def pack(pieces: DataFrame, order: list[str], capacity: int = 2048,
         length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece, in as few sequences as best fit finds.

    ``order`` names columns that order pieces of equal length. Pieces without a
    length, of length 0 or longer than ``capacity`` take no place: both columns
    are null. Offsets in a sequence have no gaps. Other columns are kept.
    """
    spark = pieces.sparkSession
    size = F.col(length).cast("long")
    fits = size.between(1, capacity)
    rows = stage_numbered(pieces.withColumn("_size", F.when(fits, size)), "_size", order,
                          "_number", "packing")
    counts = {r["_size"]: r["count"] for r in
              rows.where("_size is not null").groupBy("_size").count().collect()}
    slots = spark.createDataFrame(plan_best_fit(counts, capacity), _SLOTS)
    within = F.col("_number") - F.col("_first")
    return (rows.join(F.broadcast(slots), (F.col("_size") == F.col("_length")) & (within >= 0)
                      & (within < F.col("_count")), "left")
            .withColumn("sequence_id", F.col("_sequence") + F.floor(within / F.col("_each")))
            .withColumn("offset", F.col("_base") + within % F.col("_each") * F.col("_size"))
            .drop("_size", "_number", *[c.split()[0] for c in _SLOTS.split(", ")]))


def _pieces(ids: np.ndarray, bounds: np.ndarray, capacity: int) -> Iterator[tuple[int, int, int, int]]:
    """Row, piece number, start and length of all pieces; only a text's first may be short."""
    for row, size in enumerate(np.diff(bounds).tolist()):
        start, number = 0, 0
        end = size % capacity or min(size, capacity)
        while start < size:
            yield row, number, start, end - start
            start, end, number = end, end + capacity, number + 1


def tokenize(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
             with_ids: bool = False) -> DataFrame:
    """Token pieces of at most ``capacity`` ids of every document's whole text.

    ``tokenizer`` is a tokenizer file that every executor can open. ``end_id``
    follows each document, so a null or empty text has one piece with that id.
    Returns one row per piece, with its number, its start in the document's
    ids, its length and a CRC-32 of its ids as little-endian 32-bit integers;
    ``with_ids`` adds the ids themselves. Repeated rows give repeated pieces.
    """
    schema = PIECES + (", ids array<int>" if with_ids else "")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bounds = encoder(tokenizer).encode(batch.column(1), end_id)
            rows = np.array(list(_pieces(ids, bounds, capacity)), dtype=np.int64).reshape(-1, 4)
            first = bounds[rows[:, 0]] + rows[:, 2]
            last = first + rows[:, 3]
            data = memoryview(ids.astype("<u4").tobytes())
            columns = [batch.column(0).cast(pa.int64()).take(pa.array(rows[:, 0])),
                       pa.array(rows[:, 1], pa.int32()), pa.array(rows[:, 2]), pa.array(rows[:, 3]),
                       pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(first, last)], pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(
                    pa.array(np.append(first, last[-1:]), pa.int32()), pa.array(ids.astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   with_ids: bool = False) -> DataFrame:
    """Tokenize documents and pack their pieces; see ``tokenize`` and ``pack``."""
    pieces = tokenize(docs, tokenizer, capacity, end_id, with_ids)
    return pack(pieces, ["doc_id", "piece"], capacity)
