"""Token ids in compressed files: byte planes of fixed-size blocks, with an index.

A file holds chunks, one per row. A chunk has whole documents in ascending
order of ``doc_id``; its ids are cut into blocks of a fixed number of ids, each
block is transposed into four byte planes, and every plane is compressed apart.
The high planes of small ids are all zero and shrink to almost nothing. The
chunk's index says which documents it has, how many ids each of them has, and
how long each compressed plane is, so a reader can skip to the blocks it needs.
Parquet carries the rows, so files can lie in any store that Spark writes to,
and a lost task leaves no half-written file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuelens.llm.tokens import encoder

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
CHUNK_SCHEMA = pa.schema([
    ("chunk", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("sizes", pa.list_(pa.int64())), ("plane_bytes", pa.list_(pa.int32())), ("planes", pa.binary())])
_CHUNKS = ("chunk long, n_ids long, doc_ids array<long>, sizes array<long>, "
           "plane_bytes array<int>, planes binary")


def encode_planes(ids: np.ndarray, level: int = 3) -> tuple[list[int], bytes]:
    """The compressed byte planes of all blocks behind each other, and the length of each."""
    press, out = zstandard.ZstdCompressor(level=level), []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at:at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4)
        out += [press.compress(np.ascontiguousarray(block[:, plane])) for plane in range(4)]
    return [len(x) for x in out], b"".join(out)


def decode_planes(n_ids: int, plane_bytes: Iterable[int], planes: bytes) -> np.ndarray:
    """The ids of a chunk."""
    unpress, out, at = zstandard.ZstdDecompressor(), np.empty((n_ids, 4), np.uint8), 0
    for number, size in enumerate(plane_bytes):
        first = number // 4 * BLOCK_IDS
        data = unpress.decompress(planes[at:at + size])
        out[first:first + len(data), number % 4] = np.frombuffer(data, np.uint8)
        at += size
    return out.reshape(-1).view("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write every document's whole text as ids, ``end_id`` after each, in order of ``doc_id``.

    ``path`` must be new. A null or empty text has the end id alone; a document
    of more than a million ids has a chunk of its own. Documents that share a
    ``doc_id`` stay apart.
    """

    def chunk(number: int, docs: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, sizes, ids = map(np.concatenate, zip(*docs))
        lengths, planes = encode_planes(ids)
        return pa.RecordBatch.from_pylist([{
            "chunk": number, "n_ids": len(ids), "doc_ids": keys, "sizes": sizes,
            "plane_bytes": lengths, "planes": planes}], CHUNK_SCHEMA)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, held = 0, [], 0
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            ids, bounds = encoder(tokenizer).encode(batch.column(1), end_id)
            at = 0
            while at < len(keys):
                room = bounds[at] + CHUNK_IDS - held
                to = max(int(np.searchsorted(bounds, room, "right")) - 1, at + (not waiting))
                if to > at:
                    waiting.append((keys[at:to], np.diff(bounds[at:to + 1]), ids[bounds[at]:bounds[to]]))
                    held += int(bounds[to] - bounds[at])
                if to < len(keys):
                    yield chunk(number, waiting)
                    number, waiting, held = number + 1, [], 0
                at = to
        if waiting:
            yield chunk(number, waiting)

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, _CHUNKS).withColumn("file", F.spark_partition_id())
     .write.option("compression", "none").option("parquet.block.size", 16 << 20).parquet(path))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (all ids before it), ``n_tokens`` and a CRC-32.

    The CRC-32 is that of the document's ids as little-endian 32-bit integers;
    ``with_ids`` adds the ids themselves.
    """
    schema = "file int, chunk long, doc_id long, within long, n_tokens long, ids_crc32 long"
    schema += ", ids array<int>" if with_ids else ""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = {name: batch.column(name)[at] for name in batch.schema.names}
                ids = decode_planes(row["n_ids"].as_py(), row["plane_bytes"].as_py(), row["planes"].as_py())
                sizes = row["sizes"].values.to_numpy()
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                data = memoryview(ids.tobytes())
                n = len(sizes)
                columns = [pa.repeat(row["file"], n), pa.repeat(row["chunk"], n), row["doc_ids"].values,
                           pa.array(bounds[:-1]), pa.array(sizes),
                           pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(bounds, bounds[1:])], pa.int64())]
                names = ["file", "chunk", "doc_id", "within", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    stored = spark.read.parquet(path)
    whole = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    files = (stored.groupBy("file").agg(F.sum("n_ids").alias("n"))
             .select("file", F.coalesce(F.sum("n").over(whole), F.lit(0)).alias("_file_start")))
    inner = Window.partitionBy("file").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = stored.select("file", "chunk", F.coalesce(F.sum("n_ids").over(inner), F.lit(0)).alias("_chunk_start"))
    return (stored.select("file", *CHUNK_SCHEMA.names).mapInArrow(run, schema)
            .join(chunks, ["file", "chunk"]).join(files, "file")
            .withColumn("start", F.col("_file_start") + F.col("_chunk_start") + F.col("within"))
            .select("doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids))
