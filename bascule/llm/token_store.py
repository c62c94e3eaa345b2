"""Token shards on disk: byte planes of fixed-size id blocks, with a chunk index.

A store is a Parquet folder with one row for each chunk of whole documents.
The ids of a chunk are cut into blocks of ``BLOCK_IDS``; each block is
transposed into the four byte planes of its 32-bit ids, and each plane is
compressed with zstandard on its own, since the high bytes repeat far more
than the low ones.  The other columns are the chunk index: shard, position,
and the documents with their lengths.  Reading only those columns finds a
document without touching any plane.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bascule.llm.encoding import ID_TYPE, encoder, tokenizer_path
from bascule.llm.tables import corpus_table
from bascule.session import run_folder

BLOCK_IDS = 65_536

_CHUNK = pa.schema([
    ("shard", pa.int32()), ("chunk", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("planes", pa.list_(pa.binary()))])
_CHUNK_DDL = ("shard int, chunk int, first_id long, n_ids long, "
              "doc_ids array<long>, lengths array<long>, planes array<binary>")


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of all blocks of an id array, four for each block."""
    import zstandard

    compress = zstandard.ZstdCompressor(level=3).compress
    planes = []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at:at + BLOCK_IDS].astype(ID_TYPE, copy=False)
        planes += [compress(p.tobytes()) for p in block.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T]
    return planes


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The id array that :func:`to_planes` wrote."""
    import zstandard

    expand = zstandard.ZstdDecompressor().decompress
    blocks = []
    for at in range(0, len(planes), ID_TYPE.itemsize):
        rows = [np.frombuffer(expand(p), np.uint8) for p in planes[at:at + ID_TYPE.itemsize]]
        blocks.append(np.ascontiguousarray(np.stack(rows, axis=1)).view(ID_TYPE).ravel())
    return np.concatenate(blocks) if blocks else np.empty(0, ID_TYPE)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode every text, add ``end_id`` and write the ids in ascending doc_id order.

    Needs columns doc_id and text; others are ignored.  A null text is empty.
    A null doc_id comes first, repeated doc_ids stay separate documents next
    to each other.  An empty table gives an empty store.
    """
    end = np.array([end_id], ID_TYPE).tobytes()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        shard, chunk, first = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        parts: list[bytes] = []
        size = 0

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), ID_TYPE)
            row = (shard, chunk, first, len(ids), doc_ids, [len(p) // ID_TYPE.itemsize for p in parts], to_planes(ids))
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _CHUNK)], schema=_CHUNK)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                doc_ids.append(doc_id)
                parts.append(encode(text.as_py() or "") + end)
                size += len(parts[-1]) // ID_TYPE.itemsize
                if size >= BLOCK_IDS:
                    yield flush()
                    chunk, first, doc_ids, parts, size = chunk + 1, first + size, [], [], 0
        if parts:
            yield flush()

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(chunks, _CHUNK_DDL).write.parquet(path))


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[int, int | None, int, np.ndarray]]:
    """(shard, doc_id, position in the shard, ids) of each document of some chunks."""
    for row in range(batch.num_rows):
        shard, first, doc_ids, lengths, planes = (
            batch.column(c)[row].as_py() for c in ("shard", "first_id", "doc_ids", "lengths", "planes"))
        ids, at = from_planes(planes), 0
        for doc_id, n in zip(doc_ids, lengths):
            yield shard, doc_id, first + at, ids[at:at + n]
            at += n


def shard_starts(chunks: DataFrame) -> DataFrame:
    """For each shard, the ids in all shards before it; one row per shard, from the index alone."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (chunks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
            .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start")))


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of a store: doc_id, start, n_tokens, ids_crc32 and, on request, ids.

    ``start`` counts the ids of all documents before it in the whole store.
    """
    kinds = [("shard", pa.int32()), ("doc_id", pa.int64()), ("at", pa.int64()), ("n_tokens", pa.int64()),
             ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.uint32()))] * with_ids
    schema = pa.schema([(n, pa.list_(pa.int64()) if n == "ids" else t) for n, t in kinds])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in range(batch.num_rows):
                rows = [(shard, doc_id, at, len(ids), zlib.crc32(ids.tobytes()), ids)[:len(schema)]
                        for shard, doc_id, at, ids in _documents(batch.slice(one, 1))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    chunks = spark.read.schema(_CHUNK_DDL).parquet(path)
    ddl = "shard int, doc_id long, at long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return (chunks.mapInArrow(documents, ddl)
            .join(F.broadcast(shard_starts(chunks)), "shard")
            .select("doc_id", (F.col("shard_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32",
                    *["ids"] * with_ids))


def token_store_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards and return what a reader finds for each of them."""
    path = run_folder(spark, "tokens") + "/store"
    write_tokens(corpus_table(spark, folder, "documents"), path, tokenizer_path())
    return read_tokens(spark, path, with_ids=False)
