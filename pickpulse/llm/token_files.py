"""Token-id shards in a fixed-width bit-packed block format.

Every id takes the least bits that the vocabulary needs. A block is one binary value: a
header of little-endian 64-bit integers (bits per id, documents, ids), the documents'
n + 1 id offsets, their keys, and the packed ids, most significant bit first. As the
width is fixed, any range of ids is found by arithmetic and unpacked by numpy on its own.

Blocks are rows of Parquet files, so Spark's committer makes writes whole when executors
are lost, on any store. Shards follow one another in the order of the documents' keys.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickpulse.llm.tokens import Encoder
from pickpulse.llm.words import in_slices

_NO_KEY = np.iinfo(np.int64).min


class Block(NamedTuple):
    """A parsed block: its ids stay packed until they are read."""

    bits: int
    offsets: np.ndarray
    keys: np.ndarray
    packed: np.ndarray

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from `start` up to `stop`, without reading any others."""
        first, last = start * self.bits, stop * self.bits
        raw = self.packed[first // 8 : -(-last // 8)]
        if self.bits % 8 == 0:
            wide = np.zeros((stop - start, 4), dtype=np.uint8)
            wide[:, 4 - self.bits // 8 :] = raw.reshape(stop - start, -1)
        else:
            bits = np.unpackbits(raw)[first % 8 :][: last - first]
            wide = np.zeros((stop - start, 32), dtype=np.uint8)
            wide[:, 32 - self.bits :] = bits.reshape(stop - start, self.bits)
            wide = np.packbits(wide, axis=1)
        return wide.view(">u4").ravel().astype(np.uint32)


def write_block(ids: np.ndarray, offsets: np.ndarray, keys: np.ndarray, bits: int) -> bytes:
    """Pack documents' ids; `offsets` has one entry more than `keys`. `bits` is at most 32."""
    wide = np.ascontiguousarray(ids, dtype=">u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        packed = wide[:, 4 - bits // 8 :].tobytes()
    else:
        packed = np.packbits(np.unpackbits(wide, axis=1)[:, 32 - bits :]).tobytes()
    head = np.concatenate([[bits, len(keys), len(ids)], offsets, keys]).astype("<i8")
    return head.tobytes() + packed


def read_block(data: bytes) -> Block:
    bits, documents, _ = np.frombuffer(data, dtype="<i8", count=3).tolist()
    head = np.frombuffer(data, dtype="<i8", count=2 * documents + 4)
    return Block(bits, head[3 : documents + 4], head[documents + 4 :], np.frombuffer(data, np.uint8, offset=head.nbytes))


def write_tokens(
    df: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", block_ids: int = 1 << 18,
) -> None:
    """Encode every whole text, append `end_id`, and write all ids to `path` in ascending `key` order.

    Rows with a null key come first, rows with equal keys in an order fixed by their
    texts; a null text is empty. A block ends after the document that brings it to
    `block_ids`; no document is split. An empty table gives no blocks.
    """
    def pack(batches):
        encoder = Encoder(tokenizer)
        bits = max(encoder.size - 1, end_id, 1).bit_length()
        shard, block, parts, keys, held = TaskContext.get().partitionId(), 0, [], [], 0

        def close():
            lengths = [len(p) for p in parts]
            data = write_block(np.concatenate(parts), np.concatenate([[0], np.cumsum(lengths)]), np.array(keys), bits)
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "block": pa.array([block], pa.int32()),
                "ids": pa.array([sum(lengths)], pa.int64()), "data": pa.array([data], pa.binary()),
            })

        for batch in batches:
            at, names = 0, batch["key"].fill_null(_NO_KEY).to_pylist()
            for texts in in_slices(batch["text"]):
                found = encoder.encode(texts)
                for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True):
                    parts.append(np.append(found.ids[a:b], np.uint32(end_id)))
                    keys.append(names[at])
                    at, held = at + 1, held + int(b - a) + 1
                    if held >= block_ids:
                        yield close()
                        block, parts, keys, held = block + 1, [], [], 0
        if parts:
            yield close()

    ordered = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).orderBy("key", F.xxhash64("text"))
    ordered.mapInArrow(pack, "shard int, block int, ids long, data binary").write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files: key, start (ids before it), n_tokens, ids_crc32.

    The CRC-32 covers the ids as little-endian unsigned 32-bit integers.
    """
    def unpack(batches):
        for batch in batches:
            for shard, block, data in zip(batch["shard"].to_pylist(), batch["block"].to_pylist(), batch["data"], strict=True):
                held = read_block(data.as_buffer())
                ids = held.ids(0, int(held.offsets[-1])).astype("<u4")
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard] * len(held.keys), pa.int32()), "block": pa.array([block] * len(held.keys), pa.int32()),
                    "key": pa.array([None if k == _NO_KEY else k for k in held.keys.tolist()], pa.int64()),
                    "inside": held.offsets[:-1], "n_tokens": np.diff(held.offsets),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(held.offsets[:-1], held.offsets[1:], strict=True)], pa.int64()),
                })

    blocks = spark.read.parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("ids").alias("total")).withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    inside = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        blocks.select("shard", "block", F.coalesce(F.sum("ids").over(inside), F.lit(0)).alias("earlier"))
        .join(shards, "shard").select("shard", "block", (F.col("before") + F.col("earlier")).alias("first"))
    )
    found = blocks.select("shard", "block", "data").mapInArrow(
        unpack, "shard int, block int, key long, inside long, n_tokens long, ids_crc32 long"
    )
    return found.join(starts, ["shard", "block"]).select("key", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
