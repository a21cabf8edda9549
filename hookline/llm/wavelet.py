"""Token ids in succinct binary files: one wavelet matrix per block of consecutive documents.

A wavelet matrix keeps one bit plane per bit of an id, most significant first; each
plane is followed by a stable partition of the ids into those with a 0 and those
with a 1 there. With counts of ones at regular steps it answers, without unpacking:
the id at a position (``access``), how often an id occurs before a position
(``rank``) and where its k-th occurrence lies (``select``).

Block layout, little-endian: magic ``WVM1``, uint32 bits, uint64 tokens, uint32
documents, uint32 unused, uint64 end position of each document, uint64 zeros of
each plane, then the planes, each padded to whole 64-bit words.
"""

from __future__ import annotations

import struct

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hookline.llm.common import map_rows
from hookline.llm.tokens import encoder
from hookline.operators.common import bounded_broadcast

MAGIC = b"WVM1"
_HEAD = struct.Struct("<4sIQII")
_STEP = 512  # bits between stored counts of ones


def build(ids: np.ndarray, ends: np.ndarray) -> bytes:
    """The block of all ``ids``; ``ends`` holds each document's end position."""
    bits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
    level, planes, zeros = ids.astype("uint16" if bits <= 16 else "uint32"), [], []
    for bit in range(bits - 1, -1, -1):
        ones = (level >> bit) & 1 == 1
        zeros.append(len(ones) - int(np.count_nonzero(ones)))
        plane = np.packbits(ones, bitorder="little").tobytes()
        planes.append(plane + bytes(-len(plane) % 8))
        level = np.concatenate([level[~ones], level[ones]])
    head = _HEAD.pack(MAGIC, bits, len(ids), len(ends), 0)
    return b"".join([head, np.asarray(ends, "<u8").tobytes(), np.array(zeros, "<u8").tobytes(), *planes])


class WaveletMatrix:
    """Reads one block."""

    def __init__(self, data: bytes):
        magic, self.bits, self.size, documents, _ = _HEAD.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix block")
        at = _HEAD.size
        self.ends = np.frombuffer(data, "<u8", documents, at).astype("int64")
        at += 8 * documents
        self._zeros = np.frombuffer(data, "<u8", self.bits, at).astype("int64")
        at += 8 * self.bits
        width = -(-self.size // 64) * 8
        self._planes = [np.frombuffer(data, "u1", width, at + k * width) for k in range(self.bits)]
        self._counts: list[np.ndarray] | None = None

    def _ones_before(self, plane: int, position: int) -> int:
        """Set bits of a plane before a position, from the nearest stored count."""
        if self._counts is None:
            step = _STEP // 8
            self._counts = [
                np.concatenate([[0], np.cumsum(np.add.reduceat(np.bitwise_count(p).astype("int64"), np.arange(0, len(p), step)))])
                if len(p) else np.zeros(1, "int64")
                for p in self._planes
            ]
        block, data = position // _STEP, self._planes[plane]
        first = block * _STEP // 8
        tail = np.unpackbits(data[first : -(-position // 8)], bitorder="little")[: position - block * _STEP]
        return int(self._counts[plane][block]) + int(tail.sum())

    def access(self, position: int) -> int:
        """The id at a position."""
        if not 0 <= position < self.size:
            raise IndexError(position)
        value = 0
        for k in range(self.bits):
            bit = self._planes[k][position // 8] >> (position % 8) & 1
            ones = self._ones_before(k, position)
            position = int(self._zeros[k]) + ones if bit else position - ones
            value = value << 1 | int(bit)
        return value

    def _range(self, token: int, position: int) -> tuple[int, int]:
        """Where the token's occurrences before ``position`` lie after the last plane."""
        if token < 0 or token >> self.bits:
            return 0, 0
        low, high = 0, position
        for k in range(self.bits):
            a, b = self._ones_before(k, low), self._ones_before(k, high)
            if token >> (self.bits - 1 - k) & 1:
                low, high = int(self._zeros[k]) + a, int(self._zeros[k]) + b
            else:
                low, high = low - a, high - b
        return low, high

    def rank(self, token: int, position: int | None = None) -> int:
        """Occurrences of a token before a position, by default in the whole block."""
        low, high = self._range(token, self.size if position is None else position)
        return high - low

    def select(self, token: int, k: int) -> int:
        """The position of the token's k-th occurrence, counted from 0; -1 if there are fewer."""
        if not 0 <= k < self.rank(token):
            return -1
        low, high = 0, self.size  # the shortest prefix with k + 1 occurrences
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(token, middle) > k else (middle + 1, high)
        return low - 1

    def tokens(self) -> np.ndarray:
        """All ids in order, by undoing each plane's partition from the last one."""
        ids = np.zeros(self.size, "uint16" if self.bits <= 16 else "uint32")
        for k in range(self.bits - 1, -1, -1):
            ones = np.unpackbits(self._planes[k], count=self.size, bitorder="little").view(bool)
            back = np.empty_like(ids)
            back[~ones] = ids[: self._zeros[k]]
            back[ones] = ids[self._zeros[k] :] | ids.dtype.type(1 << (self.bits - 1 - k))
            ids = back
        return ids.astype("uint32")


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int, files: int | None = None) -> None:
    """Encode every text and write the ids in ascending doc_id order to ``path``.

    Each Parquet file is a shard: a range of doc_ids, held as rows of consecutive
    documents with one wavelet matrix each, so that no task holds a shard at once.
    Spark's committer publishes them, so a repeated task leaves no half-written file.
    A null text is empty; rows that share a doc_id follow each other in the order of
    their texts; an empty table gives an empty one.
    """
    files = files or max(docs.sparkSession.sparkContext.defaultParallelism, docs.rdd.getNumPartitions())

    def encode(rows: dict[str, list]) -> dict[str, list]:
        ids = [np.frombuffer(x, "<u4") for x in encoder(vocabulary).encode(rows["text"])]
        ends = np.cumsum([len(x) + 1 for x in ids])
        last = np.array([end_id], "<u4")
        block = build(np.concatenate([y for x in ids for y in (x, last)]), ends)
        return {"first_doc": [rows["doc_id"][0]], "doc_ids": [rows["doc_id"]], "n_tokens": [int(ends[-1])], "matrix": [block]}

    ordered = docs.select("doc_id", "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
    shards = map_rows(ordered, encode, "first_doc long, doc_ids array<long>, n_tokens long, matrix binary")
    shards.select(F.spark_partition_id().alias("shard"), F.monotonically_increasing_id().alias("block"), "*").write.option(
        "compression", "zstd"
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents read back from token files: doc_id, start (ids of all earlier documents), n_tokens, ids."""
    blocks = spark.read.parquet(path)
    sizes = blocks.select("shard", "block", "n_tokens")
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("n"))  # one row per file
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("_shard_start"))
    inside = Window.partitionBy("shard").orderBy("block")
    starts = sizes.select("shard", "block", (F.sum("n_tokens").over(inside) - F.col("n_tokens")).alias("_start")).join(shards, "shard")
    starts = starts.select("block", (F.col("_start") + F.col("_shard_start")).alias("start"))

    def decode(rows: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {"doc_id": [], "block": [], "start": [], "n_tokens": [], "ids": []}
        for block, docs, data in zip(rows["block"], rows["doc_ids"], rows["matrix"]):
            matrix = WaveletMatrix(data)
            ids, begins = matrix.tokens(), [0, *matrix.ends[:-1].tolist()]
            for doc, a, b in zip(docs, begins, matrix.ends.tolist()):
                for name, value in zip(out, (doc, block, a, b - a, ids[a:b].astype("<u4").tobytes())):
                    out[name].append(value)
        return out

    read = map_rows(blocks.select("block", "doc_ids", "matrix"), decode, "doc_id long, block long, start long, n_tokens long, ids binary")
    starts = bounded_broadcast(starts.withColumnRenamed("start", "_before"))  # one row per block of documents
    return read.join(starts, "block").select(
        "doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids"
    )
