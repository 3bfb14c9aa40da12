"""Binary token files: ids of many documents with Elias-Fano boundaries.

A shard file is one array of token ids, then the documents' ids and ends, then
a fixed trailer.  Both sorted lists are Elias-Fano coded: each number's low
bits are packed side by side, its high part is a one in a bit string, and
every 256th one's place is kept so that a single offset is found (selected)
without decoding the rest.  A document costs about 2 + log2(mean length) bits
instead of a 64-bit table entry.

Tasks write shards under fresh names and report them; the manifest, written by
Spark's committer, names only shards of tasks that succeeded, so retries and
lost executors leave no trace in what readers see.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_audit.llm.encoding import shared_encoder
from retail_audit.session import materialize, new_work_dir

MAGIC = b"TOKSHRD1"
END_ID = 0
SELECT_STEP = 256
# ids' width, ids, rows without doc_id, bytes of the two lists, magic
_TRAILER = "<QQQQQ8s"
_HEAD = "<QqQ"  # numbers, smallest number, low bits
_CHUNK_IDS = 1 << 22


class SortedNumbers:
    """An ascending list of integers in Elias-Fano form."""

    def __init__(self, data: bytes):
        self.count, self.base, self.low_bits = struct.unpack_from(_HEAD, data)
        at = struct.calcsize(_HEAD)
        lows = -(-self.count * self.low_bits // 8)
        marks = -(-self.count // SELECT_STEP)
        self._low = np.frombuffer(data, np.uint8, lows, at)
        self._marks = np.frombuffer(data, "<u4", marks, at + lows)
        self._high = np.frombuffer(data, np.uint8, offset=at + lows + 4 * marks)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = np.asarray(values, np.int64)
        n = len(values)
        if not n:
            return struct.pack(_HEAD, 0, 0, 0)
        base = int(values[0])
        rest = values.astype(np.uint64) - np.uint64(base % (1 << 64))
        low_bits = max(0, (int(rest[-1]) // n).bit_length() - 1)
        high = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(high[-1]) + 1, np.uint8)
        bits[high] = 1
        low = (rest[:, None] >> np.arange(low_bits, dtype=np.uint64)).astype(np.uint8) & 1
        return b"".join(
            (
                struct.pack(_HEAD, n, base, low_bits),
                np.packbits(low.ravel(), bitorder="little").tobytes(),
                high[::SELECT_STEP].astype("<u4").tobytes(),
                np.packbits(bits, bitorder="little").tobytes(),
            )
        )

    def _lows(self, first: int, count: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(count, np.uint64)
        start = first * self.low_bits
        held = self._low[start // 8 : -(-(start + count * self.low_bits) // 8)]
        bits = np.unpackbits(held, bitorder="little")[start % 8 :][: count * self.low_bits]
        return bits.reshape(count, self.low_bits).astype(np.uint64) @ (np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64))

    def _value(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        return ((high.astype(np.uint64) << np.uint64(self.low_bits)) + low + np.uint64(self.base % (1 << 64))).astype(np.int64)

    def __getitem__(self, i: int) -> int:
        """The i-th number, decoded alone."""
        mark, rest = divmod(i, SELECT_STEP)
        byte, bit = divmod(int(self._marks[mark]), 8)
        width = SELECT_STEP // 4
        while True:
            ones = np.flatnonzero(np.unpackbits(self._high[byte : byte + width], bitorder="little")[bit:])
            if len(ones) > rest:
                break
            width *= 4
        high = 8 * byte + bit + int(ones[rest]) - i
        return int(self._value(np.array([high]), self._lows(i, 1))[0])

    def all(self) -> np.ndarray:
        if not self.count:
            return np.empty(0, np.int64)
        high = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[: self.count] - np.arange(self.count)
        return self._value(high, self._lows(0, self.count))


class Shard:
    """Reads one shard file."""

    def __init__(self, uri: str):
        store, path = fs.FileSystem.from_uri(uri)
        self.file = store.open_input_file(path)
        size = self.file.size()
        trailer = self.file.read_at(struct.calcsize(_TRAILER), size - struct.calcsize(_TRAILER))
        width, self.n_ids, self.unnamed, doc_bytes, end_bytes, magic = struct.unpack(_TRAILER, trailer)
        if magic != MAGIC:
            raise ValueError(f"{uri} is not a token shard")
        self.dtype = np.dtype(f"<u{width}")
        lists = self.file.read_at(doc_bytes + end_bytes, self.n_ids * width)
        self.doc_ids, self.ends = SortedNumbers(lists[:doc_bytes]), SortedNumbers(lists[doc_bytes:])

    def ids(self, start: int, end: int) -> np.ndarray:
        width = self.dtype.itemsize
        return np.frombuffer(self.file.read_at((end - start) * width, start * width), self.dtype)

    def document(self, i: int) -> np.ndarray:
        """The ids of the shard's i-th document."""
        return self.ids(self.ends[i - 1] if i else 0, self.ends[i])

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """(doc_id, ids) of every document in order, read in large pieces."""
        names = [None] * self.unnamed + self.doc_ids.all().tolist()
        bounds = np.concatenate(([0], self.ends.all()))
        first = 0
        while first < len(names):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + _CHUNK_IDS, "right")) - 1)
            ids = self.ids(int(bounds[first]), int(bounds[last]))
            for name, (a, b) in zip(names[first:last], pairwise((bounds[first : last + 1] - bounds[first]).tolist()), strict=True):
                yield name, ids[a:b]
            first = last


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write every document's ids and `end_id` in ascending doc_id order; returns the manifest.

    `folder` must be shared storage that pyarrow can open.  Rows without
    doc_id come first and null texts are empty documents.  The manifest has
    one row per shard: shard (in order), path, n_docs and n_ids.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = shared_encoder(tokenizer), TaskContext.get().partitionId()
        uri = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex}.tok"
        width, end = encoder.dtype.itemsize, np.array([end_id], encoder.dtype).tobytes()
        lengths, names, unnamed, out = [], [], 0, None
        for batch in batches:
            if out is None and batch.num_rows:
                store, path = fs.FileSystem.from_uri(uri)
                store.create_dir(path.rpartition("/")[0])
                out = store.open_output_stream(path)
            ids_of_batch = batch.column(0)
            unnamed += ids_of_batch.null_count
            names.append(ids_of_batch.drop_null().to_numpy(zero_copy_only=False))
            for text in batch.column(1):
                ids = encoder.encode(text.as_py())
                out.write(ids.tobytes() + end)
                lengths.append(len(ids) + 1)
        if out is None:
            return
        ends = np.cumsum(lengths)
        lists = SortedNumbers.encode(np.concatenate(names)), SortedNumbers.encode(ends)
        out.write(b"".join(lists) + struct.pack(_TRAILER, width, int(ends[-1]), unnamed, *map(len, lists), MAGIC))
        out.close()
        yield pa.RecordBatch.from_pydict({"shard": [shard], "path": [uri], "n_docs": [len(lengths)], "n_ids": [int(ends[-1])]})

    order = F.col("doc_id").asc_nulls_first()
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    manifest = (
        ordered.repartitionByRange(order).sortWithinPartitions(order).mapInArrow(write, "shard long, path string, n_docs long, n_ids long")
    )
    return materialize(manifest, docs.sparkSession, "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document as its files hold it: doc_id, start, n_tokens, ids_crc32 (of unsigned 32-bit ids)."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, rows = row["before"], []
                for doc_id, ids in Shard(row["path"]).documents():
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                yield pa.record_batch(
                    [pa.array(list(c), pa.int64()) for c in zip(*rows, strict=True)], ["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    return shards.repartition(max(1, manifest.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_folder(spark) -> str:
    """A fresh folder for token files beside the session's other work tables."""
    return new_work_dir(spark, "token-files")
