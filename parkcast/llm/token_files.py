"""Token ids in compact binary files, written and read back in document order.

A file holds the ids of consecutive documents.  They are cut into chunks of a
fixed number of ids; each chunk is transposed into byte or bit planes (all
lowest bytes, then all next ones, ...), and each plane is compressed with
zstandard.  High planes are nearly constant, so they take almost no room.

    file    = chunk* documents index tail
    chunk   = compressed planes in a row, lowest first
    documents = zstandard of (doc_id int64, ids uint64) of each document; the smallest int64 stands for no doc_id
    index   = zstandard of (place, size of each plane) of each chunk, uint64
    tail    = plane bits, chunks, documents, ids, bytes of documents, bytes of index (uint64 each), magic

The index lets a reader fetch any range of ids without the rest of the file.
A table ``manifest`` lists the files that belong to the data set.  A task that
runs again writes a new file; only the one it reports at its end is listed.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from parkcast.llm.batches import map_texts
from parkcast.llm.tokens import encoder
from parkcast.session import ship_package

MAGIC = b"IDPLANE1"
TAIL = struct.Struct("<6Q8s")
CHUNK_IDS = 1 << 16
NO_ID = -2**63


def planes(ids: np.ndarray, bits: int) -> list[bytes]:
    """The planes of unsigned 32-bit ids: 4 of bytes (``bits`` 8) or 32 of bits (``bits`` 1)."""
    as_bytes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits == 8:
        return [np.ascontiguousarray(as_bytes[:, i]).tobytes() for i in range(4)]
    return [row.tobytes() for row in np.packbits(np.unpackbits(as_bytes, axis=1, bitorder="little").T, axis=1, bitorder="little")]


def from_planes(parts: list[bytes], count: int, bits: int) -> np.ndarray:
    """The ids that :func:`planes` was given."""
    rows = np.stack([np.frombuffer(part, np.uint8) for part in parts])
    if bits == 1:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=count, bitorder="little").T, axis=1, bitorder="little").T
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


class TokenFileWriter:
    """Writes one file; memory holds one chunk and one number pair per document."""

    def __init__(self, out, bits: int = 8, level: int = 1):
        self.out, self.bits, self.pack = out, bits, zstandard.ZstdCompressor(level=level).compress
        self.buffer, self.buffered, self.place, self.total = [], 0, 0, 0
        self.docs: list[tuple[int, int]] = []
        self.index: list[int] = []

    def _write(self, data: bytes) -> int:
        self.out.write(data)
        self.place += len(data)
        return len(data)

    def _chunk(self, ids: np.ndarray) -> None:
        self.index.append(self.place)
        self.index += [self._write(self.pack(plane)) for plane in planes(ids, self.bits)]

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((NO_ID if doc_id is None else doc_id, len(ids) // 4))
        self.total += len(ids) // 4
        self.buffer.append(ids)
        self.buffered += len(ids) // 4
        if self.buffered >= CHUNK_IDS:
            data = np.frombuffer(b"".join(self.buffer), "<u4")
            whole = len(data) // CHUNK_IDS * CHUNK_IDS
            for i in range(0, whole, CHUNK_IDS):
                self._chunk(data[i:i + CHUNK_IDS])
            self.buffer, self.buffered = [data[whole:].tobytes()], len(data) - whole

    def close(self) -> None:
        if self.buffered:
            self._chunk(np.frombuffer(b"".join(self.buffer), "<u4"))
        chunks = len(self.index) // (1 + 32 // self.bits)
        docs = self._write(self.pack(np.array(self.docs, "<i8").tobytes()))
        index = self._write(self.pack(np.array(self.index, "<u8").tobytes()))
        self._write(TAIL.pack(self.bits, chunks, len(self.docs), self.total, docs, index, MAGIC))
        self.out.close()


class TokenFile:
    """Reads a file of :class:`TokenFileWriter`; fetches only the chunks asked for."""

    def __init__(self, source):
        self.source, unpack = source, zstandard.ZstdDecompressor().decompress
        size = source.size()
        source.seek(size - TAIL.size)
        self.bits, chunks, docs, self.total, doc_bytes, index_bytes, magic = TAIL.unpack(source.read(TAIL.size))
        if magic != MAGIC:
            raise ValueError("not a token id file, or one that was not finished")
        source.seek(size - TAIL.size - index_bytes - doc_bytes)
        self.docs = np.frombuffer(unpack(source.read(doc_bytes)), "<i8").reshape(docs, 2)
        self.index = np.frombuffer(unpack(source.read(index_bytes)), "<u8").astype(np.int64).reshape(chunks, -1)

    def chunk(self, number: int) -> np.ndarray:
        place, *sizes = self.index[number].tolist()
        self.source.seek(place)
        unpack = zstandard.ZstdDecompressor().decompress
        count = min(CHUNK_IDS, self.total - number * CHUNK_IDS)
        return from_planes([unpack(self.source.read(size)) for size in sizes], count, self.bits)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from position ``start`` to before ``stop`` of the file."""
        if start >= stop:
            return np.zeros(0, "<u4")
        first = start // CHUNK_IDS
        data = np.concatenate([self.chunk(i) for i in range(first, (stop - 1) // CHUNK_IDS + 1)])
        return data[start - first * CHUNK_IDS:stop - first * CHUNK_IDS]

    def documents(self) -> Iterator[tuple[int | None, int, bytes]]:
        """Each document's id, first position and ids, in file order; holds about one chunk and one document."""
        held, number, start = np.zeros(0, "<u4"), 0, 0
        for doc_id, count in self.docs.tolist():
            parts, have = [held], len(held)
            while have < count:
                parts.append(self.chunk(number))
                have += len(parts[-1])
                number += 1
            data = np.concatenate(parts) if len(parts) > 1 else held
            held = data[count:]
            yield None if doc_id == NO_ID else doc_id, start, data[:count].tobytes()
            start += count


MANIFEST = StructType([StructField("part", LongType()), StructField("file", StringType()),
                       StructField("n_docs", LongType()), StructField("n_ids", LongType())])
DOCUMENTS = StructType([StructField("doc_id", LongType()), StructField("start", LongType()), StructField("ids", BinaryType())])


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end: int = 1, bits: int = 8) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write them in ascending ``doc_id`` order below ``path``.

    ``path`` is a new folder that driver and executors share: an absolute path
    or an address that pyarrow can open.  ``vocabulary`` is a tokenizer file's
    text; the id ``end`` closes each document.  A null or empty text is the id
    ``end`` alone.  Rows that share a ``doc_id`` follow each other in the order
    of their texts; rows without one come first.  Further columns are ignored; an
    empty table gives an empty data set."""
    store, folder = fs.FileSystem.from_uri(path)
    store.create_dir(folder, recursive=True)

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encode, number, writer = encoder(vocabulary).encode, TaskContext.get().partitionId(), None
        for part in parts:
            if writer is None:
                name = f"ids-{number:06d}-{uuid.uuid4().hex}.bin"
                writer = TokenFileWriter(fs.FileSystem.from_uri(path)[0].open_output_stream(f"{folder}/{name}"), bits)
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(part.column("text"), end)):
                writer.add(doc_id, ids)
        if writer:
            writer.close()
            yield {"part": [number], "file": [name], "n_docs": [len(writer.docs)], "n_ids": [writer.total]}

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    map_texts(ordered, write, MANIFEST).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document written below ``path``: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    ship_package(spark)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = spark.read.parquet(f"{path}/manifest")
    files = files.withColumn("before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    folder = fs.FileSystem.from_uri(path)[1]
    most = 4_000_000

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = fs.FileSystem.from_uri(path)[0]
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{folder}/{row['file']}") as source:
                    rows, size = [], 0
                    for doc_id, start, ids in TokenFile(source).documents():
                        rows.append((doc_id, start + row["before"], ids))
                        size += len(ids) + 16
                        if size >= most:
                            yield _batch(rows)
                            rows, size = [], 0
                    yield _batch(rows)

    spread = max(1, spark.read.parquet(f"{path}/manifest").count())
    return files.select("file", "before").repartition(spread).mapInArrow(read, DOCUMENTS)


def _batch(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())],
                                      names=DOCUMENTS.names)
