"""Token id files: blocks of ids split into bit or byte planes, each compressed, with an index.

Layout of a file, all numbers little-endian:

- one block after another: the planes of up to ``BLOCK_IDS`` 32-bit ids, each a zstandard frame.
  Byte plane k holds byte k of every id in a row, bit plane k holds bit k; high planes are almost empty;
- the index, a zstandard frame: counts of blocks, planes and documents as 64-bit numbers, then each
  plane's compressed size, each document's id, and each document's number of token ids;
- the index's size as a 64-bit number and the mark ``TOKPLAN1``.

Tasks write files through Arrow's file systems under names of their own, and a manifest that Spark
commits lists the files of the tasks that succeeded, so a repeated task leaves no double rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.llm.tables import table
from lotline.llm.text import slices
from lotline.llm.tokens import encoder, vocabulary_path
from lotline.session import new_folder

BLOCK_IDS = 1 << 18
MARK = b"TOKPLAN1"
MANIFEST = "file string, first_doc long, n_docs long, n_ids long"
_U32, _I64 = np.dtype("<u4"), np.dtype("<i8")


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Transpose 32-bit ids into 4 byte planes or 32 bit planes, least significant first."""
    as_bytes = np.ascontiguousarray(ids, dtype=_U32).view(np.uint8).reshape(-1, 4)
    if bits:
        spread = np.unpackbits(as_bytes, axis=1, bitorder="little")
        return [np.packbits(spread[:, k]).tobytes() for k in range(32)]
    return [as_bytes[:, k].tobytes() for k in range(4)]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids whose planes these are."""
    if len(planes) == 32:
        spread = np.stack([np.unpackbits(np.frombuffer(p, np.uint8), count=n) for p in planes], axis=1)
        return np.packbits(spread, axis=1, bitorder="little").view(_U32).ravel()
    return np.stack([np.frombuffer(p, np.uint8) for p in planes], axis=1).view(_U32).ravel()


class TokenFileWriter:
    """Writes one file; holds one block of ids and the documents' index in memory."""

    def __init__(self, stream, bits: bool = False) -> None:
        self._stream, self._bits = stream, bits
        self._waiting: list[np.ndarray] = []
        self._held = 0
        self._zstd = zstandard.ZstdCompressor(level=1)
        self._sizes: list[int] = []
        self._docs: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append documents: their ids in a row and their offsets in them."""
        self._docs.append(doc_ids)
        self._lengths.append(np.diff(offsets))
        self._waiting.append(ids)
        self._held += len(ids)
        if self._held >= BLOCK_IDS:
            ids = np.concatenate(self._waiting)
            whole = len(ids) // BLOCK_IDS * BLOCK_IDS
            for at in range(0, whole, BLOCK_IDS):
                self._block(ids[at:at + BLOCK_IDS])
            self._waiting, self._held = [ids[whole:]], len(ids) - whole

    def _block(self, ids: np.ndarray) -> None:
        for plane in to_planes(ids, self._bits):
            frame = self._zstd.compress(plane)
            self._sizes.append(len(frame))
            self._stream.write(frame)

    def close(self) -> tuple[int, int, int]:
        """Finish the file; returns its first document, and how many documents and ids it holds."""
        if self._held:
            self._block(np.concatenate(self._waiting))
        docs, lengths = np.concatenate(self._docs), np.concatenate(self._lengths)
        planes = 32 if self._bits else 4
        head = [len(self._sizes) // planes, planes, len(docs)]
        index = self._zstd.compress(b"".join(np.asarray(x, dtype=_I64).tobytes()
                                             for x in (head, self._sizes, docs, lengths)))
        self._stream.write(index + len(index).to_bytes(8, "little") + MARK)
        return int(docs[0]), len(docs), int(lengths.sum())


def read_token_file(source) -> Iterator[tuple[int, np.ndarray]]:
    """Each document of an open file with its ids, one block in memory at a time."""
    size = source.size()
    source.seek(size - 16)
    tail = source.read(16)
    if tail[8:] != MARK:
        raise ValueError("not a token file")
    length = int.from_bytes(tail[:8], "little")
    source.seek(size - 16 - length)
    unzip = zstandard.ZstdDecompressor()
    index = np.frombuffer(unzip.decompress(source.read(length)), dtype=_I64)
    blocks, planes, n = index[:3].tolist()
    sizes, docs, lengths = np.split(index[3:], [blocks * planes, blocks * planes + n])
    source.seek(0)
    left, total, block = int(lengths.sum()), np.zeros(0, _U32), 0
    for doc, count in zip(docs.tolist(), lengths.tolist()):
        parts, have = [total], len(total)
        while have < count:
            here = min(BLOCK_IDS, left)
            frames = [unzip.decompress(source.read(s)) for s in sizes[block * planes:(block + 1) * planes].tolist()]
            parts.append(from_planes(frames, here))
            left, have, block = left - here, have + here, block + 1
        total = np.concatenate(parts) if len(parts) > 1 else total
        yield doc, total[:count]
        total = total[count:]


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    if "://" in folder or folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2, bits: bool = False) -> DataFrame:
    """Encode every document of (doc_id, text) and write the ids in ascending doc_id order.

    Returns the committed manifest: file, first_doc, n_docs, n_ids. A null or empty text is just its
    ``end_id``. Rows without a doc_id have no place in the order and are an error. An empty table gives
    an empty manifest. ``folder`` must be new and reachable by all executors.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, stream = encoder(tokenizer).encode, None, None
        store, path = _open_folder(folder)
        name = f"{uuid.uuid4().hex}.tokens"
        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=True)
            for at, texts in slices(batch.column(1)):
                if writer is None:
                    store.create_dir(f"{path}/ids", recursive=True)
                    stream = store.open_output_stream(f"{path}/ids/{name}")
                    writer = TokenFileWriter(stream, bits)
                ids, offsets = encode(texts, end_id)
                writer.add(doc_ids[at:at + len(texts)], ids, offsets)
        if writer is not None:
            first, n_docs, n_ids = writer.close()
            stream.close()
            yield pa.record_batch([pa.array([name]), pa.array([first]), pa.array([n_docs]), pa.array([n_ids])],
                                  names=["file", "first_doc", "n_docs", "n_ids"])

    spark = docs.sparkSession
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(run, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a written folder: doc_id, start (ids of all documents before it) and ids as binary.

    The manifest has one row per file, so adding up the ids before each file is a small step.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                at, held, size = row["before"], [], 0
                with store.open_input_file(f"{path}/ids/{row['file']}") as source:
                    for doc, ids in read_token_file(source):
                        held.append((doc, at, ids.tobytes()))
                        at, size = at + len(ids), size + len(ids)
                        if size > BLOCK_IDS * 4:
                            yield rows(held)
                            held, size = [], 0
                yield rows(held)

    def rows(held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([r[0] for r in held], pa.int64()), pa.array([r[1] for r in held], pa.int64()),
                                pa.array([r[2] for r in held], pa.binary())], names=["doc_id", "start", "ids"])

    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = Window.orderBy("first_doc", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    tasks = max(1, manifest.count())
    return files.repartition(tasks).mapInArrow(run, "doc_id long, start long, ids binary")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents as token files, read them back, and list each document's place,
    number of ids and checksum as the files have them."""
    target = new_folder(spark, "token_files")
    write_token_files(table(spark, folder, "documents"), target, vocabulary_path())
    return read_token_files(spark, target).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
