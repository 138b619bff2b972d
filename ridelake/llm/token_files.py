"""Token ids in compressed files that give back single documents.

A file is a row of independent zstandard frames, each with the ids of one or a few
documents, followed by a seek table in a skippable frame, so ordinary zstandard tools
can read it too:

    frame, frame, ...                   ids as little-endian unsigned 32-bit integers
    5E 2A 4D 18, size of the rest       skippable frame
    per frame: compressed size, size, checksum of the ids (low half of XXH64)
    number of frames, flags 80, B1 EA 92 8F

A manifest table says in which frame, and where in it, each document lies.  A reader
fetches the seek table and only the frames it needs.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.pretokens import shared_cache
from ridelake.llm.text import documents, extended, slices
from ridelake.session import work_dir, written

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
FRAME_BYTES = 1 << 18
FILE_BYTES = 1 << 28
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
MANIFEST = {"part": ("int", pa.int32()), "place": ("long", pa.int64()), "doc_id": ("long", pa.int64()),
            "file": ("string", pa.string()), "frame": ("int", pa.int32()), "offset": ("long", pa.int64()),
            "n_tokens": ("long", pa.int64())}


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents' ids to one file, a frame at a time."""

    def __init__(self, folder: str, level: int = 3):
        system, path = pafs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        # A name of its own for every attempt: a repeated task never touches the files of another.
        self.name = f"{uuid.uuid4().hex}.zst"
        self.stream = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self.packer = zstandard.ZstdCompressor(level=level)
        self.frames: list[tuple[int, int, int]] = []
        self.waiting: list[bytes] = []
        self.waiting_bytes = self.written_bytes = 0

    def add(self, ids: bytes) -> tuple[int, int]:
        """Append a document; returns its frame and its first id's place in that frame."""
        place = len(self.frames), self.waiting_bytes // 4
        self.waiting.append(ids)
        self.waiting_bytes += len(ids)
        if self.waiting_bytes >= FRAME_BYTES:
            self.flush()
        return place

    def flush(self) -> None:
        if self.waiting:
            data = b"".join(self.waiting)
            packed = self.packer.compress(data)
            self.stream.write(packed)
            self.frames.append((len(packed), len(data), checksum(data)))
            self.written_bytes += len(packed)
            self.waiting, self.waiting_bytes = [], 0

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<III", *frame) for frame in self.frames)
        footer = struct.pack("<IBI", len(self.frames), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.stream.close()


class TokenFileReader:
    """Reads single frames of a token file and checks them."""

    def __init__(self, folder: str, name: str):
        system, path = pafs.FileSystem.from_uri(folder)
        self.name, self.stream = name, system.open_input_file(f"{path}/{name}")
        size = self.stream.size()
        count, flags, magic = struct.unpack("<IBI", self.stream.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError(f"{name} has no seek table with checksums")
        table = self.stream.read_at(12 * count, size - 9 - 12 * count)
        self.frames = np.frombuffer(table, "<u4").reshape(-1, 3).astype(np.int64)
        self.starts = np.concatenate(([0], np.cumsum(self.frames[:, 0])))

    def frame(self, number: int) -> bytes:
        packed_size, size, expected = self.frames[number].tolist()
        packed = self.stream.read_at(packed_size, int(self.starts[number]))
        data = zstandard.ZstdDecompressor().decompress(packed, max_output_size=size)
        if len(data) != size or checksum(data) != expected:
            raise ValueError(f"frame {number} of {self.name} is damaged")
        return data

    def close(self) -> None:
        self.stream.close()


def write_token_files(docs: DataFrame, folder: str, vocabulary: str) -> DataFrame:
    """Encode every text and write the ids, in ascending order of ``doc_id``.

    Each text is encoded whole and followed by id 0; a null text gives that id only.
    Null ids come first.  ``folder`` is any address that pyarrow's file systems and
    the executors share.  Returns the manifest, itself stored in the shared folder:
    only files named there belong to the result, so files of failed attempts do no
    harm.
    """
    with open(vocabulary, encoding="utf-8") as file:
        rules = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = shared_cache(rules)
        writer, place = None, 0
        for batch in slices(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), cache.encode(batch.column("text").to_pylist())):
                ids += struct.pack("<I", END_ID)
                writer = writer or TokenFileWriter(folder)
                frame, offset = writer.add(ids)
                rows.append((batch.column("part")[0].as_py(), place, doc_id, writer.name, frame, offset, len(ids) // 4))
                place += 1
                if writer.written_bytes >= FILE_BYTES:
                    writer.close()
                    writer = None
            if rows:
                columns = [pa.array(values, kind) for values, (_, kind) in zip(zip(*rows), MANIFEST.values())]
                yield pa.RecordBatch.from_arrays(columns, names=list(MANIFEST))
        if writer:
            writer.close()

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text"))
               .sortWithinPartitions("doc_id", F.xxhash64("text"))
               .select(F.spark_partition_id().alias("part"), "doc_id", "text"))
    schema = ", ".join(f"{name} {kind}" for name, (kind, _) in MANIFEST.items())
    return written(ordered.mapInArrow(run, schema), "token-manifest")


def with_starts(manifest: DataFrame) -> DataFrame:
    """Add ``start``: the number of ids of all documents before each one.

    Parts are in order, so only one sum per part is added up across the table.
    """
    parts = manifest.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (manifest.withColumn("in_part", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
            .join(F.broadcast(parts), "part")
            .withColumn("start", F.col("part_start") + F.col("in_part")).drop("in_part", "part_start"))


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """The ids of the manifest's documents: its columns and ``ids``, packed as stored.

    Only frames that hold a wanted document are fetched.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, number, data = None, -1, b""
        for batch in slices(batches):
            found = []
            for name, frame, offset, size in zip(*(batch.column(c).to_pylist() for c in ("file", "frame", "offset", "n_tokens"))):
                if reader is None or reader.name != name:
                    if reader:
                        reader.close()
                    reader, number = TokenFileReader(folder, name), -1
                if frame != number:
                    number, data = frame, reader.frame(frame)
                found.append(data[4 * offset:4 * (offset + size)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], names=[*names, "ids"])
        if reader:
            reader.close()

    names = manifest.columns
    return manifest.mapInArrow(run, extended(manifest, ids="binary"))


def token_report(spark: SparkSession, folder: str, vocabulary_folder: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the files.

    ``vocabulary_folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    return tokenize_documents(documents(spark, folder), vocabulary_folder)


def tokenize_documents(docs: DataFrame, vocabulary_folder: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and report what they hold."""
    target = work_dir(docs.sparkSession, "token-files")
    if "://" not in target:
        target = f"file://{os.path.abspath(target.removeprefix('file:'))}"
    vocabulary = os.path.join(vocabulary_folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
    manifest = write_token_files(docs, target, vocabulary)
    in_order = with_starts(manifest).sortWithinPartitions("file", "frame", "offset")
    checked = F.crc32("ids")
    return read_token_files(in_order, target).select("doc_id", "start", "n_tokens", checked.alias("ids_crc32"), "file", "frame")
