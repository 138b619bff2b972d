"""Small helpers shared by the text operators: words, stable hashes, packed rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridelake.tables import read_table

# Odd multipliers that mix neighbouring word hashes into one hash of a window.
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xC2B2AE3D27D4EB4F)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def texts_of(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 texts of a string column; a null text is empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` neighbouring words (none if fewer words)."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = (out ^ (out >> np.uint64(29))) * _MIX + hashes[k:k + count]
    return scramble(out)


def scramble(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over all output bits."""
    values = (values ^ (values >> np.uint64(32))) * _FOLD
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut batches into short ones, so that few texts are held as Python objects at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def extended(frame: DataFrame, **types: str) -> StructType:
    """The frame's schema with further columns at its end."""
    schema = StructType(list(frame.schema.fields))
    for name, kind in types.items():
        schema.add(name, kind)
    return schema
