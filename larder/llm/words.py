"""Vectorised hashing of words and word sequences, shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

#: Rows handled at a time inside an Arrow batch, so that temporary copies stay small.
SLICE_ROWS = 500


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lies in the folder ``root``."""
    return f"{root}/{name}.parquet"


def by_slice(
    work: Callable[[pa.RecordBatch], pa.RecordBatch | None],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn a function of a few rows into one for ``mapInArrow``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                out = work(batch.slice(start, SLICE_ROWS))
                if out is not None and out.num_rows:
                    yield out

    return run


def utf8(column: pa.Array) -> list[bytes | None]:
    """The column's texts as UTF-8 bytes; null stays None."""
    return column.cast(pa.binary()).to_pylist()


def pack(**columns: pa.Array) -> bytes:
    """Columns of equal length as one compressed value, far smaller than an array of a row."""
    table, sink = pa.table(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(value: bytes) -> pa.Table:
    """The columns that :func:`pack` stored."""
    return pa.ipc.open_stream(value).read_all().combine_chunks()


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that close inputs give unrelated outputs."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def odd_factors(n: int, seed: int) -> np.ndarray:
    """``n`` reproducible odd 64-bit multipliers."""
    with np.errstate(over="ignore"):
        steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return mix(steps + np.uint64(seed)) | np.uint64(1)


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash for each maximal run of bytes other than space and \\t to \\r."""
    return np.fromiter(map(xxh3_64_intdigest, data.split()), np.uint64)


def sequence_hashes(words: np.ndarray, size: int, seed: int = 7) -> np.ndarray:
    """One hash for every ``size`` consecutive words; element i starts at word i."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for j, factor in enumerate(odd_factors(size, seed)):
            total += words[j : j + n] * factor
        return mix(total + np.uint64(size))


def shingle_set(data: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all ``size``-word sequences, A-Z lower-cased.

    A text with fewer words counts as one sequence; without words the set is empty.
    """
    words = word_hashes(data.lower()) if data else np.empty(0, np.uint64)
    return np.unique(sequence_hashes(words, min(size, len(words)) or 1))
