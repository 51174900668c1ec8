"""Embeddings as integer vectors with exact inner products, shared by the vector searches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A component x becomes floor(SCALE * x).
SCALE = 256.0
#: Marks a score that doesn't count.
NONE = np.iinfo(np.int64).min
#: Doubles hold integers below this bound exactly.
EXACT = 1 << 53


def integer_vectors(embeddings: DataFrame, *others: str) -> DataFrame:
    """Distinct (vec_id, codes, *others) of the rows (vec_id, embedding, *others) that can be compared.

    Rows without a vec_id, without a vector or with a null or non-finite component are
    left out; rows repeated whole count once.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    codes = F.transform(values, lambda x: F.floor(x * SCALE))
    return (
        embeddings.where(F.col("vec_id").isNotNull() & finite)
        .select(F.col("vec_id").cast("long"), codes.alias("codes"), *others).distinct()
    )


def extent(vectors: DataFrame) -> tuple[int, int]:
    """The longest vector's length and the largest component's size, 1 at least."""
    row = vectors.agg(F.max(F.size("codes")), F.max(F.array_max(F.transform("codes", lambda x: F.abs(x))))).first()
    return max(row[0] or 0, 1), max(row[1] or 0, 1)


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each vector; missing components at the end are 0."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(values) == len(column) * width:
        return values.reshape(-1, width)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``count`` highest scores of every row, ties to the first columns."""
    if count < scores.shape[1]:
        least = np.partition(scores, -count, axis=1)[:, -count, None]
    else:
        least = NONE
    row, column = np.nonzero((scores >= least) & (scores != NONE))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < count], column[place < count]
