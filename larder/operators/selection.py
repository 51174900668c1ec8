"""Exact order statistics of a large integer column without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.workspace import materialize

BUCKETS = 4096


def kth_smallest(df: DataFrame, column: str, k: int, buckets: int = BUCKETS) -> int:
    """The ``k``-th smallest (1-based) non-NULL value of integer ``column``.

    Each pass counts rows per value-range bucket (a grouped aggregate of at most
    ``buckets`` rows), finds the bucket holding rank ``k`` from the small histogram
    and narrows the range to it; the range filter reaches the Parquet scan.  Passes
    repeat until the range is one value, so no task ever sorts the column.
    """
    col = F.col(column)
    bounds = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(col).alias("n")).first()
    lo, hi, n = bounds["lo"], bounds["hi"], bounds["n"]
    if n == 0 or not 1 <= k <= n:
        raise ValueError("rank out of range")
    rank = k
    while lo < hi:
        width = (hi - lo) // buckets + 1
        hist = (
            df.where((col >= lo) & (col <= hi))
            .groupBy(F.floor((col - F.lit(lo)) / F.lit(width)).alias("b"))
            .agg(F.count("*").alias("c"))
            .orderBy("b")
            .collect()
        )
        for row in hist:
            if rank <= row["c"]:
                lo, hi = lo + row["b"] * width, min(hi, lo + (row["b"] + 1) * width - 1)
                break
            rank -= row["c"]
    return lo


def lower_median(df: DataFrame, column: str) -> int | None:
    """The lower middle value of ``column`` (the median for an odd count), None without values.

    The values are stored first: each pass reads them back instead of computing ``df`` again.
    """
    values = materialize(df.select(column).where(F.col(column).isNotNull()), df.sparkSession, "median")
    n = values.count()
    return kth_smallest(values, column, (n + 1) // 2) if n else None
