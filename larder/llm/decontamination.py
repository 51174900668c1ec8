"""Benchmark passages inside documents, by Wu-Manber multi-pattern search over words.

All windows of the benchmark are searched at once.  A table of word pairs tells how far
the search may jump without missing a window; where it may not jump, the windows that end
in the same pair form a bucket and are compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.words import by_slice, table_path, utf8
from larder.workspace import materialize

WINDOW_WORDS = 13
#: Share of a document's words inside benchmark passages, one in so many, that condemns it.
ONE_IN = 20
#: Benchmark text searched for in one pass over the documents; more text takes more passes.
PASS_CHARS = 20_000_000

FOUND = "doc_id long, text string, n_words long, spans array<struct<first:int,past:int>>, items array<string>"

#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in (ord(chr(b).lower()) if b < 0x80 else b for b in range(256))
)


def plain_words(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


def search_tables(items: list[tuple[str | None, bytes | None]]) -> list[tuple[int, int, dict, dict]]:
    """(window length, block length, jumps, buckets) for every window length that occurs."""
    windows: dict[int, dict[tuple, set]] = {}
    for item, text in items:
        words = plain_words(text)
        size = min(WINDOW_WORDS, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(size, {}).setdefault(tuple(words[i : i + size]), set()).add(item)
    tables = []
    for size, patterns in windows.items():
        block = min(2, size)
        jumps: dict[tuple, int] = {}
        buckets: dict[tuple, dict] = {}
        for words, names in patterns.items():
            for end in range(block, size + 1):
                pair = words[end - block : end]
                jumps[pair] = min(jumps.get(pair, size), size - end)
            buckets.setdefault(words[-block:], {})[words] = names
        tables.append((size, block, jumps, buckets))
    return tables


def search(words: list[bytes], tables: list[tuple[int, int, dict, dict]]) -> tuple[list[tuple[int, int]], set]:
    """Places of all windows in ``words`` and the items that they come from."""
    spans, names = [], set()
    for size, block, jumps, buckets in tables:
        end, farthest = size, size - block + 1
        while end <= len(words):
            pair = tuple(words[end - block : end])
            jump = jumps.get(pair, farthest)
            if not jump:
                found = buckets[pair].get(tuple(words[end - size : end]))
                if found:
                    spans.append((end - size, end))
                    names |= found
            end += jump or 1
    return spans, names


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as sorted spans that neither overlap nor touch."""
    out: list[tuple[int, int]] = []
    for first, past in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(past, out[-1][1]))
        else:
            out.append((first, past))
    return out


def find_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, spans, items) for every row of ``docs`` (doc_id, text).

    ``spans`` are word positions covered by a window of ``benchmark`` (item_id, text):
    13 consecutive words, or all words of a shorter item.  ``items`` are the ids, as
    strings in order, of the items found; an item without an id still marks its words.
    A null or wordless text has no words, and an empty benchmark finds nothing.  The
    benchmark is searched in parts of bounded size, each in a pass over all documents.
    """
    benchmark = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + total // PASS_CHARS
    found = docs.select(
        F.col("doc_id").cast("long"), "text", F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<first:int,past:int>>").alias("spans"), F.array().cast("array<string>").alias("items"),
    )
    for part in range(passes):
        mine = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part)
        items = [(r["item_id"], r["text"].encode("utf-8", "replace")) for r in mine.collect()]
        found = found.mapInArrow(searcher(spark.sparkContext.broadcast(items), part == passes - 1), FOUND)
        if part < passes - 1:
            found = materialize(found, spark, "passages")
    return found.drop("text")


def searcher(items, last: bool):
    """A step for ``mapInArrow`` that adds the places of ``items`` (broadcast) to its rows."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = search_tables(items.value)

        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts, places, names = [], [], []
            for text, spans, known in zip(utf8(batch[1]), batch[3].to_pylist(), batch[4].to_pylist()):
                words = plain_words(text)
                new, more = search(words, tables)
                counts.append(len(words))
                places.append([{"first": a, "past": b} for a, b in merged([(s["first"], s["past"]) for s in spans] + new)])
                names.append(sorted((more | set(known)) - {None}))
            text = pa.nulls(batch.num_rows, pa.string()) if last else batch[1]
            spans = pa.array(places, pa.list_(pa.struct([("first", pa.int32()), ("past", pa.int32())])))
            return pa.RecordBatch.from_arrays(
                [batch[0], text, pa.array(counts, pa.int64()), spans, pa.array(names, pa.list_(pa.string()))],
                ["doc_id", "text", "n_words", "spans", "items"],
            )

        yield from by_slice(rows)(batches)

    return find


def judged(found: DataFrame) -> DataFrame:
    """Add ``n_hit`` (words inside passages) and ``contaminated`` (a twentieth of all words)."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["past"] - s["first"])
    return found.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * ONE_IN >= F.col("n_words"))
    )


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words in every document, with a digest of the items found.

    Returns doc_id, n_words, n_hit, n_items, items_sha256, contaminated.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    found = judged(find_passages(spark, docs, spark.read.parquet(table_path(root, "benchmark"))))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )
