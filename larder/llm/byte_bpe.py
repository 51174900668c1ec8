"""Byte-level BPE over a corpus, encoding every distinct word once.

Texts are split into words by the vocabulary's split pattern and kept as sequences of word
numbers, by blocks of neighbouring documents.  The distinct words of all blocks are encoded
in one place each; their ids are joined back to the blocks and put together by position.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pandas.util import hash_array
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.words import by_slice, pack, table_path, unpack
from larder.workspace import task_count

#: Split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Text after which a block of neighbouring documents ends.
BLOCK_CHARS = 24_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (one base64 token and its id a line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of neighbouring texts: its distinct words, and the texts as their numbers."""
    words = regex.compile(PATTERN).findall
    block = TaskContext.get().partitionId() << 32
    known: dict[str, int] = {}
    ids, sizes, numbers, chars = [], [], [], 0

    def row() -> pa.RecordBatch:
        # Bytes of equal weight stand together, which makes them compress well.
        planes, end = np.empty((4, sum(sizes)), np.uint8), 0
        for text in numbers:
            planes[:, end : end + len(text)] = text.view(np.uint8).reshape(-1, 4).T
            end += len(text)
        values = [block, pack(word=pa.array(list(known), pa.string())), ids, sizes, pa.compress(planes.ravel(), "zstd", asbytes=True)]
        kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], ["block", "words", "doc_ids", "sizes", "numbers"])

    for batch in batches:
        for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
            found = words(text.as_py())
            numbers.append(np.fromiter((known.setdefault(w, len(known)) for w in found), np.uint32, len(found)))
            ids.append(doc_id)
            sizes.append(len(found))
            chars += sum(map(len, found))
            if chars >= BLOCK_CHARS:
                yield row()
                block, known, ids, sizes, numbers, chars = block + 1, {}, [], [], [], 0
    if ids:
        yield row()


def deal_words(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Deal the distinct words of each block to ``parts`` by a hash, with their numbers."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch[0], batch[1]):
                words = unpack(packed.as_py())["word"].combine_chunks()
                part = hash_array(words.to_numpy(zero_copy_only=False), categorize=False) % np.uint64(parts)
                order = np.argsort(part, kind="stable").astype(np.int32)
                used, starts = np.unique(part[order], return_index=True)
                dealt = [pack(number=pa.array(at), word=words.take(pa.array(at))) for at in np.split(order, starts[1:])] if len(used) else []
                yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.repeat(block, len(used)), pa.array(dealt, pa.binary())], ["part", "block", "words"])

    return deal


def assemble(texts: pa.Table, coded: pa.Table) -> pa.Table:
    """Packed token ids of the texts of one block, put together from those of its words."""
    tokens, lengths, starts = np.empty(0, "<u4"), np.empty(0, np.int64), np.empty(0, np.int64)
    if len(coded):
        words = pa.concat_tables(map(unpack, coded["words"].to_pylist()))
        order = np.argsort(words["number"].to_numpy())
        lengths = words["length"].to_numpy().astype(np.int64)
        starts = (np.cumsum(lengths) - lengths)[order]
        lengths = lengths[order]
        tokens = np.frombuffer(b"".join(unpack(ids)["id"].to_numpy().tobytes() for ids in coded["ids"].to_pylist()), "<u4")
    sizes = texts["sizes"].combine_chunks().flatten().to_numpy()
    planes = pa.decompress(texts["numbers"][0].as_py(), 4 * int(sizes.sum()), "zstd")
    numbers = np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()
    del planes
    spans = [numbers[end - size : end] for end, size in zip(np.cumsum(sizes).tolist(), sizes.tolist())]
    # All ids go straight into the column's own buffer: a block is never held twice.
    ends = np.cumsum([0, *(int(lengths[at].sum()) for at in spans)])
    ids = np.empty(ends[-1], "<u4")
    for at, start, end in zip(spans, ends[:-1].tolist(), ends[1:].tolist()):
        length = lengths[at]
        # Positions count on within a word and jump to the start of the next.
        shift = np.repeat(starts[at] - np.cumsum(length) + length, length)
        ids[start:end] = tokens[shift + np.arange(len(shift))]
    column = pa.Array.from_buffers(pa.large_binary(), len(spans), [None, pa.py_buffer(4 * ends), pa.py_buffer(ids)])
    return pa.table({"doc_id": texts["doc_ids"].combine_chunks().flatten(), "ids": column.cast(pa.binary())})


def encode(spark: SparkSession, docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text).

    ``ids`` are token ids packed as little-endian unsigned 32-bit integers.  Null and
    empty texts have none.  Repeated rows are each answered.
    """
    table = spark.sparkContext.broadcast(ranks)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table.value, special_tokens={})
        known: dict[str, bytes] = {}
        for batch in batches:
            found, coded = [], []
            for packed in batch[2].to_pylist():
                words = unpack(packed)
                ids = []
                for word in words["word"].to_pylist():
                    if word not in known:
                        known[word] = np.array(coder.encode_ordinary(word), "<u4").tobytes()
                    ids.append(known[word])
                lengths = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
                found.append(pack(number=words["number"], length=pa.array(lengths)))
                coded.append(pack(id=pa.array(np.frombuffer(b"".join(ids), "<u4"))))
            yield pa.RecordBatch.from_arrays([batch[1], pa.array(found, pa.binary()), pa.array(coded, pa.binary())], ["block", "words", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = rows.mapInArrow(number_words, "block long, words binary, doc_ids array<long>, sizes array<long>, numbers binary")
    # Both uses of the blocks take all their columns, so that Spark shuffles them only once.
    blocks = blocks.repartition(task_count(spark), "block")
    parts = task_count(spark)
    words = blocks.mapInArrow(deal_words(parts), "part int, block long, words binary")
    # A word leaves a block once and always goes to the same task, which encodes it once.
    coded = words.repartition(parts, "part").mapInArrow(
        encode_words, "block long, words binary, ids binary"
    ).repartition(parts, "block")
    return blocks.groupBy("block").cogroup(coded.groupBy("block")).applyInArrow(assemble, "doc_id long, ids binary")


def decode(spark: SparkSession, encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that the packed ``ids`` stand for, to (doc_id, ids)."""
    table = spark.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = table.value.__getitem__

        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist())) for ids in batch[1].to_pylist()]
            return pa.RecordBatch.from_arrays([batch[0], batch[1], pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

        yield from by_slice(rows)(batches)

    return encoded.select("doc_id", "ids").mapInArrow(look_up, "doc_id long, ids binary, decoded binary")


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them.

    ``tokenizer_dir`` holds the rank file and defaults to the variable TOKENIZER_DIR.
    Returns doc_id, n_tokens, ids_sha256, decoded_sha256.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    coded = decode(spark, encode(spark, spark.read.parquet(table_path(root, "documents")), ranks), ranks)
    return coded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
