"""Near-duplicate documents by one-permutation MinHash.

Every word shingle is hashed once; the leading bits choose a bin and the smallest hash of
each bin is the signature.  Empty bins borrow from a full one found along the bin's own
random probe order (optimal densification), so short documents compare as well as long
ones.  Documents that agree on a whole band of bins share a bucket; inside a bucket they
are paired with a centre first and then with every member that could still join two groups,
and pairs are confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.words import by_slice, mix, odd_factors, shingle_set, table_path, utf8
from larder.workspace import materialize

SHINGLE_WORDS = 5
#: Smallest Jaccard similarity of linked documents, in hundredths.
SIMILARITY = 75
BINS = 256
#: Bins in a band: 64 bands of 4 miss a pair at the threshold about once in 10^10.
BAND_BINS = 4
#: Different centres that the bands of a group choose, so that one odd centre splits no group.
CENTRES = 3
#: Bits of a set's sketch; they tell unlike sets of up to about 3,500 shingles apart.
SKETCH_BITS = 2048
#: Sets in a part of a bucket; two parts are compared in one group.
PART_SETS = 4096

SIGNATURE = "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary"


def probe_orders() -> np.ndarray:
    """Row i lists all bins in the order in which empty bin i looks for a full one."""
    return np.argsort(odd_factors(BINS * BINS, 11).reshape(BINS, BINS), axis=1)


def band_keys(shingles: np.ndarray, probes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One bucket key for each band, from sorted distinct shingle hashes (at least one)."""
    bins = (shingles >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], bins[1:] != bins[:-1])))
    full, low = np.zeros(BINS, bool), np.zeros(BINS, np.uint64)
    full[bins[first]] = True
    low[bins[first]] = shingles[first]
    empty = np.flatnonzero(~full)
    order = probes[empty]
    low[empty] = low[order[np.arange(len(empty)), full[order].argmax(axis=1)]]
    return mix((mix(low) * factors).reshape(-1, BAND_BINS).sum(axis=1, dtype=np.uint64)).view(np.int64)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit per class of shingle hashes: whether the set holds an odd number of that class."""
    counts = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits(counts & 1).tobytes()


def signatures(docs: DataFrame) -> DataFrame:
    """Set size, set key, band keys and sketch of every row; empty sets have only a size."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes, factors = probe_orders(), odd_factors(BINS, 13)

        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = [shingle_set(t, SHINGLE_WORDS) for t in utf8(batch[1])]
            with np.errstate(over="ignore"):
                bands = [band_keys(s, probes, factors) if len(s) else None for s in sets]
                keys = [
                    np.array([mix(s).sum(dtype=np.uint64), mix(s * np.uint64(3)).sum(dtype=np.uint64)]).tobytes()
                    if len(s) else None
                    for s in sets
                ]
            return pa.RecordBatch.from_arrays(
                [batch[0], pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array([parity_sketch(s) if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "set_key", "bands", "sketch"],
            )

        yield from by_slice(rows)(batches)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, SIGNATURE)


def shared_buckets(groups: DataFrame) -> DataFrame:
    """(band, bucket, node, n_shingles): the members of every bucket that holds several sets.

    ``groups`` has one row (node, n_shingles, bands) for every distinct shingle set.
    """
    members = groups.select("node", "n_shingles", F.posexplode("bands").alias("band", "bucket"))
    shared = members.groupBy("band", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    return members.join(shared.drop("size"), ["band", "bucket"])


def split_buckets(members: DataFrame, components: DataFrame, links: DataFrame) -> DataFrame:
    """Members of the buckets that span components, with their component and number of links."""
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
    named = members.select("band", "bucket", "node", "n_shingles").join(components, "node", "left").join(degrees, "node", "left")
    named = named.withColumns({"component": F.coalesce("component", "node"), "n_links": F.coalesce("n_links", F.lit(0))})
    spans = named.groupBy("band", "bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return named.join(spans.where("low < high").select("band", "bucket"), ["band", "bucket"])


def centre_pairs(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(a, b): members with their bucket's centre b, if of another component and sizes permit.

    The centre is a member with most links, so a group around one original joins at once.
    """
    rank = F.struct(
        -F.col("n_links"), F.xxhash64("node", F.col("band") % CENTRES), F.col("node").alias("id"),
        F.col("n_shingles").alias("n"), F.col("component").alias("of"),
    )
    centres = members.groupBy("band", "bucket").agg(F.min(rank).alias("centre"))
    close = F.least("n_shingles", "centre.n") * 100 >= F.greatest("n_shingles", "centre.n") * SIMILARITY
    pairs = members.join(centres, ["band", "bucket"]).where(close & (F.col("component") != F.col("centre.of")))
    return pairs.select(F.col("node").alias("a"), F.col("centre.id").alias("b")).distinct()


def remaining_pairs(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(a, b): all pairs of a bucket's members of different components that may be similar.

    A bit in which two sketches differ stands for at least one shingle that only one of the
    sets has, so leaving out pairs with too many such bits loses no similar pair.  Large
    buckets are cut into parts, and each two parts are compared in a group of their own.
    """

    def compare(table: pa.Table) -> pa.Table:
        node, size, component, side = (table[c].to_numpy() for c in ("node", "n_shingles", "component", "first"))
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(node), -1)
        ones = np.flatnonzero(side)
        others = np.flatnonzero(~side) if not side.all() else ones
        found = [np.empty((0, 2), np.int64)]
        for start in range(0, len(ones), 16):
            x = ones[start : start + 16, None]
            differ = np.bitwise_count(sketch[x] ^ sketch[others]).sum(axis=2, dtype=np.int64)
            # Similar sets differ in at most this share of their sizes' sum.
            near = differ * (100 + SIMILARITY) <= (size[x] + size[others]) * (100 - SIMILARITY)
            i, j = np.nonzero(near & (component[x] != component[others]))
            found.append(np.sort(np.stack([node[x[i, 0]], node[others[j]]], axis=1), axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    parts = members.groupBy("band", "bucket").agg(F.ceil(F.count("*") / PART_SETS).alias("parts"))
    placed = members.join(parts, ["band", "bucket"]).withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    placed = placed.join(groups.select("node", "sketch"), "node").select(
        "band", "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        (F.col("part") <= F.col("other")).alias("first"), "node", "n_shingles", "component", "sketch",
    )
    return placed.groupBy("band", "bucket", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def linked_sets(spark: SparkSession, groups: DataFrame, docs: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component) of all sets joined by ``links`` or by similar sets in a shared bucket.

    Comparing members with centres joins most groups cheaply; afterwards every pair that
    still spans two components of a bucket is considered, so no link depends on the centres.
    """
    components = connected_components(spark, links)
    members = materialize(shared_buckets(groups), spark, "shared-buckets")
    links = tested = spark.createDataFrame([], "a long, b long")
    for find_pairs in (centre_pairs, centre_pairs, remaining_pairs):
        members = materialize(split_buckets(members, components, links), spark, "split-buckets")
        if members.isEmpty():
            break
        pairs = materialize(find_pairs(members, groups).join(tested, ["a", "b"], "left_anti"), spark, "candidate-pairs")
        tested = tested.union(pairs).union(pairs.select("b", "a"))
        found = materialize(confirmed(pairs, docs), spark, "similar-pairs")
        links = links.union(found)
        components = connected_components(spark, components.toDF("a", "b").union(found))
    return components


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            keep = []
            for one, other in zip(utf8(batch[2]), utf8(batch[3])):
                x, y = shingle_set(one, SHINGLE_WORDS), shingle_set(other, SHINGLE_WORDS)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both > 0 and 100 * both >= SIMILARITY * (len(x) + len(y) - both))
            return batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

        yield from by_slice(rows)(batches)

    # The text of a centre with many members travels with the members' ids, which spread evenly.
    texts = docs.select(F.col("doc_id").cast("long").alias("b"), F.col("text").alias("text_b"))
    others = docs.select(F.col("doc_id").cast("long").alias("a"), F.col("text").alias("text_a"))
    both = pairs.join(texts, "b").join(others, "a").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(compare, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Documents are linked when their sets of distinct five-word shingles (A-Z lower-cased)
    have a Jaccard similarity of at least 0.75; ``component_id`` is the smallest doc_id
    reachable over links and ``kept`` marks that document.  Texts with fewer words count
    as one shingle; null and empty texts are linked with nothing.  Rows that share a
    doc_id are one vertex, answered once each; a null doc_id is kept and linked with nothing.
    """
    signed = materialize(signatures(docs), spark, "signatures")
    groups = materialize(
        signed.where("doc_id is not null and set_key is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "sketch")]),
        spark,
        "distinct-sets",
    )
    components = linked_sets(spark, groups, docs, same_id_links(signed, groups))
    named = groups.select("set_key", "node").join(components, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component")
    )
    found = signed.drop("bands", "sketch").join(named, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def same_id_links(signed: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between the sets of rows that share a doc_id."""
    repeated = signed.where("set_key is not null").groupBy("doc_id").agg(
        F.min("set_key").alias("set_key"), F.max("set_key").alias("other")
    ).where("set_key <> other")
    keys = repeated.select("doc_id").join(signed.select("doc_id", "set_key"), "doc_id")
    return keys.join(groups.select("set_key", "node"), "set_key").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, n_shingles, component_id, kept."""
    return near_duplicates(spark, spark.read.parquet(table_path(root, "documents")))
