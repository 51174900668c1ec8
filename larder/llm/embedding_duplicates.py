"""Near-duplicate embeddings found with small-world graphs over shards.

Distinct vectors of a label are dealt to shards of bounded size, each with a graph of its
own, and every vector is looked up in every shard.  An audit compares part of the lookups
with a full comparison and widens the beam until they agree; a vector whose beam fills up
with links is compared with the whole shard, so large groups lose nothing.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import small_world
from larder.llm.components import connected_components
from larder.llm.words import table_path
from larder.workspace import materialize

SIMILARITY = 0.98
#: Expected number of vectors in a shard.
SHARD_ROWS = 4_000
BEAM = 32
#: Lookups audited for each pair of shards, and the share of their links to be found.
AUDITED = 128
RECALL = 0.99
BLOCK = 256

KEY = ["label", "size", "shard", "other"]


def unit_vectors(column: pa.ChunkedArray, size: int) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def build_graph(rows: pa.Table) -> pa.Table:
    """One row that holds the shard's vectors, in random but repeatable order, and graph."""
    rows = rows.sort_by("node")
    order = np.random.default_rng(17).permutation(len(rows))
    vectors = unit_vectors(rows["embedding"], rows["size"][0].as_py())[order]
    shard = {
        "node": rows["node"].to_numpy()[order], "copies": rows["copies"].to_numpy()[order],
        "vectors": vectors, "layers": small_world.build(vectors.astype(np.float32)),
    }
    return rows.select(["label", "size", "shard"]).slice(0, 1).append_column("graph", pa.array([pickle.dumps(shard)], pa.binary()))


class Groups:
    """Vectors of a task hung below the first of their group."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def find_links(base: dict, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links (query, node) found through the graph, and the queries left to compare in full."""
    vectors, low = base["vectors"], base["vectors"].astype(np.float32)
    audited = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(np.int64))
    truth = queries[audited] @ vectors.T >= SIMILARITY
    width = BEAM

    def look_up(which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = []
        for i in range(0, len(which), BLOCK):
            at = which[i : i + BLOCK]
            ids, _ = small_world.search(low, base["layers"], queries[at].astype(np.float32), width)
            linked = (np.einsum("bkd,bd->bk", vectors[ids], queries[at]) >= SIMILARITY) & (ids >= 0)
            full = linked.all(axis=1)
            row, k = np.nonzero(linked & ~full[:, None])
            found.append((at[row], ids[row, k], at[full]))
        return tuple(np.concatenate(x) for x in zip(*found))

    while width < len(vectors):
        row, _, full = look_up(audited)
        wanted = truth[~np.isin(audited, full)].sum()
        if len(row) >= RECALL * wanted:
            return look_up(np.arange(len(queries)))
        width *= 2
    none = np.empty(0, np.int64)
    return none, none, np.arange(len(queries))


def compare_shards(graph: pa.Table, rows: pa.Table) -> pa.Table:
    """(node, n_links, root) for the vectors of two shards that are linked across them.

    Within one shard every link is seen from both ends; between two, each end is counted here.
    """
    schema = pa.schema([("node", pa.int64()), ("n_links", pa.int64()), ("root", pa.int64())])
    if not len(graph) or not len(rows):
        return schema.empty_table()
    base = pickle.loads(graph["graph"][0].as_py())
    same = graph["shard"][0].as_py() == graph["other"][0].as_py()
    n = len(base["node"])
    if same:
        queries, nodes, copies, shift = base["vectors"], base["node"], base["copies"], 0
    else:
        rows = rows.sort_by("node")
        queries, shift = unit_vectors(rows["embedding"], rows["size"][0].as_py()), n
        nodes = np.concatenate([base["node"], rows["node"].to_numpy()])
        copies = np.concatenate([base["copies"], rows["copies"].to_numpy()])
    groups, n_links = Groups(len(nodes)), np.zeros(len(nodes), np.int64)
    row, col, full = find_links(base, queries)
    whole = np.zeros(len(nodes), bool)
    whole[full + shift] = True
    pairs = [(row + shift) * len(nodes) + col]
    for i in range(0, len(full), BLOCK):
        at = full[i : i + BLOCK]
        linked = queries[at] @ base["vectors"].T >= SIMILARITY
        if same:
            linked[np.arange(len(at)), at] = False
        n_links[at + shift] += linked @ copies[:n]
        if not same:
            n_links[:n] += copies[at + shift] @ linked
        r, c = np.nonzero(linked & (groups.root[:n] != groups.root[at + shift][:, None]))
        groups.join(at[r] + shift, c)
        if same:
            r, c = np.nonzero(linked & ~whole[:n])
            pairs.append(c * len(nodes) + at[r])
    pairs = np.concatenate(pairs)
    if same:
        a, b = pairs // len(nodes), pairs % len(nodes)
        pairs = np.concatenate([pairs, (b * len(nodes) + a)[~whole[b]]])
    pairs = np.unique(pairs)
    a, b = pairs // len(nodes), pairs % len(nodes)
    a, b = a[a != b], b[a != b]
    np.add.at(n_links, a, copies[b])
    if not same:
        np.add.at(n_links, b, copies[a])
    groups.join(a, b)
    linked = n_links > 0
    return pa.table([nodes[linked], n_links[linked], nodes[groups.root[linked]]], schema=schema)


def embedding_duplicates(spark: SparkSession, embeddings: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row (vec_id, embedding, label).

    Vectors of equal, non-null labels and equal length are linked from a cosine of 0.98
    on; ``n_links`` counts the others linked directly and ``component_id`` is the smallest
    vec_id reachable.  Null, empty and zero vectors and those with null or non-finite
    components are linked with nothing.  Rows that share a vec_id are one vertex.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    usable_rows = rows.where(usable)
    distinct = usable_rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    distinct = materialize(distinct.withColumn("size", F.size("embedding")), spark, "distinct-vectors")
    shards = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    dealt = distinct.join(shards, ["label", "size"]).withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")))
    graphs = dealt.groupBy("label", "size", "shard").applyInArrow(
        build_graph, dealt.select("label", "size", "shard", F.lit(None).cast("binary").alias("graph")).schema
    )
    graphs = materialize(graphs, spark, "graphs").join(shards, ["label", "size"])
    # A pair of shards is compared once: the vectors of the later one in the earlier one's graph.
    left = graphs.withColumn("other", F.explode(F.sequence("shard", F.col("shards") - 1))).select(*KEY, "graph")
    right = dealt.withColumnRenamed("shard", "other").withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), "other")))
    found = materialize(
        left.groupBy(*KEY).cogroup(right.select(*KEY, "node", "copies", "embedding").groupBy(*KEY))
        .applyInArrow(compare_shards, "node long, n_links long, root long"),
        spark,
        "vector-links",
    )
    components = connected_components(spark, found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("n_links").alias("others"))
    named = distinct.join(counts, "node", "left").join(components, "node", "left").select(
        "label", "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")
    )
    joined = rows.join(named, ["label", "embedding"], "left")
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: vec_id, n_links, component_id, kept."""
    return embedding_duplicates(spark, spark.read.parquet(table_path(root, "embeddings")))
