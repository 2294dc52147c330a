"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and BK-trees (Burkhard and Keller, 1973).

1. Compute a 64-bit fingerprint for each text. Later steps work on distinct fingerprints only.
2. Partition the fingerprints into bounded-size shards, so that any two within the radius share at least one shard.
3. Build a BK-tree for each shard and broadcast it to the tasks that query the shard's fingerprints.
4. Group the resulting edges into connected components with alternating star operations (Kiveris et al., 2014).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    format_string,
    least,
    lit,
    map_from_arrays,
    pmod,
    struct,
    when,
    xxhash64,
)

from barloom.llm.text_arrays import concatenated_ranges
from barloom.storage import ensure_checkpoint_dir

SHINGLE_WORDS, RADIUS, SEED = 3, 2, 42
TREE_SIZE, PROBE_BLOCKS = 2_048, 2

# At 16 bytes per node, this caps the broadcast at 8 MB. Above it, trees and probes are sort-merge joined on shard.
MAX_BROADCAST_NODES = 500_000

# The value of each bit in Spark's signed 64-bit integers.
BIT_VALUES = [1 << bit for bit in range(63)] + [-(1 << 63)]
NUM_DISTANCES = 65


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingle hashes, duplicates included."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def refine_masks(mask: int, radius: int) -> list[int]:
    """Split the bits outside ``mask`` into ``radius + 1`` blocks and return the mask extended by each block."""
    free_bits = [value for value in BIT_VALUES if not mask & value]
    return [mask + sum(free_bits[block :: radius + 1]) for block in range(radius + 1)]


def assign_candidate_buckets(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Assign distinct fingerprints to buckets of size 2 to ``tree_size``, so any two within the radius share a bucket.

    Two such fingerprints match on at least one of ``radius + 1`` bit blocks, so buckets are keyed by a block and its
    value. Oversized buckets are split recursively on their remaining bits, which preserves every matching pair.
    """
    pending, masks, assigned_dfs = fingerprints.withColumn("mask", lit(0)), [0], []
    is_oversized = col("size") > tree_size
    while masks:
        mask_map = map_from_arrays(
            lit(masks), array(*(lit(refine_masks(mask, radius)) for mask in masks))
        )
        members = pending.select(
            "fingerprint",
            explode(mask_map[col("mask")].cast("array<bigint>")).alias("mask"),
        )
        members = members.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        bucket_sizes = (
            members.groupBy("mask", "bits")
            .agg(least(count("*"), F.pow(2, 64 - bit_count("mask"))).alias("size"))
            .filter(col("size") > 1)
            .checkpoint()
        )
        members = members.join(bucket_sizes, ["mask", "bits"]).checkpoint()
        assigned_dfs.append(members.filter(~is_oversized))
        pending = members.filter(is_oversized)
        masks = [
            row["mask"]
            for row in bucket_sizes.filter(is_oversized)
            .select("mask")
            .distinct()
            .collect()
        ]
    return reduce(DataFrame.unionByName, assigned_dfs).select(
        "fingerprint", xxhash64("mask", "bits").alias("bucket")
    )


def build_bk_tree(fingerprints: np.ndarray) -> dict[str, np.ndarray]:
    """Build an array-backed BK-tree. Node 0 is the root, ``edges`` is sorted and ``edges[i]`` leads to ``children[i]``.

    An edge is encoded as ``parent * NUM_DISTANCES + distance``. Every node in its subtree is at that Hamming distance
    from the parent.
    """
    nodes = np.unique(fingerprints)
    values = nodes.view(np.uint64).tolist()
    child_by_edge = {}
    for node in range(1, len(values)):
        current = 0
        while current != node:
            distance = (values[node] ^ values[current]).bit_count()
            current = child_by_edge.setdefault(current * NUM_DISTANCES + distance, node)
    edges, children = np.array(sorted(child_by_edge.items()), np.int32).reshape(-1, 2).T
    return {"nodes": nodes, "edges": edges, "children": children}


def search_bk_tree(
    tree: dict[str, np.ndarray], probes: np.ndarray, radius: int
) -> np.ndarray:
    """Return all (probe, fingerprint) pairs within the radius, using a breadth-first search vectorized over probes.

    By the triangle inequality, only edges within the radius of a probe's distance to the node can lead to a match.
    """
    matches = []
    frontier = np.zeros(len(probes), np.int32)
    while len(probes):
        values = tree["nodes"][frontier]
        distance = np.bitwise_count((probes ^ values).view(np.uint64)).astype(np.int32)
        matches.append(np.column_stack([probes, values])[distance <= radius])
        start = np.searchsorted(
            tree["edges"], frontier * NUM_DISTANCES + np.maximum(distance - radius, 0)
        )
        stop = np.searchsorted(
            tree["edges"],
            frontier * NUM_DISTANCES + np.minimum(distance + radius + 1, NUM_DISTANCES),
        )
        probes = np.repeat(probes, stop - start)
        frontier = tree["children"][concatenated_ranges(start, stop - start)]
    return np.concatenate(matches)


def build_spanning_edges(pairs: np.ndarray) -> pa.RecordBatch:
    """Reduce pairs to a spanning forest, with one edge from each non-root fingerprint to its component's minimum."""
    values, endpoints = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(values))
    while (endpoints[:, 0] != endpoints[:, 1]).any():
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return pa.record_batch({"fingerprint": values, "parent": values[roots]}).filter(
        values != values[roots]
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    tree_size: int = TREE_SIZE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return edges from ``fingerprint`` to a smaller ``parent``, connecting distinct fingerprints within the radius."""
    if radius < 0 or 2**radius > tree_size:
        raise ValueError("the radius must be from 0 to log2(tree_size)")
    ensure_checkpoint_dir(fingerprints.sparkSession)

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, members in zip(batch["shard"], batch["members"]):
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "shard": shard.as_py(),
                            **build_bk_tree(members.values.to_numpy()),
                        }
                    ]
                )

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tree = {
                    name: batch[name][row].values.to_numpy()
                    for name in ("nodes", "edges", "children")
                }
                yield build_spanning_edges(
                    search_bk_tree(tree, batch["probes"][row].values.to_numpy(), radius)
                )

    members = assign_candidate_buckets(
        fingerprints.select("fingerprint"), radius, tree_size
    )
    node_count = members.count()
    members = members.withColumn(
        "shard", pmod("bucket", lit(math.ceil((node_count + 1) / tree_size)))
    )
    trees = (
        members.groupBy("shard")
        .agg(collect_set("fingerprint").alias("members"))
        .mapInArrow(
            build_trees,
            "shard bigint, nodes array<bigint>, edges array<int>, children array<int>",
        )
    )
    return (
        members.groupBy(
            "shard", pmod(F.hash("fingerprint"), lit(PROBE_BLOCKS)).alias("block")
        )
        .agg(collect_set("fingerprint").alias("probes"))
        .join(
            (
                broadcast(trees)
                if node_count <= max_broadcast_nodes
                else trees.hint("merge")
            ),
            "shard",
        )
        .mapInArrow(search_trees, "fingerprint bigint, parent bigint")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Update edges iteratively until each fingerprint has one ``parent``, the minimum of its connected component.

    The number of iterations is logarithmic in the component size. No step collects the children of a parent, and
    both sides of the join are checkpointed, so adaptive query execution can split skewed parent keys.
    """
    parent = col("parent")
    min_parent = col("lowest")
    edges = edges.withColumn("changed", lit(True)).checkpoint()
    while not edges.filter(col("changed")).isEmpty():
        grandparents = (
            edges.groupBy(col("fingerprint").alias("parent"))
            .agg(F.min("parent").alias("above"))
            .checkpoint()
        )
        edges = (
            edges.join(grandparents, "parent", "left")
            .withColumn("parent", coalesce("above", "parent"))
            .withColumn(
                "lowest", F.min("parent").over(Window.partitionBy("fingerprint"))
            )
            .select(
                when(parent == min_parent, col("fingerprint"))
                .otherwise(parent)
                .alias("fingerprint"),
                min_parent.alias("parent"),
                (col("above").isNotNull() | (parent != min_parent)).alias("changed"),
            )
            .groupBy("fingerprint", "parent")
            .agg(bool_or("changed").alias("changed"))
            .checkpoint()
        )
    return edges.drop("changed")


def simhash_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if at most ``radius`` bits differ. The full text is lowercased (ASCII only) and split on
    ASCII whitespace; a text shorter than ``shingle_words`` forms one shingle. A null or blank text has fingerprint
    zero and is matched like any other. Duplicate rows and rows with null ids are preserved, and ``component_id`` is
    null only if every id in the component is null. The id may be of any orderable type. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    fingerprint_col = arrow_udf(compute_fingerprints, "bigint")(
        col("text").cast("binary")
    )
    fingerprints = docs.select(
        "doc_id", fingerprint_col.alias("fingerprint")
    ).checkpoint()
    distinct = (
        fingerprints.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"))
        .checkpoint()
    )
    roots = (
        distinct.join(
            find_connected_components(find_near_duplicate_edges(distinct, radius)),
            "fingerprint",
            "left",
        )
        .select(
            "fingerprint", "first_id", coalesce("parent", "fingerprint").alias("root")
        )
        .checkpoint()
    )
    components = (
        roots.groupBy("root").agg(F.min("first_id").alias("component_id")).checkpoint()
    )
    return fingerprints.join(roots.join(components, "root"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest id in each of the ``simhash_components``.

    Null ids sort last, ties are broken by a hash of the text, and exact duplicates are reduced to one row. Texts are
    shuffled once, by id, and sorted only if a retained row has duplicates.
    """
    row_key = struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    keyed_docs = docs.select(row_key.alias("doc_id"), struct("*").alias("row"))
    components = simhash_components(
        keyed_docs.select("doc_id", "row.text"), shingle_words, radius
    )
    canonical_ids = (
        components.filter(col("doc_id") == col("component_id"))
        .groupBy("doc_id")
        .count()
        .checkpoint()
    )
    if not canonical_ids.filter(col("count") > 1).isEmpty():
        row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
        keyed_docs = keyed_docs.withColumn("copy", row_number).filter(col("copy") == 1)
    # The ids are distinct and much smaller than the texts, so use them as the hash join's build side and stream the texts.
    return keyed_docs.join(
        canonical_ids.hint("shuffle_hash"), "doc_id", "left_semi"
    ).select("row.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's id, its fingerprint as 16 hex digits, and the smallest id in its near-duplicate group."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return simhash_components(docs).withColumn(
        "fingerprint", format_string("%016x", "fingerprint")
    )
