"""Build a prefix trie of conversations to measure how much text prefix sharing would save.

The trie is built by van Emde Boas recursion on its height. Every sequence of turns is split at half depth, and the
prefix above each split gets a node id. The upper halves form the upper trie, and the lower halves a forest rooted at
those ids. Both are half as high and independent, so one recursive call builds them together. The totals of each lower
tree are then rolled up into the trie above it. Pieces record their split points, so the rollup needs sums but no join.

A row holds at most one *block* of a few turns of a conversation. A *span* is an aligned range of turns, indexed by its
``place`` among the spans of the same height, and a *piece* is a span attached to a ``root`` node id. A piece of up to
one block stores its turns inline, so it is split locally, and most conversations reach their nodes in a single shuffle.

Larger pieces look up the digests of their halves and are deduplicated after each split. The top-level splits fall after
1, 2, 4, ... blocks. If a conversation's prefix is unique at one of them, the lower tree is an unshared path, which is
attached directly; only the *head* above it goes through the recursion. The number of Spark jobs is therefore
logarithmic in the longest shared prefix, and their row counts grow with the number of turns. Node ids and digests are
SHA-256 truncated to 128 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count,
    explode,
    first,
    getbit,
    greatest,
    inline,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sha2,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from barloom.operators.series import join_skewed
from barloom.storage import ensure_checkpoint_dir

ROOT = bytes(16)

# ``above`` lists the split points above a piece's root, and ``tops`` the roots of the lower trees at whose last level
# the piece ends.
PIECE = ["name", "root", "place", "above", "tops"]

# A block's ``content`` packs each turn as its digest followed by its size in eight bytes.
BLOCK_TURNS, TURN_BYTES = 16, len(ROOT) + 8

# Subtree aggregates: the root's direct children, the branches beyond each node's first, and the bytes saved.
TOTALS = ["children", "forks", "saved"]

# A node's conversation ids are concatenated in buckets ("runs") of ids that differ only in this many low-order bits.
RUN_BITS = 12


class Trie(NamedTuple):
    """The ``nodes`` of a trie, and ``ends``, which maps each ``conv_id`` to its terminal ``node``."""

    nodes: DataFrame
    ends: DataFrame


def _digest(kind: bytes, *parts: Column | str) -> Column:
    return unhex(substring(sha2(concat(lit(kind), *parts), 256), 1, 2 * len(ROOT)))


def number_turns(conversations: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``depth``, the ``digest`` of its role and text, and its text ``size``.

    Rows are ordered by ``turn``, nulls first, then by role and text. A null role or text is treated as empty,
    duplicate rows count as separate turns, rows with a null ``conv_id`` are dropped, and other columns are ignored.
    The sort is range-partitioned, so even a single conversation is distributed over many tasks.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    role, text = (
        coalesce(name, lit("")).cast("binary").alias(name) for name in ("role", "text")
    )
    ranked = (
        conversations.filter(col("conv_id").isNotNull())
        .select(col("conv_id").cast("bigint"), "turn", role, text)
        .orderBy("conv_id", "turn", "role", "text")
        .select(
            "conv_id",
            _digest(b"turn", _digest(b"role", "role"), "text").alias("digest"),
            length("text").cast("bigint").alias("size"),
            spark_partition_id().alias("part"),
            monotonically_increasing_id().alias("rank"),
        )
        .checkpoint()
    )
    cumulative_turns = F.sum("turns").over(
        Window.partitionBy("conv_id").orderBy("part")
    )
    partition_offsets = (
        ranked.groupBy("conv_id", "part")
        .agg(count("*").alias("turns"), F.max("rank").alias("last_rank"))
        .select("conv_id", "part", (cumulative_turns - col("last_rank")).alias("shift"))
    )
    depth = (col("rank") + col("shift")).alias("depth")
    return ranked.join(partition_offsets, ["conv_id", "part"]).select(
        "conv_id", depth, "digest", "size"
    )


def build_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, block_turns: int = BLOCK_TURNS
) -> Trie:
    """Build the trie from the output of ``number_turns``. ``conv_ids`` may add conversations that have no turns.

    Each distinct prefix of turns is a node, starting from the root at ``depth`` 0, and the conversations with that
    prefix are its members. A node has its id ``node``, its ``parent``, its smallest member ``conv_id`` and that of
    its parent, ``n_convs`` members and ``n_children``. ``n_leaves`` and ``saved_tokens`` are aggregated over its
    subtree, itself included; the latter is the bytes of text saved by storing each shared turn once. Empty input
    produces no nodes. ``block_turns``, a power of two, limits the turns per row and affects only the node ids.
    """
    if block_turns < 1 or block_turns.bit_count() != 1:
        raise ValueError(f"block_turns must be a power of two, not {block_turns}")
    ensure_checkpoint_dir(turns.sparkSession)
    blocks = _group_into_blocks(turns, conv_ids, block_turns).checkpoint()
    depth = col("depth")
    short_blocks = blocks.filter(depth < block_turns)
    long_blocks = blocks.filter(depth >= block_turns)
    height = blocks.agg(F.max(depth)).first()[0] or 0

    pieces = _to_root_pieces(short_blocks.filter(depth > 0))
    end_node = _block_end_node(lit(ROOT), block_turns)
    heads = short_blocks.select(
        "conv_id", depth.alias("length"), depth.alias("head"), end_node.alias("node")
    )
    heads_with_paths = heads.limit(0)
    if height >= block_turns:
        long_pieces, long_heads, height = _split_to_block_level(
            long_blocks, block_turns
        )
        pieces = pieces.unionByName(long_pieces)
        heads = heads.unionByName(long_heads)
        heads_with_paths = long_heads.filter(col("head") < col("length"))

    num_levels = max(height - 1, 0).bit_length()
    turn_pieces = _merge_duplicate_pieces(
        _split_to_turn_level(pieces, min(2**num_levels, block_turns)), "size"
    ).checkpoint()
    subtree_totals = _accumulate_subtree_totals(
        _compute_local_totals(turn_pieces, heads, heads_with_paths).checkpoint(),
        num_levels,
    )
    nodes = subtree_totals.select("node", "about.*", *TOTALS).drop("tops").checkpoint()

    parents = nodes.select(
        col("node").alias("parent"), col("conv_id").alias("parent_conv_id")
    )
    node_stats = join_skewed(
        nodes, parents, ["parent"], "left", "node", stored=True
    ).select(
        "node",
        "parent",
        "conv_id",
        (col("place") + 1).alias("depth"),
        "parent_conv_id",
        col("n").alias("n_convs"),
        col("children").alias("n_children"),
        (col("forks") + 1).alias("n_leaves"),
        (col("saved") + (col("n") - 1) * col("size")).alias("saved_tokens"),
    )
    ends = heads.select("conv_id", _path_node_id(col("length")).alias("node"))
    return Trie(
        node_stats.unionByName(
            _build_unshared_paths(long_blocks, heads_with_paths, block_turns)
        ),
        ends,
    )


def _group_into_blocks(
    turns: DataFrame, conv_ids: DataFrame | None, block_turns: int
) -> DataFrame:
    """Return each block's ``content`` and the ``depth`` of its last turn. An empty conversation is one empty block."""

    def pack_turn(content: Column, turn: Column) -> Column:
        return concat(
            content, turn["digest"], unhex(lpad(F.hex(turn["size"]), 16, "0"))
        )

    depth = col("depth")
    turns = turns.select("conv_id", "depth", "digest", "size")
    if conv_ids is not None:
        placeholder_turns = conv_ids.select("conv_id", lit(0).alias("depth")).dropna()
        turns = turns.unionByName(placeholder_turns, allowMissingColumns=True)
    block_index = shiftright(greatest(depth - 1, lit(0)), block_turns.bit_length() - 1)
    sorted_turns = sort_array(
        collect_list(when(depth > 0, struct(depth, "digest", "size")))
    )
    return turns.groupBy("conv_id", block_index.alias("place")).agg(
        F.max(depth).alias("depth"),
        aggregate(sorted_turns, lit(b""), pack_turn).alias("content"),
    )


def _split_to_block_level(
    blocks: DataFrame, block_turns: int
) -> tuple[DataFrame, DataFrame, int]:
    """Recurse down to single blocks and return the pieces, the heads' end nodes, and the longest head's turn count."""
    lengths = _compute_head_lengths(blocks).checkpoint()
    max_head_length = lengths.agg(F.max("head")).first()[0]
    blocks_with_lengths = join_skewed(
        blocks, lengths, ["conv_id"], salt_by="depth", stored=True
    )
    span_levels = _pair_spans(
        blocks_with_lengths.filter(col("depth") <= col("head")),
        -(-max_head_length // block_turns),
    )
    pieces = _split_recursively(
        _merge_duplicate_pieces(_select_whole_conversations(span_levels[-1])),
        span_levels[:-1],
    )
    heads = _add_head_end_nodes(lengths, span_levels, blocks, block_turns).checkpoint()
    return (
        pieces.join(blocks.drop("depth"), ["conv_id", "place"]),
        heads,
        max_head_length,
    )


def _compute_head_lengths(blocks: DataFrame) -> DataFrame:
    """Compute each conversation's ``length`` and its ``head`` length.

    The head ends at the first top-level split where the prefix is unique, or covers the whole conversation if there
    is none. Prefixes are compared by a checksum that allows map-side aggregation. A collision only lengthens a head.
    """
    depth = col("depth")
    block_index = col("place")
    level = when(block_index > 0, length(F.bin(block_index))).otherwise(0)
    unique_prefixes = (
        blocks.groupBy("conv_id", level)
        .agg(
            F.max(depth).alias("head"),
            bit_xor(xxhash64(depth, "content")).alias("checksum"),
        )
        .withColumn(
            "checksum",
            bit_xor("checksum").over(Window.partitionBy("conv_id").orderBy("head")),
        )
        .groupBy("head", "checksum")
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n"))
        .filter(col("n") == 1)
    )
    return (
        blocks.select("conv_id", depth)
        .unionByName(
            unique_prefixes.select("conv_id", "head"), allowMissingColumns=True
        )
        .groupBy("conv_id")
        .agg(
            F.max(depth).alias("length"),
            coalesce(F.min("head"), F.max(depth)).alias("head"),
        )
    )


def _path_node_id(depth: Column) -> Column:
    """Return the node id at ``depth`` on the unshared path that starts at ``node``, the end of a ``head``."""
    path_node = _digest(b"path", "node", depth.cast("string").cast("binary"))
    return when(depth > col("head"), path_node).otherwise(col("node"))


def _build_unshared_paths(
    blocks: DataFrame, heads: DataFrame, block_turns: int
) -> DataFrame:
    """Build the nodes below the given heads. Each node belongs to exactly one conversation."""
    depth = col("depth")
    tail_blocks = join_skewed(
        blocks, heads, ["conv_id"], salt_by="depth", stored=True
    ).filter(depth > col("head"))
    return tail_blocks.withColumn(
        "depth", explode(sequence(col("place") * block_turns + 1, depth))
    ).select(
        _path_node_id(depth).alias("node"),
        _path_node_id(depth - 1).alias("parent"),
        "conv_id",
        depth,
        col("conv_id").alias("parent_conv_id"),
        lit(1).alias("n_convs"),
        (depth < col("length")).cast("int").alias("n_children"),
        lit(1).alias("n_leaves"),
        lit(0).alias("saved_tokens"),
    )


def _pair_spans(blocks: DataFrame, longest: int) -> list[DataFrame]:
    """Return one DataFrame per span height (2, 4, ... blocks) with each span's ``upper`` and ``lower`` half digests.

    Once a conversation fits in an upper half, it is dropped from later levels, so the total row count is about the
    number of blocks. At the last level, even the longest conversation (``longest`` blocks) fits in an upper half.
    """
    spans = blocks.select(
        "conv_id", "place", _digest(b"block", "content").alias("digest")
    )
    is_upper = col("place") % 2 == 0
    span_levels = []
    for _ in range((longest - 1).bit_length() + 1):
        span_pairs = spans.groupBy(
            "conv_id", shiftright("place", 1).alias("place")
        ).agg(
            F.max(when(is_upper, col("digest"))).alias("upper"),
            F.max(when(~is_upper, col("digest"))).alias("lower"),
        )
        span_levels.append(span_pairs.checkpoint())
        digest = _digest(b"span", "upper", coalesce("lower", lit(b"")))
        spans = (
            span_levels[-1]
            .filter(~_is_whole_conversation())
            .select("conv_id", "place", digest.alias("digest"))
        )
    return span_levels


def _is_whole_conversation() -> Column:
    return (col("place") == 0) & col("lower").isNull()


def _to_root_pieces(conversations: DataFrame) -> DataFrame:
    """Convert each conversation, represented by a single ``content`` value, into one piece under the trie root."""
    node_id = _digest(b"node", lit(ROOT), "content").alias("name")
    empty_splits = [
        array().cast("array<binary>").alias(col_name) for col_name in ("above", "tops")
    ]
    root = lit(ROOT).alias("root")
    n = lit(1).alias("n")
    return conversations.select(
        node_id, root, "place", *empty_splits, "content", "conv_id", n
    )


def _select_whole_conversations(span_pairs: DataFrame) -> DataFrame:
    """Return the conversations that fit in an upper half, as pieces."""
    return _to_root_pieces(
        span_pairs.filter(_is_whole_conversation()).withColumnRenamed(
            "upper", "content"
        )
    )


def _merge_duplicate_pieces(pieces: DataFrame, *kept: str) -> DataFrame:
    """Deduplicate pieces, keeping the smallest ``conv_id`` and summing the conversation count ``n``."""
    return pieces.groupBy(*PIECE, *kept).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n").alias("n")
    )


def _halve_pieces(pieces: DataFrame) -> DataFrame:
    """Split each piece at a node id derived from its ``upper`` half, and attach its ``lower`` half, if any, there."""

    def make_piece(*values: Column, content_col: str) -> Column:
        return struct(
            *(value.alias(field) for value, field in zip(values, PIECE)),
            col(content_col).alias("content"),
        )

    node_id, root, split_id, span_index, above, tops = map(
        col, ("name", "root", "cut", "place", "above", "tops")
    )
    upper = make_piece(
        split_id, root, 2 * span_index, above, F.slice(tops, 1, 0), content_col="upper"
    )
    lower = make_piece(
        node_id,
        split_id,
        2 * span_index + 1,
        array_append(above, root),
        array_append(tops, split_id),
        content_col="lower",
    )
    return (
        pieces.withColumn("cut", _digest(b"node", root, "upper"))
        .select(inline(array(upper, lower)), "conv_id", "n")
        .filter(length("content") > 0)
    )


def _split_recursively(pieces: DataFrame, span_levels: list[DataFrame]) -> DataFrame:
    """Split pieces in half, processing upper and lower halves together, until each piece is one block."""
    if not span_levels:
        return pieces
    # Each piece joins on its smallest member's spans, so even a widely shared piece is a single row in this join.
    halved = _halve_pieces(pieces.join(span_levels[-1], ["conv_id", "place"]))
    return _split_recursively(
        _merge_duplicate_pieces(
            halved.unionByName(_select_whole_conversations(span_levels[-1]))
        ),
        span_levels[:-1],
    )


def _split_to_turn_level(pieces: DataFrame, height: int) -> DataFrame:
    """Split pieces that store up to ``height`` turns inline into single turns, and decode each turn's ``size``."""
    if height == 1:
        size = conv(F.hex(substring("content", len(ROOT) + 1, 8)), 16, 10)
        return pieces.withColumn("size", size.cast("bigint"))
    half_bytes = height // 2 * TURN_BYTES
    halves = {
        "upper": substring("content", 1, half_bytes),
        "lower": substring("content", half_bytes + 1, half_bytes),
    }
    return _split_to_turn_level(_halve_pieces(pieces.withColumns(halves)), height // 2)


def _compute_local_totals(
    turn_pieces: DataFrame, heads: DataFrame, heads_with_paths: DataFrame
) -> DataFrame:
    """Return every ``node`` with its metadata in ``about`` and the ``TOTALS`` of the lower tree rooted at it.

    The trie root is above all split points, so its totals are already complete.
    """
    conv_id = col("conv_id")
    n = col("n")
    span_index = col("place")
    metadata = struct(
        col("root").alias("parent"), conv_id, span_index, n, "size", "tops"
    ).alias("about")
    child_totals = turn_pieces.groupBy(col("root").alias("node"), "above").agg(
        count("*").alias("children"),
        (count("*") - 1).alias("forks"),
        F.sum((n - 1) * col("size")).alias("saved"),
    )
    root_node = heads.agg(
        lit(ROOT).alias("name"), F.min(conv_id).alias("conv_id"), count("*").alias("n")
    ).filter(n > 0)
    nodes = turn_pieces.unionByName(root_node, allowMissingColumns=True).fillna(
        {"place": -1, "size": 0}
    )
    contributions = [
        _propagate_to_ancestors(
            child_totals.withColumn("about", lit(None)), col("above")
        ),
        nodes.select(col("name").alias("node"), metadata),
        # An unshared path adds one child to its parent node, but no extra leaves or saved bytes.
        heads_with_paths.select("node", lit(1).alias("children")),
    ]
    return _sum_by_node(
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            contributions,
        )
    )


def _accumulate_subtree_totals(local_totals: DataFrame, num_levels: int) -> DataFrame:
    """Complete each node's totals by adding those of the subtrees attached at the last level of its lower tree.

    The splits at a tree's last level were made at greater heights than the one at its root, so they roll up first.
    A node is only included from the first height whose splits can reach it, so one deep branch does not cause all
    other nodes to be shuffled.
    """
    depth = col("about.place") + 1
    nodes = local_totals.limit(0)
    pending = local_totals
    for height in (2**power for power in range(num_levels - 1, 0, -1)):
        is_active = depth >= height // 2 if height > 2 else lit(True)
        nodes = nodes.union(pending.filter(is_active))
        pending = pending.filter(~is_active)
        ancestors = when(depth % (2 * height) == height, col("about.tops")).otherwise(
            array()
        )
        nodes = _sum_by_node(_propagate_to_ancestors(nodes, ancestors))
    return nodes.union(pending)


def _propagate_to_ancestors(nodes: DataFrame, ancestors: Column) -> DataFrame:
    """Emit each row unchanged, plus one row per entry in ``ancestors`` with only its forks and saved bytes."""
    is_self = col("step") == 0
    targets = posexplode(array_prepend(ancestors, col("node"))).alias("step", "node")
    self_only_cols = (
        when(is_self, col(name)).alias(name) for name in ("about", "children")
    )
    return nodes.select(targets, "about", *TOTALS).select(
        "node", *self_only_cols, "forks", "saved"
    )


def _sum_by_node(rows: DataFrame) -> DataFrame:
    totals = (zeroifnull(F.sum(name)).alias(name) for name in TOTALS)
    return rows.groupBy("node").agg(
        first("about", ignorenulls=True).alias("about"), *totals
    )


def _add_head_end_nodes(
    lengths: DataFrame,
    span_levels: list[DataFrame],
    blocks: DataFrame,
    block_turns: int,
) -> DataFrame:
    """Add the ``node`` at which each head ends, derived by following one split per set bit in the head's length.

    The set bits of the full-block count index into ``span_levels``. Bit -1 is a sentinel for a trailing partial block.
    """
    bit, head = col("bit"), col("head")
    num_full_blocks = shiftright(head, block_turns.bit_length() - 1)
    set_bits = F.filter(
        sequence(lit(0), lit(len(span_levels) - 1)),
        lambda pos: getbit(num_full_blocks, pos) == 1,
    )
    split_bits = when(head % block_turns > 0, array_append(set_bits, -1)).otherwise(
        set_bits
    )
    splits = lengths.withColumn("bit", explode(split_bits)).withColumn(
        "place", call_function("shiftright", num_full_blocks, bit + 1)
    )
    spans = blocks.filter(col("depth") % block_turns > 0).select(
        "conv_id", lit(-1).alias("bit"), "place", "content"
    )
    for level, span_pairs in enumerate(span_levels):
        spans = spans.union(span_pairs.select("conv_id", lit(level), "place", "upper"))

    top_down_digests = sort_array(
        collect_list(when(bit >= 0, struct(bit, "content"))), asc=False
    )["content"]
    root = aggregate(
        top_down_digests, lit(ROOT), lambda node, span: _digest(b"node", node, span)
    )
    partial_block = coalesce(F.max(when(bit < 0, col("content"))), lit(b""))
    return (
        splits.join(spans, ["conv_id", "bit", "place"])
        .groupBy(*lengths.columns)
        .agg(root.alias("root"), partial_block.alias("content"))
        .select(
            *lengths.columns, _block_end_node(col("root"), block_turns).alias("node")
        )
    )


def _block_end_node(root: Column, block_turns: int) -> Column:
    """Return the id of the node at which a partial block's ``content`` ends when attached to ``root``."""
    content = col("content")
    num_turns = (length(content) / TURN_BYTES).cast("int")
    heights = lit([block_turns >> level for level in range(block_turns.bit_length())])

    def descend(node: Column, height: Column) -> Column:
        start = (num_turns - num_turns % (2 * height)) * TURN_BYTES
        return _digest(b"node", node, content.substr(start + 1, height * TURN_BYTES))

    return aggregate(
        F.filter(heights, lambda height: num_turns.bitwiseAND(height) > 0),
        root,
        descend,
    )


def summarise_trie(trie: Trie) -> DataFrame:
    """Return the nodes without node ids, each with ``ends_sha256``: a digest of the conversation ids that end there.

    The ids are sorted in ascending order and joined with commas, which is done per bucket, in parallel. Only the
    hashing of a node's buckets must run in a single task, which holds one batch of them in memory at a time.
    """

    def hash_ids_by_node(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, str]]:
        buckets = (
            bucket
            for batch in batches
            for bucket in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        for node, node_buckets in groupby(buckets, itemgetter(0)):
            digest = hashlib.sha256(next(node_buckets)[1].encode())
            for _, ids in node_buckets:
                digest.update(f",{ids}".encode())
            yield node, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(hash_ids_by_node(batches), 10_000):
            yield pa.record_batch(
                list(map(pa.array, zip(*rows))), ["node", "ends_sha256"]
            )

    digests = (
        trie.ends.groupBy("node", shiftright("conv_id", RUN_BITS).alias("run"))
        .agg(
            array_join(
                sort_array(collect_list("conv_id")).cast("array<string>"), ","
            ).alias("ids")
        )
        .repartition("node")
        .sortWithinPartitions("node", "run")
        .mapInArrow(hash_partition, "node binary, ends_sha256 string")
    )
    summary = trie.nodes.join(digests, "node", "left").drop("node", "parent")
    return summary.fillna(hashlib.sha256().hexdigest(), "ends_sha256")
