"""Test the prefix trie against a reference trie built one turn at a time. All chat turns here are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, lit, repeat

from barloom.llm import prefix_trie
from barloom.llm.prefix_trie import build_trie, number_turns, summarise_trie
from tests.llm.plain_trie import reference_conversations, reference_trie

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.mark.parametrize("block_turns", [4, 16, 32])
def test_trie_matches_reference_with_branching_edge_cases_and_skew(
    spark, configure, block_turns
):
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "20k")
    configure("spark.barloom.joins.broadcastRows", "0")
    rng, conversations = random.Random(4), [["a"] * 16]
    for _ in range(120):
        parent = rng.choice(conversations)
        conversations.append(
            (
                parent[: rng.randint(0, len(parent) + 2)]
                + rng.choices("aé", k=rng.randrange(9))
            )[:16]
        )
    conversations += [["a"]] * 200
    rows = [
        (97 * n - 500, 2 * turn, "user", text)
        for n, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]
    edge_cases = [
        (None, None, None),
        (1, "b", "c"),
        (1, "b", "c"),
        (1, "", "bc"),
        (1, "b", "🙂" * 50_000),
    ]
    rows += [(conv_id, *row) for conv_id in (1, 2**62) for row in edge_cases] + [
        (2, 0, "", ""),
        (None, 0, "user", "lost"),
    ]

    conflicting_columns = {
        name: lit("extra") for name in ("depth", "digest", "size", "part", "rank")
    }
    turns_df = number_turns(
        spark.createDataFrame(rng.sample(rows, len(rows)), TURNS_SCHEMA).withColumns(
            conflicting_columns
        )
    )
    trie = build_trie(
        turns_df,
        spark.createDataFrame([(-900,), (1,), (None,)], "conv_id bigint"),
        block_turns,
    )
    expected = reference_trie(reference_conversations(rows) | {-900: []})
    assert max(row[1] for row in expected) == 16
    assert sorted(summarise_trie(trie).collect()) == expected


@pytest.mark.parametrize(("block_turns", "head_blocks"), [(1, 4), (16, 1)])
def test_long_unshared_conversation_does_not_increase_recursion_depth(
    spark, monkeypatch, block_turns, head_blocks
):
    original_pair_spans = prefix_trie._pair_spans
    recorded_lengths = []

    def spy_pair_spans(turns, longest):
        recorded_lengths.append(longest)
        return original_pair_spans(turns, longest)

    monkeypatch.setattr(prefix_trie, "_pair_spans", spy_pair_spans)
    conversations = [
        "abc" + "x" * 600,
        "abcy" + "x" * 20,
        "abc",
        "ab",
        "ba",
        "bacd",
        "z",
        "yx" * 9,
    ]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]
    trie = build_trie(
        number_turns(spark.createDataFrame(rows, TURNS_SCHEMA)), block_turns=block_turns
    )
    assert recorded_lengths == [head_blocks]
    assert sorted(summarise_trie(trie).collect()) == reference_trie(
        reference_conversations(rows)
    )

    nodes = trie.nodes.collect()
    node_positions = {node.node: (node.conv_id, node.depth) for node in nodes}
    assert len(node_positions) == len(nodes)
    assert all(
        node_positions[node.parent] == (node.parent_conv_id, node.depth - 1)
        for node in nodes
        if node.depth
    )


def test_numbers_turns_of_one_conversation_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    turn = col("id").cast("int")
    turns_df = spark.range(500).select(
        lit(7), turn, lit("user"), repeat(lit("x"), turn + 1)
    )
    numbered_rows = number_turns(
        turns_df.toDF("conv_id", "turn", "role", "text")
    ).collect()
    assert len(numbered_rows) == 500 and all(
        row.depth == row.size for row in numbered_rows
    )


def test_empty_input_returns_no_nodes(spark):
    assert (
        summarise_trie(
            build_trie(number_turns(spark.createDataFrame([], TURNS_SCHEMA)))
        ).collect()
        == []
    )


@pytest.mark.parametrize("block_turns", [0, -4, 12])
def test_rejects_block_size_that_is_not_a_power_of_two(spark, block_turns):
    with pytest.raises(ValueError, match="power of two"):
        build_trie(spark.range(0), block_turns=block_turns)
