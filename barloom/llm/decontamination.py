"""Detect benchmark text in training documents with spaced seeds (Ma, Tromp and Li, 2002), using only Spark built-ins.

A document is contaminated if one of its token windows matches a window of a benchmark item with at most a few
substitutions. Hashing the whole window would miss such near-duplicates. A *seed* hashes only the positions selected by
a fixed mask, and the masks are designed so that at least one always avoids the substitutions. Documents and items are
joined on their seeds, and each hit is then verified token by token.

Items often share a prompt, so a match refers to a *class*, a set of items that all match at that position, and a
second table lists the members of each class. Windows under a *hot* seed, one shared by many windows, are looked up
with a second set of wildcard masks that ignore only the substituted positions. This keeps the cost of a hit
independent of how many items share it.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    floor,
    from_json,
    get,
    getbit,
    greatest,
    inline,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from barloom.operators.series import join_skewed
from barloom.storage import ensure_checkpoint_dir

WINDOW, SUBSTITUTIONS, SHORTEST_ITEM = 13, 2, 5

# Hot seeds (more windows than this) and large classes (more items than this) are never expanded per document.
LARGE_CLASS_THRESHOLD = 16

# A token is a run of letters, marks and digits, or a single kana or Han character, as those scripts have no spaces.
TOKEN_PATTERN = r"[\p{L}\p{N}\p{M}&&[^\x{3040}-\x{9FFF}]]+|[\x{3040}-\x{9FFF}]"

# Broadcast row limits for seed hashes alone (8 bytes each) and for windows or findings (up to 200 bytes each).
BROADCAST_SEEDS = 4_000_000
BROADCAST_ROWS = 200_000

# Larger seed sets are broadcast as a Bloom filter of this many 64-bit words. Each seed sets a few bits in one word.
FILTER_WORDS, BITS_PER_SEED = 4_000_000, 4


def token_hashes(text: Column) -> Column:
    """Tokenise text and return a 64-bit hash per token, ignoring case, punctuation and whitespace."""
    return transform(
        regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0),
        lambda token: xxhash64(token),
    )


def spaced_seed_masks(
    window: int, substitutions: int
) -> list[tuple[int, tuple[int, ...]]]:
    """Return the seed masks for a window, each as an offset into the window and the positions selected from there.

    Positions are assigned round-robin to ``substitutions + 2`` groups. At least two groups contain no substitutions,
    so there is one mask per pair of groups. Most masks are shifted copies of one another, so a document only needs to
    be hashed once per distinct shape.
    """
    n_groups = substitutions + 2
    if not 2 <= n_groups <= window:
        raise ValueError(
            "a window must have at least two tokens more than substitutions"
        )
    block_starts = range(0, window - n_groups + 1, n_groups)
    return [
        (
            first,
            tuple(start + gap for start in block_starts for gap in (0, second - first)),
        )
        for first, second in combinations(range(n_groups), 2)
    ]


def seed_hash_at(tokens: Column, position: Column, mask: Sequence[int]) -> Column:
    """Hash a mask's shape together with the tokens it selects when applied at ``position``."""
    return xxhash64(
        lit(str(mask)), *(get(tokens, position + offset) for offset in mask)
    )


def bloom_filter_seeds(
    seeds: DataFrame, index: DataFrame, words: int = FILTER_WORDS
) -> DataFrame:
    """Prefilter ``seeds`` with a blocked Bloom filter of the index, without shuffling them (Putze et al., 2007).

    Every row whose ``seed`` is in the index is kept, along with a few false positives. At most ``words`` rows are
    broadcast, regardless of index size. At five indexed seeds per word, the false positive rate is about 1%.
    """
    word = pmod(shiftright("seed", 6 * BITS_PER_SEED), lit(words))
    seed_bits = lit(0).cast("bigint")
    for i in range(BITS_PER_SEED):
        bit_index = shiftright("seed", 6 * i).bitwiseAND(63).cast("int")
        seed_bits = seed_bits.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
    bloom = index.groupBy(word.alias("word")).agg(bit_or(seed_bits).alias("bits"))
    all_bits_set = (word == col("word")) & (
        bitwise_not("bits").bitwiseAND(seed_bits) == 0
    )
    return seeds.join(broadcast(bloom), all_bits_set, "left_semi")


class Overlaps(NamedTuple):
    """Document ``matches``, plus a ``members`` table that maps each ``class_id`` to its ``item_id`` values."""

    matches: DataFrame
    members: DataFrame


def plan_item_searches(
    benchmark: DataFrame,
    window: int = WINDOW,
    substitutions: int = SUBSTITUTIONS,
    shortest_item: int = SHORTEST_ITEM,
) -> DataFrame:
    """Return each benchmark item's ``tokens``, allowed ``substitutions`` and ``search`` strategy.

    Long items are matched by sliding ``windows``. Shorter items are matched ``whole``, with proportionally fewer
    substitutions. Very short phrases occur in ordinary text by chance, so items with fewer than ``shortest_item``
    tokens only match ``as_document``, meaning the document consists of exactly those tokens. Only items with
    ``no_tokens`` are skipped.
    """
    size = F.size("tokens")
    search = (
        when(size == 0, "no_tokens")
        .when(size < shortest_item, "as_document")
        .when(size < window, "whole")
    )
    max_subs = when(size < shortest_item, 0).otherwise(
        floor(least(size, lit(window)) * substitutions / window)
    )
    tokenised = benchmark.select(
        "item_id", token_hashes(coalesce("text", lit(""))).alias("tokens")
    )
    return tokenised.withColumns(
        {"substitutions": max_subs, "search": search.otherwise("windows")}
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    substitutions: int = SUBSTITUTIONS,
    shortest_item: int = SHORTEST_ITEM,
    broadcast_seeds: int = BROADCAST_SEEDS,
) -> Overlaps:
    """Match documents against benchmark items as specified by ``plan_item_searches``, with no false negatives.

    Each match has a ``doc_id``, a token ``position`` and a ``class_id``, along with that class's ``n_items`` and
    smallest ``item_id``. The row's ``substitutions`` is an upper bound for every class member at that position; the
    minimum over an item's classes is its exact substitution count.
    """
    if not 2 <= shortest_item <= window:
        raise ValueError(
            "the shortest item must have from two tokens to a whole window"
        )
    ensure_checkpoint_dir(docs.sparkSession)
    tokens = col("tokens")
    target = col("wanted")
    position = col("position")
    length = col("length")
    items = plan_item_searches(benchmark, window, substitutions, shortest_item).filter(
        F.size(tokens) > 0
    )
    windows = (
        items.withColumn(
            "position",
            explode(sequence(lit(0), greatest(F.size(tokens) - window, lit(0)))),
        )
        .select(
            "item_id",
            F.slice(tokens, position + 1, window).alias("wanted"),
            "substitutions",
        )
        .withColumn("length", F.size(target))
        .distinct()
        .checkpoint()
    )
    max_subs = {window: substitutions} | dict(
        windows.select("length", "substitutions").distinct().collect()
    )
    # Out-of-range positions don't affect a seed hash, so the contiguous mask finds a very short item at a document's end.
    contiguous = [(0, tuple(range(shortest_item)))]
    masks = {
        size: contiguous if size < shortest_item else spaced_seed_masks(size, count)
        for size, count in max_subs.items()
    }

    def build_seeds(size: int) -> Column:
        seeds = (
            struct(lit(offset), seed_hash_at(target, lit(offset), mask))
            for offset, mask in masks[size]
        )
        return when(
            length == size,
            array(*seeds).cast("array<struct<offset: int, seed: bigint>>"),
        )

    seeded = (
        windows.drop("item_id")
        .distinct()
        .select("*", inline(coalesce(*map(build_seeds, masks))))
    )
    hot_seeds = (
        seeded.groupBy("seed").count().filter(col("count") > LARGE_CLASS_THRESHOLD)
    )
    hot_windows = (
        seeded.join(hot_seeds, "seed")
        .select("wanted", lit(True).alias("crowded"))
        .distinct()
        .checkpoint()
    )
    has_hot_windows = not hot_windows.isEmpty()

    # A pattern is a window, or a hot window with some tokens wildcarded. Patterns with the same items form a class.
    wildcards = when(col("crowded"), _wildcard_masks(max_subs)).otherwise(array(lit(0)))
    patterns = (
        windows.join(hot_windows, "wanted", "left")
        .withColumn("blanks", explode(wildcards))
        .select("item_id", _mask_tokens(target).alias("pattern"))
        .distinct()
    )
    classes = patterns.groupBy("pattern").agg(
        bit_xor(xxhash64("item_id")).alias("class_id"),
        F.count("item_id").alias("n_items"),
        F.min("item_id").alias("item_id"),
    )
    classes = classes.checkpoint()
    members = (
        patterns.join(classes.select("pattern", "class_id"), "pattern")
        .select("class_id", "item_id")
        .distinct()
    )

    # Null out the tokens of hot windows so that those sharing a seed deduplicate to a single index row.
    index = seeded.join(hot_windows, "wanted", "left").withColumn(
        "wanted", when(col("crowded").isNull(), target)
    )
    shapes = sorted({mask for size_masks in masks.values() for _, mask in size_masks})
    hits = _find_aligned_hits(
        docs,
        index.distinct().checkpoint(),
        shapes,
        window,
        substitutions,
        broadcast_seeds,
    )

    mismatches = F.size(
        array_remove(
            zip_with("aligned", target, lambda left, right: left == right), True
        )
    )
    candidates = hits.withColumns({"differences": mismatches, "pattern": target})
    if has_hot_windows:
        candidates = candidates.withColumn("blanks", explode(wildcards)).withColumns(
            {
                "differences": when(col("crowded"), bit_count("blanks")).otherwise(
                    col("differences")
                ),
                "pattern": coalesce(target, _mask_tokens(col("aligned"))),
            }
        )
    doc_patterns = (
        candidates.filter(col("differences") <= col("substitutions"))
        .filter((length >= shortest_item) | (position == 0))
        .select("doc_id", "position", "pattern", "differences")
        .distinct()
    )
    matches = (
        join_skewed(doc_patterns, classes, ["pattern"], salt_by="doc_id", stored=True)
        .groupBy("doc_id", "position", "class_id", "n_items", "item_id")
        .agg(F.min("differences").alias("substitutions"))
    )
    return Overlaps(matches, members)


def _wildcard_masks(max_subs: dict[int, int]) -> Column:
    """Return every bitmask over a window's ``length`` positions that has at most ``max_subs[length]`` bits set."""

    def list_bitmasks(size: int) -> list[int]:
        bits = [1 << i for i in range(size)]
        return [
            sum(subset)
            for count in range(max_subs[size] + 1)
            for subset in combinations(bits, count)
        ]

    by_length = from_json(
        lit(json.dumps({size: list_bitmasks(size) for size in max_subs})),
        "map<string, array<bigint>>",
    )
    return by_length[col("length").cast("string")]


def _mask_tokens(tokens: Column) -> Column:
    return transform(tokens, lambda token, i: token * (1 - getbit("blanks", i % 64)))


def _find_aligned_hits(
    docs: DataFrame,
    index: DataFrame,
    shapes: list,
    window: int,
    substitutions: int,
    broadcast_seeds: int,
) -> DataFrame:
    """Join documents to the index on seed, adding each hit's window ``position`` and ``aligned`` document tokens."""
    tokens = col("tokens")
    position = col("position")
    n_index_rows = index.count()
    tokenised = docs.select("doc_id", token_hashes(col("text")).alias("tokens"))
    seeds = tokenised.withColumn(
        "position", explode(sequence(lit(0), F.size(tokens)))
    ).withColumn(
        "seed",
        explode(array(*(seed_hash_at(tokens, position, mask) for mask in shapes))),
    )
    if n_index_rows <= broadcast_seeds:
        hits = seeds.join(broadcast(index.select("seed")), "seed", "left_semi")
        index = broadcast(index) if n_index_rows <= BROADCAST_ROWS else index
    else:
        # Shuffle the candidate seeds without their tokens, then join the tokens back only for documents with a hit.
        doc_hits = bloom_filter_seeds(seeds.drop("tokens"), index).join(
            index, "seed", "left_semi"
        )
        doc_hits = doc_hits.groupBy("doc_id").agg(
            collect_set(struct("position", "seed")).alias("hits")
        )
        hits = tokenised.join(doc_hits, "doc_id").select(
            "doc_id", "tokens", inline("hits")
        )

    return (
        hits.withColumn("first", greatest(position - substitutions, lit(0)))
        .withColumn("around", F.slice(tokens, col("first") + 1, window + substitutions))
        .drop("tokens")
        .join(index, "seed")
        .withColumn("position", position - col("offset"))
        .withColumn(
            "aligned",
            F.slice(
                "around", greatest(position - col("first"), lit(0)) + 1, col("length")
            ),
        )
        .filter((position >= 0) & (F.size("aligned") == col("length")))
    )


def _count_items(findings: DataFrame, members: DataFrame) -> DataFrame:
    """Compute ``n_items`` per document: the distinct members of its small (``classes``) and large (``crowds``) classes.

    Documents containing the same prompt share the same set of large classes, so each set is expanded only once.
    """
    members = members.dropna()
    large_class_sets = findings.select(
        "crowds", xxhash64("crowds").alias("crowd_set")
    ).distinct()
    large_members = large_class_sets.withColumn("class_id", explode("crowds")).join(
        members, "class_id"
    )
    large_members = large_members.select("crowd_set", "item_id").distinct()
    doc_classes = findings.select(
        "doc_id", "classes", xxhash64("crowds").alias("crowd_set")
    )
    small_counts = (
        doc_classes.withColumn("class_id", explode("classes"))
        .join(members, "class_id")
        .join(large_members, ["crowd_set", "item_id"], "left_anti")
        .groupBy("doc_id")
        .agg(count_distinct("item_id").alias("count"))
    )
    large_counts = join_skewed(
        doc_classes,
        large_members.groupBy("crowd_set").count(),
        ["crowd_set"],
        salt_by="doc_id",
    )
    return (
        small_counts.union(large_counts.select("doc_id", "count"))
        .groupBy("doc_id")
        .agg(F.sum("count").alias("n_items"))
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options: int
) -> DataFrame:
    """Add a ``contaminated`` flag, the match counts ``n_windows`` and ``n_items``, and the best-matching ``item_id``.

    ``match_options`` are forwarded to ``find_overlaps``. Every row is preserved and checked against its own full text,
    even if its ID is null or duplicated. Null and empty texts never match, on either side, and an empty benchmark
    flags no rows. Existing columns with any of these four names are overwritten.
    """
    row_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    keyed_docs = docs.select(row_key.alias("doc_id"), struct("*").alias("row"))
    matches, members = find_overlaps(
        keyed_docs.select("doc_id", "row.text"), benchmark, **match_options
    )
    is_large_class = col("n_items") > LARGE_CLASS_THRESHOLD
    findings = matches.groupBy("doc_id").agg(
        F.size(collect_set("position")).cast("bigint").alias("n_windows"),
        collect_set(when(~is_large_class, col("class_id"))).alias("classes"),
        sort_array(collect_set(when(is_large_class, col("class_id")))).alias("crowds"),
        F.min(struct("substitutions", "item_id"))["item_id"].alias("item_id"),
    )
    findings = findings.checkpoint()
    findings = (
        findings.join(_count_items(findings, members), "doc_id", "left")
        .select("doc_id", struct("n_windows", "n_items", "item_id").alias("finding"))
        .checkpoint()
    )
    finding = col("finding")
    new_cols = {
        "contaminated": finding.isNotNull(),
        "n_windows": coalesce(finding["n_windows"], lit(0)),
        "n_items": coalesce(finding["n_items"], lit(0)),
        "item_id": finding["item_id"],
    }
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_cols
    ]
    flagged = keyed_docs.join(
        broadcast(findings) if findings.count() <= BROADCAST_ROWS else findings,
        "doc_id",
        "left",
    )
    return flagged.select(
        *passthrough_cols, *(value.alias(name) for name, value in new_cols.items())
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark text and, if so, which item it matches best."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return flag_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "n_windows", "n_items", "item_id"
    )
