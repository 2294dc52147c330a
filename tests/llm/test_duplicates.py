"""Test repeated-passage removal, near-duplicate detection and decontamination against brute-force references."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, count_if, xxhash64

from barloom.llm import decontamination, repeats, simhash
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, uses_python_worker
from tests.support import sample_tables_dir


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_repeats(texts, length):
    def corpus_sort_key(row):
        digest = xxhash.xxh64_intdigest(row[1] or "", 42)
        return (
            (True, -(digest >> 32), 0)
            if row[0] is None
            else (False, row[0], to_signed_int64(digest))
        )

    seen, results = set(), {}
    for doc_id, text in sorted(set(texts), key=corpus_sort_key):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = tuple(match.span() for match in re.finditer(b"\1+", removed_mask))
        results[doc_id, text] = (
            doc_id,
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removed_mask) if not is_removed
            ),
        )
    return Counter(results[row] for row in texts)


@pytest.mark.parametrize("depth", [8, 100, 1_000])
def test_suffix_array_and_lcp_array(depth):
    rng = random.Random(depth)
    samples = [
        b"x",
        b"banana",
        b"\0" * 300,
        b"ab" * 200,
        bytes(rng.choices(b"\0\1\xff", k=200)) * 3,
    ]
    for text in samples:
        data = np.frombuffer(text, np.uint8)
        suffix_array = repeats.build_suffix_array(data, depth)
        prefixes = [text[start : start + depth] for start in suffix_array]
        assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
            prefixes
        )
        expected = [
            0,
            *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
        ]
        assert repeats.build_lcp_array(data, suffix_array, depth).tolist() == expected


@pytest.mark.parametrize(
    "length, shard_bytes, per_bucket",
    [(100, 1 << 19, 65_536), (100, 1, 40), (20, 300, 500)],
)
def test_repeats_match_brute_force_regardless_of_sharding(
    spark, configure, length, shard_bytes, per_bucket
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng, passage = random.Random(length), prose(1, 60)
    texts = [
        (
            100 + n,
            prose(100 + n, 9) + passage[rng.randrange(200) : rng.randrange(250, 500)],
        )
        for n in range(40)
    ]
    texts += [(200 + n, prose(2, 25)) for n in range(30)]
    texts += [
        (300 + n, f"<{n}>" + "".join(rng.choices("ab", k=n + 1)) * (130 // (n + 1)))
        for n in range(12)
    ]
    texts += [(400, "q" * 100), (401, "r" * 101), (402, "s" * 99), (403, "s" * 99)]
    texts += [(404, prose(6, 30_000)[65_400:65_700]), *EDGE_CASE_TEXTS]
    rows = repeats.remove_repeats(
        documents(spark, texts), length, shard_bytes, per_bucket
    ).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    )
    assert actual == reference_repeats(texts, length)


def test_repeats_match_reference_on_sample_corpus(spark):
    data_dir = sample_tables_dir("sf0.001")
    texts = [
        tuple(row)
        for row in spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    ]
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, spans, deduplicated in reference_repeats(texts, 100)
    ]
    assert sorted(
        map(tuple, repeats.repeated_passages(spark, data_dir).collect())
    ) == sorted(expected)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, labels, radius):
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    labels = np.array(labels)
    while (
        labels != (min_labels := np.where(adjacency, labels, labels.max()).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


@pytest.mark.parametrize(
    "radius, tree_size, broadcast_nodes", [(2, 64, 0), (3, 2_048, 10_000)]
)
def test_connected_components_match_brute_force(
    spark, radius, tree_size, broadcast_nodes
):
    rng = random.Random(radius)
    centre = rng.getrandbits(64)
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(40, 64), rng.randint(3, 5)))
        for _ in range(900)
    }
    chain = {(1 << bits) - 1 for bits in range(0, 65, 2)}
    random_values = [rng.getrandbits(64) for _ in range(100)]
    neighbours = {
        value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        for value in random_values
    }
    values = [
        to_signed_int64(value)
        for value in cluster | chain | neighbours | set(random_values)
    ]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    parents = simhash.find_connected_components(
        simhash.find_near_duplicate_edges(
            fingerprints_df, radius, tree_size, broadcast_nodes
        )
    ).collect()
    expected = [
        (value, root)
        for value, root in zip(values, reference_components(values, values, radius))
        if value != root
    ]
    assert (
        sorted(map(tuple, parents)) == sorted(expected)
        and len({root for _, root in expected}) > 2
    )


def test_near_duplicate_groups_match_reference_on_sample_corpus(spark):
    data_dir = sample_tables_dir("sf0.001")
    ids, texts = zip(
        *spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = [reference_fingerprint(text) for text in texts]
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        reference_components(fingerprints, ids, 2),
    )
    assert sorted(
        map(tuple, simhash.near_duplicate_groups(spark, data_dir).collect())
    ) == sorted(expected)


def test_simhash_matches_reference_on_edge_cases():
    for text in [*(text for _, text in EDGE_CASE_TEXTS), "One", "one TWO", "a b c d"]:
        assert simhash.simhash((text or "").encode(), 3) == to_signed_int64(
            reference_fingerprint(text)
        )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, (20, prose(6, 30_000).replace("skar", "SKAR") + " more")],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 4, 5, 6, 7, 8, 9, 9, None, -5]
    )


def test_drop_near_duplicates_avoids_sort_when_retained_rows_are_unique(spark):
    docs_df = documents(
        spark,
        [
            (3, prose(1)),
            (3, prose(1)),
            (2, prose(1)),
            (None, prose(2)),
            (5, None),
            (6, ""),
        ],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert (
        Counter(row.doc_id for row in deduplicated_df.collect())
        == Counter([2, None, 5])
        and deduplicated_df.columns == docs_df.columns
    )
    assert "Sort" not in deduplicated_df._jdf.queryExecution().executedPlan().toString()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    seeds_df = spark.range(105_000).select("id", xxhash64("id").alias("seed"))
    filtered_df = decontamination.bloom_filter_seeds(
        seeds_df, seeds_df.filter(col("id") < 5_000), words=1_000
    )
    true_positives, false_positives = filtered_df.agg(
        count_if(col("id") < 5_000), count_if(col("id") >= 5_000)
    ).first()
    assert true_positives == 5_000 and false_positives < 1_200


def reference_overlaps(
    texts: list[list[str]],
    items: list[list[str]],
    window: int = 13,
    max_substitutions: int = 2,
) -> dict:
    """Return the minimum substitution count for each matching (document, position, item)."""
    overlaps = {}
    for (doc_id, words), (item_id, item) in product(enumerate(texts), enumerate(items)):
        size = min(window, len(item))
        if size < decontamination.SHORTEST_ITEM:
            overlaps |= {(doc_id, 0, item_id): 0} if item and words == item else {}
            continue
        for start, position in product(
            range(len(item) - size + 1), range(len(words) - size + 1)
        ):
            substitutions = sum(
                left != right
                for left, right in zip(words[position:], item[start : start + size])
            )
            if substitutions <= overlaps.get(
                (doc_id, position, item_id), size * max_substitutions // window
            ):
                overlaps[doc_id, position, item_id] = substitutions
    return overlaps


def make_benchmark_df(spark, items: list[list[str]]):
    return spark.createDataFrame(
        [(n, " ".join(item)) for n, item in enumerate(items)],
        "item_id int, text string",
    )


@pytest.mark.parametrize(
    "window, allowed, broadcast_seeds", [(13, 2, 10_000), (13, 2, 0), (9, 1, 10_000)]
)
def test_overlaps_match_brute_force(spark, window, allowed, broadcast_seeds):
    rng = random.Random(window)
    items = [
        prose(n, size).split() for n, size in enumerate([30, 13, 20, 12, 8, 7, 5, 2, 0])
    ]
    items += [
        items[0][4:20],
        *(f"{prose(50, window - 2)} {prose(60 + n, 4)}".split() for n in range(20)),
    ]
    texts = list(items)
    for n in range(168):
        passage = [word if rng.random() < 0.85 else "other" for word in items[n // 12]]
        texts.append(
            [*prose(100 + n, n % 3).split(), *passage, *prose(300 + n, n % 2).split()]
        )
    expected = reference_overlaps(texts, items, window, allowed)

    docs_df = documents(
        spark, [(n, ", ".join(words).upper()) for n, words in enumerate(texts)]
    )
    options = {
        "window": window,
        "substitutions": allowed,
        "broadcast_seeds": broadcast_seeds,
    }
    matches_df, members_df = decontamination.find_overlaps(
        docs_df, make_benchmark_df(spark, items), **options
    )
    grouped_matches = (
        matches_df.drop("item_id")
        .join(members_df, "class_id")
        .groupBy("doc_id", "position", "item_id")
    )
    assert {
        row[:3]: row[3] for row in grouped_matches.min("substitutions").collect()
    } == expected and not uses_python_worker(matches_df)
    assert set(expected.values()) == set(range(allowed + 1)) and {
        key[2] for key in expected
    } == set(range(30)) - {8}


def test_shared_prompt_avoids_row_explosion_and_keeps_counts_exact(spark, tmp_path):
    items = [
        f"{prose(1, 11)} {prose(100 + n, 3, 'south')}".split() for n in range(150)
    ] + [prose(2, 13).split()]
    texts = [
        *items[:75],
        *(
            f"{prose(1, 11)} {prose(500 + n, 2)} {prose(2, 13)}".split()
            for n in range(75)
        ),
        [],
    ]
    docs_df = documents(spark, [(n, " ".join(words)) for n, words in enumerate(texts)])
    assert decontamination.find_overlaps(
        docs_df, make_benchmark_df(spark, items)
    ).matches.count() < 10 * len(texts)

    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    make_benchmark_df(spark, items).write.parquet(f"{tmp_path}/benchmark.parquet")
    matches_by_doc = defaultdict(list)
    for (doc_id, position, item_id), substitutions in reference_overlaps(
        texts, items
    ).items():
        matches_by_doc[doc_id].append((substitutions, item_id, position))
    for row in decontamination.benchmark_contamination(spark, str(tmp_path)).collect():
        doc_matches = matches_by_doc[row.doc_id]
        counts = len({match[2] for match in doc_matches}), len(
            {match[1] for match in doc_matches}
        )
        assert row[1:] == (
            bool(doc_matches),
            *counts,
            min(doc_matches)[1] if doc_matches else None,
        )


def test_contamination_is_flagged_per_row(spark):
    han_text = "这是一个没有空格的很长的测试句子"
    items = [
        (1, prose(90, 15)),
        (1, prose(90, 15)),
        (None, prose(10, 13)),
        (3, None),
        (4, ""),
        (5, han_text),
    ]
    items.append((6, " ".join(prose(6, 30_000).split()[-13:])))
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    rows = decontamination.flag_contaminated(
        documents(spark, [*EDGE_CASE_TEXTS, (20, f"前{han_text}后")]), benchmark_df
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 1 and {row.finding for row in rows} == {
        "extra"
    }
    contaminated = {
        (row.doc_id, row.n_windows, row.item_id) for row in rows if row.contaminated
    }
    assert contaminated == {(9, 3, 1), (None, 1, None), (20, 4, 5), (6, 1, 6)}
    assert sum(row.contaminated for row in rows) == 4


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    benchmark_df = spark.createDataFrame([], "item_id bigint, text string")
    assert (
        repeats.remove_repeats(empty_df).collect()
        == simhash.simhash_components(empty_df).collect()
        == []
    )
    flagged_df = decontamination.flag_contaminated(
        documents(spark, EDGE_CASE_TEXTS), benchmark_df
    )
    assert [row.contaminated for row in flagged_df.collect()] == [False] * len(
        EDGE_CASE_TEXTS
    )
