"""Tests comparing phrase counts and scores with a brute-force n-gram count in pure Python."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from barloom.llm import collocations
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import sample_tables_dir


def reference_counts(rows, max_length: int = 3) -> Counter:
    """Count n-grams by ``(lang, words)``. The empty tuple holds each language's total word count."""
    counts = Counter()
    for row in rows:
        lang = "und" if row.lang is None else row.lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (row.text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[lang, ()] += len(words)
            for n in range(1, max_length + 1):
                counts.update(
                    (lang, tuple(words[start : start + n]))
                    for start in range(len(words) - n + 1)
                )
    return counts


def reference_ranking(counts: dict, limit: int) -> list[tuple]:
    candidates = {
        key: count for key, count in counts.items() if len(key[1]) >= 2 and count >= 10
    }
    subphrases = [
        ((lang, part), count)
        for (lang, words), count in candidates.items()
        for part in (words[1:], words[:-1])
    ]
    scored = []
    for lang, words in candidates.keys() - {
        key
        for key, parent_count in subphrases
        if 100 * parent_count >= 50 * counts[key]
    }:
        count = counts[lang, words]
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left, right = min(
            (10**6 * count * count // (left * right), k, left, right)
            for k, left, right in splits
        )
        scored.append(
            (lang, " ".join(words), count, left, right, counts[lang, ()], score)
        )
    ranked, rank_by_lang = [], Counter()
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        rank_by_lang[lang] += 1
        ranked += [(lang, rank_by_lang[lang], *rest)] * (rank_by_lang[lang] <= limit)
    return sorted(ranked)


def test_sample_corpus_ranking_matches_reference(spark):
    data_dir = sample_tables_dir("sf0.001")
    expected = reference_ranking(
        reference_counts(spark.read.parquet(f"{data_dir}/documents.parquet").collect()),
        60,
    )
    assert max(row[1] for row in expected) == 60
    assert (
        sorted(collocations.top_collocations(spark, data_dir, 60).collect()) == expected
    )


@pytest.mark.parametrize("longest, shards, max_slots", [(4, 2, 1 << 20), (2, 3, 2)])
def test_edge_case_counts_are_exact_even_with_saturated_hash_table(
    spark, longest, shards, max_slots
):
    repetitive_texts = [(20, "Été\tx\0Y\N{NO-BREAK SPACE}z  A b\vc d", "")] * 3 + [
        (21, "ha " * 9, "und"),
        (22, "...", "void"),
    ]
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *repetitive_texts,
            *((n, prose(n, 60, "south"), "south") for n in range(30, 60)),
        ],
    )
    counts = reference_counts(docs.collect(), longest)
    expected = [
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in counts.items()
        if count >= 3
    ]
    assert sorted(
        collocations.find_frequent_phrases(
            docs, 3, longest, shards, max_slots
        ).collect()
    ) == sorted(expected)


def test_phrase_counting_starts_one_step_after_both_subphrases_reach_threshold():
    threshold_steps = np.full(1 << 16, collocations.NEVER, np.uint8)

    def count_text(text, starts):
        return pa.Table.from_batches(
            collocations.count_phrases(
                pa.array([text]), "en", threshold_steps, starts, 3, 1
            )
        )

    for step, text in enumerate(["a b", "c"]):
        *_, newly_frequent = collocations.merge_counters(
            count_text(text, range(1))[1:], -1, 1, 3, len(threshold_steps)
        )
        threshold_steps[newly_frequent["slots"][0].as_py()] = step
    rows = count_text("a b c d", range(1, 4)).to_pylist()
    assert [(row["start"], zstandard.decompress(row["phrases"])) for row in rows] == [
        (1, b"a b."),
        (2, b"b c."),
    ]


def test_scores_are_exact_beyond_64_bits_and_ties_break_by_byte_order(spark):
    large_count = 3 * 10**13 + 1
    counts = {
        "": 10**15,
        "a": large_count + 1,
        "b": large_count,
        "a b": large_count,
        "c": 20,
        "c c": 20,
        "c c c": 10,
    }
    counts |= {
        phrase: 10 for word in ("ｚ", "🙂") for phrase in (word, f"{word} {word}")
    }
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    frequent_phrases = spark.createDataFrame(
        rows, "lang string, phrase string, length int, count bigint"
    ).checkpoint()
    actual = sorted(
        collocations.rank_top_phrases(
            collocations.score_phrases(frequent_phrases), 10
        ).collect()
    )
    assert actual == reference_ranking(
        {("en", tuple(phrase.split())): count for phrase, count in counts.items()}, 10
    )
    assert [(row.phrase, row.score) for row in actual[1:]] == [
        ("🙂 🙂", 10**6),
        ("a b", 999_999),
        ("c c c", 250_000),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert collocations.top_collocations(spark, str(tmp_path)).collect() == []
