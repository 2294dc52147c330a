"""Rule-based quality filtering with a per-document bitmask of failed rules.

Texts are scanned once. The rule results table (``ledger``) stores each document's metrics and one bit per failed rule.
A policy is a mask over those bits, so applying a new policy or running a rule ablation never rescans the texts.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator
from functools import reduce
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_and,
    col,
    count,
    inline,
    lit,
    shiftleft,
    struct,
    when,
)

from barloom.llm.text_arrays import row_slices, split_words
from barloom.storage import ensure_checkpoint_dir

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "dup_line_chars",
    "n_letter_words",
    "n_upper_words",
    "top_word_count",
)

# A rule's bit position is its index here. Stored results depend on this order, so append new rules at the end.
RULES = (
    "too_short",
    "repeated_phrases",
    "symbols",
    "few_letters",
    "shouting",
    "dominant_word",
    "odd_word_length",
    "repeated_line_text",
    "repeated_lines",
    "too_long",
)

# The rules that each policy version enforces. Published versions are immutable.
POLICIES = {"v1": RULES[:2], "v2": RULES[:8], "v2-strict": RULES[:10]}
BASE_POLICY, CURRENT_POLICY = "v1", "v2"


def rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(1 << RULES.index(rule) for rule in set(rules))


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``MEASUREMENTS`` of each text. Words and lines are compared exactly, using dictionary encoding."""
    vocabulary, word_ids, rows = split_words(texts)

    def sum_by_row(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, minlength=len(texts)).astype(np.int64)

    def sum_word_metric(per_word: pa.Array) -> np.ndarray:
        return sum_by_row(rows, per_word.to_numpy(zero_copy_only=False)[word_ids])

    # Build n-gram codes one word at a time, from (text, unigram) to (text, trigram), to avoid integer overflow.
    unigrams = pd.factorize(rows * len(vocabulary) + word_ids)[0]
    bigrams = pd.factorize(unigrams[:-1] * len(vocabulary) + word_ids[1:])[0]
    starts = np.flatnonzero(rows[:-2] == rows[2:])
    dup_starts = starts[
        pd.Index(bigrams[starts] * len(vocabulary) + word_ids[starts + 2]).duplicated(
            keep=False
        )
    ]
    in_dup_trigram = np.zeros(len(word_ids), bool)
    in_dup_trigram[dup_starts[:, None] + np.arange(3)] = True

    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_count, rows, np.bincount(unigrams)[unigrams])

    lines = pc.split_pattern(texts.fill_null(""), "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    line_rows = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    lines = lines.flatten().filter(has_word)
    is_dup_line = pd.Index(
        line_rows * len(lines) + lines.dictionary_encode().indices.to_numpy()
    ).duplicated()

    return {
        "n_words": sum_by_row(rows),
        "word_chars": sum_word_metric(pc.utf8_length(vocabulary)),
        "n_symbols": sum_word_metric(
            pc.count_substring_regex(vocabulary, "[#*$%&|<>]")
        ),
        "n_dup_lines": sum_by_row(line_rows, is_dup_line),
        "n_repeat_words": sum_by_row(rows, in_dup_trigram),
        "n_lines": sum_by_row(line_rows),
        "dup_line_chars": sum_by_row(
            line_rows, is_dup_line * pc.utf8_length(lines).to_numpy()
        ),
        "n_letter_words": sum_word_metric(
            pc.match_substring_regex(vocabulary, r"\p{L}")
        ),
        "n_upper_words": sum_word_metric(pc.utf8_is_upper(vocabulary)),
        "top_word_count": top_word_count,
    }


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Evaluate all rules without a shuffle and return ``doc_id``, the ``MEASUREMENTS`` and ``failure_bits``.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines equal to an earlier
    one. ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.

    Each input row produces one output row, even if its id is null or duplicated. A null or empty text has all-zero
    metrics and fails only ``too_short``. Texts are never truncated, and other columns are ignored.
    """

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in row_slices(batch["text"]):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        **measure_texts(batch["text"][row_slice]),
                    }
                )

    schema = ", ".join(f"{name} bigint" for name in ("doc_id", *MEASUREMENTS))
    metrics = docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        compute_metrics, schema
    )

    n_words = col("n_words")
    word_chars = col("word_chars")
    failure_conditions = {
        "too_short": n_words < 50,
        "repeated_phrases": 100 * col("n_repeat_words") > 50 * n_words,
        "symbols": 100 * col("n_symbols") > 10 * n_words,
        "few_letters": 100 * col("n_letter_words") < 75 * n_words,
        "shouting": 100 * col("n_upper_words") > 30 * n_words,
        "dominant_word": 100 * col("top_word_count") > 30 * n_words,
        "odd_word_length": ~word_chars.between(2 * n_words, 15 * n_words),
        "repeated_line_text": 100 * col("dup_line_chars") > 30 * (word_chars + n_words),
        "repeated_lines": 100 * col("n_dup_lines") > 30 * col("n_lines"),
        "too_long": n_words > 100_000,
    }
    bits = (
        shiftleft(failure_conditions[rule].cast("bigint"), bit)
        for bit, rule in enumerate(RULES)
    )
    return metrics.withColumn("failure_bits", reduce(operator.add, bits))


def apply_policy(rule_results: DataFrame, version: str = CURRENT_POLICY) -> DataFrame:
    """Add the ``policy`` version, a ``kept`` flag, and the ``failed_rules`` among those that the policy enforces."""
    bits = col("failure_bits")
    policy_rules = POLICIES[version]
    failed_rules = array(
        *(when(bits.bitwiseAND(rule_mask([rule])) != 0, rule) for rule in policy_rules)
    )
    return rule_results.withColumns(
        {
            "policy": lit(version),
            "kept": bits.bitwiseAND(rule_mask(policy_rules)) == 0,
            "failed_rules": array_compact(failed_rules),
        }
    )


def ablate_rules(rule_results: DataFrame) -> DataFrame:
    """Compute the effect of removing each rule from each policy. Empty input produces no rows.

    ``failed_docs`` counts documents that fail the rule. ``regained_docs`` and ``regained_words`` cover those that fail
    no other rule of the policy and would join ``kept_docs`` without it. ``implied_bits`` marks the rules that all of
    the failed documents fail, which reveals redundant rules. The input is pre-aggregated to one row per bitmask.
    """
    ablations = array(
        *(
            struct(
                lit(version).alias("policy"),
                lit(rule).alias("rule"),
                lit(rule_mask(rules)).alias("policy_bits"),
                lit(rule_mask([rule])).alias("rule_bit"),
            )
            for version, rules in POLICIES.items()
            for rule in rules
        )
    )
    bits = col("failure_bits")
    doc_count = col("docs")
    policy_failures = bits.bitwiseAND(col("policy_bits"))
    fails_rule = bits.bitwiseAND(col("rule_bit")) != 0
    is_only_failure = policy_failures == col("rule_bit")
    return (
        rule_results.groupBy("failure_bits")
        .agg(count("*").alias("docs"), F.sum("n_words").alias("words"))
        .select("*", inline(ablations))
        .groupBy("policy", "rule")
        .agg(
            F.sum(when(policy_failures == 0, doc_count).otherwise(0)).alias(
                "kept_docs"
            ),
            F.sum(when(fails_rule, doc_count).otherwise(0)).alias("failed_docs"),
            F.sum(when(is_only_failure, doc_count).otherwise(0)).alias("regained_docs"),
            F.sum(when(is_only_failure, col("words")).otherwise(0)).alias(
                "regained_words"
            ),
            bit_and(when(fails_rule, bits)).alias("implied_bits"),
        )
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version: str = CURRENT_POLICY,
) -> DataFrame:
    """Write the rule results (``ledger``) and ``ablations`` tables, and return each document's filter decision."""
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/quality-{uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    evaluate_rules(docs).write.parquet(f"{out_dir}/ledger")

    rule_results = spark.read.parquet(f"{out_dir}/ledger")
    ablate_rules(rule_results).write.parquet(f"{out_dir}/ablations")

    base_failed = col("failure_bits").bitwiseAND(rule_mask(POLICIES[BASE_POLICY])) != 0
    return apply_policy(rule_results, version).select(
        "doc_id",
        *MEASUREMENTS[:5],
        base_failed.alias("base_failed"),
        "kept",
        "policy",
        "failure_bits",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


# DuckDB SQL equivalent of the first five metrics and the base policy.
BASE_MEASUREMENTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, phrase) AS copies
    FROM (
        SELECT doc_id, place, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS phrase
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
        WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
    )
    WHERE phrase IS NOT NULL
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM windows WHERE copies > 1)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(lines.n, 0) AS n_dup_lines, coalesce(repeats.n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)
"""
