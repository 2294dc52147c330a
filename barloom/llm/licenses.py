"""Detect license notices with an exact set-similarity join (Xiao, Wang, Lin and Yu, 2008), using only Spark built-ins.

For a template of ``n`` words, a text is split into *blocks*: sliding windows of ``2n`` words with stride ``n``, so any
copy of the template falls entirely within one block. A block matches if it contains a given fraction of the template's
distinct words. Words are ordered by ascending document frequency, and three filters prune candidates losslessly:

- *prefix*: a matching block must contain one of the template's rarest words, so only those are used as join keys;
- *length*: the block must have at least as many distinct words as the required overlap;
- *position*: in frequency order, it must have at least that many words from the first shared word onward.

Templates are configurable and broadcast. Text is never shuffled, and blocks are only built around prefix matches.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    array_union,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    from_json,
    get,
    greatest,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from barloom.llm.license_texts import STANDARD_TEMPLATES, LicenseTemplate
from barloom.operators.series import join_skewed
from barloom.storage import ensure_checkpoint_dir

CONTAINMENT_THRESHOLD = 0.8

# Matches runs of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that identify a license anywhere in a text, mapped to their labels.
LICENSE_NAME_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Caps the broadcast size. The limit is several times the combined length of all licenses in the SPDX list.
MAX_TEMPLATE_CHARS = 20_000_000

TEMPLATE_FIELDS = (
    "template int, label string, stride int, required int, "
    "tokens array<string>, needs array<string>, rules_out array<string>"
)


def tokenize_text(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters only. Null text returns an empty array."""
    lowercased = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _tokenize_template(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _build_vocabulary(templates: Sequence[LicenseTemplate]) -> list[str]:
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates of over {MAX_TEMPLATE_CHARS} characters must be searched in several calls"
        )
    return sorted(
        {word for template in templates for word in _tokenize_template(template.text)}
    )


def _large_literal(value: list, schema: str) -> Column:
    """Build a large literal column, sending it to the JVM as a single JSON string."""
    return from_json(lit(json.dumps(value)), schema)


def _document_frequencies(words_df: DataFrame) -> dict[str, int]:
    """Count the documents containing each word, given one array of distinct template words per document.

    The collected result is bounded by the size of the template vocabulary.
    """
    return dict(
        words_df.select(explode_outer(words_df[0]).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )


def find_matching_blocks(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    containment: float = CONTAINMENT_THRESHOLD,
    doc_frequencies: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return each matching (block, template) pair once per input row of ``doc_id`` and ``text``.

    Each match has the ``template`` index, the block's zero-based ``start`` word offset, its ``containment`` and the
    ``label``, which is null if the block fails the template's ``needs`` or ``rules_out`` check. Null and empty texts
    and templates never match. ``doc_frequencies`` is computed from ``docs`` if omitted and only affects performance.
    """
    if not 0 < containment <= 1:
        raise ValueError(
            f"containment must be above 0 and at most 1, not {containment}"
        )
    spark = docs.sparkSession
    vocabulary = _build_vocabulary(templates)
    words = tokenize_text(col("text"))
    if doc_frequencies is None:
        vocab_words = array_intersect(
            words, _large_literal(vocabulary, "array<string>")
        )
        doc_frequencies = _document_frequencies(docs.select(vocab_words))

    def sort_by_frequency(tokens: Sequence[str]) -> list[str]:
        return sorted(
            set(tokens), key=lambda token: (doc_frequencies.get(token, 0), token)
        )

    template_rows = []
    for template_idx, template in enumerate(templates):
        text_tokens, required_tokens, excluded_tokens = map(
            _tokenize_template, template[1:]
        )
        min_overlap = math.ceil(Fraction(str(containment)) * len(set(text_tokens)))
        values = (
            template_idx,
            template.label,
            len(text_tokens),
            min_overlap,
            sort_by_frequency(text_tokens),
            required_tokens,
            excluded_tokens,
        )
        template_rows.append(dict(zip(re.findall(r"(\w+) ", TEMPLATE_FIELDS), values)))
    templates_df = spark.range(1, numPartitions=1).select(
        inline(_large_literal(template_rows, f"array<struct<{TEMPLATE_FIELDS}>>"))
    )
    prefix = F.slice("tokens", 1, size("tokens") - col("required") + 1)
    prefixes_df = templates_df.select(
        "template", posexplode(prefix).alias("rank", "token")
    )

    block, token, start, stride, min_overlap = map(
        col, ("block", "token", "start", "stride", "required")
    )
    aligned_start = col("position") - col("position") % stride
    candidates_df = (
        docs.select("doc_id", words.alias("words"))
        .select("*", posexplode_outer("words").alias("position", "token"))
        .join(broadcast(prefixes_df), "token")
        .join(broadcast(templates_df), "template")
        .withColumn(
            "start",
            explode(
                sequence(
                    greatest(aligned_start - stride, lit(0)), aligned_start, stride
                )
            ),
        )
        .withColumn("block", _evaluate_once(F.slice("words", start + 1, 2 * stride)))
        .drop("words")
    )
    # Deduplicate candidates for the same block by keeping only the first occurrence of the rarest shared word.
    is_first_hit = (
        array_position(block, token) == col("position") - start + 1
    ) & ~arrays_overlap(F.slice("tokens", 1, col("rank")), block)
    passes_label_rules = (size(array_except("needs", block)) == 0) & ~arrays_overlap(
        "rules_out", block
    )
    return (
        candidates_df.filter(
            is_first_hit & (size(array_distinct(block)) >= min_overlap)
        )
        .withColumn(
            "ordered",
            _evaluate_once(
                array_intersect(
                    _large_literal(sort_by_frequency(vocabulary), "array<string>"),
                    block,
                )
            ),
        )
        .filter(size("ordered") - array_position("ordered", token) + 1 >= min_overlap)
        .withColumn(
            "shared", _evaluate_once(size(array_intersect("tokens", "ordered")))
        )
        .filter(col("shared") >= min_overlap)
        .select(
            "doc_id",
            "template",
            start.cast("bigint"),
            (col("shared") / size("tokens")).alias("containment"),
            when(passes_label_rules, col("label")).alias("label"),
        )
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so that Spark does not re-evaluate it in every filter that references it."""
    return explode(array(expr))


def _find_phrase_positions(words: Column, phrase: str, label: str) -> Column:
    """Return the ``start`` offset and ``label`` of every occurrence of ``phrase`` in ``words``."""
    phrase_tokens = _tokenize_template(phrase)

    def matches_at(start: Column) -> Column:
        return reduce(
            and_,
            (
                get(words, start + offset) == word
                for offset, word in enumerate(phrase_tokens)
            ),
        )

    has_all_tokens = reduce(
        and_, (array_contains("known", word) for word in phrase_tokens)
    )
    starts = when(
        has_all_tokens, F.filter(sequence(lit(0), size(words)), matches_at)
    ).otherwise(array())
    return transform(
        starts,
        lambda start: struct(
            start.cast("bigint").alias("start"), lit(label).alias("label")
        ),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    containment: float = CONTAINMENT_THRESHOLD,
    phrases: Mapping[str, str] = LICENSE_NAME_PHRASES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, license name ``mentions``, ``notices``, ``labels`` and ``score``.

    Each notice holds a label and the ``containment`` and ``start`` of its best-matching block, with ties going to the
    earliest. ``labels`` is the sorted union of mention and notice labels. ``score`` is the highest containment, or 0
    if there are no notices. Each row is scanned independently on its full text, even if its ID is null or duplicated.
    Null text is treated as empty, other columns are ignored, and an empty input returns no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed_df = docs.select(
        struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc_id"), "text"
    )
    vocabulary = sorted(
        {*_build_vocabulary(templates), *_tokenize_template(" ".join(phrases))}
    )
    empty_mentions = array().cast("array<struct<start: bigint, label: string>>")
    mentions = concat(
        empty_mentions,
        *(_find_phrase_positions(col("words"), *item) for item in phrases.items()),
    )
    summaries_df = (
        keyed_df.withColumn("words", tokenize_text(col("text")))
        .withColumn(
            "known",
            array_intersect("words", _large_literal(vocabulary, "array<string>")),
        )
        .select(
            "doc_id",
            "known",
            size("words").cast("bigint").alias("n_words"),
            mentions.alias("mentions"),
        )
        .withColumn("row", monotonically_increasing_id())
        .checkpoint()
    )

    best_start = min_by("start", struct(-col("containment"), "start")).alias("start")
    notices_df = (
        find_matching_blocks(
            keyed_df,
            templates,
            containment,
            _document_frequencies(summaries_df.select("known")),
        )
        .filter(col("label").isNotNull())
        .groupBy("doc_id", "label")
        .agg(F.max("containment").alias("containment"), best_start)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("label", "containment", "start"))).alias(
                "notices"
            )
        )
    )
    return (
        join_skewed(
            summaries_df.drop("known"), notices_df, ["doc_id"], "left", salt_by="row"
        )
        .withColumn("notices", coalesce("notices", array()))
        .select(
            "doc_id.doc_id",
            "n_words",
            sort_array("mentions").alias("mentions"),
            "notices",
            sort_array(array_union("mentions.label", "notices.label")).alias("labels"),
            coalesce(array_max("notices.containment"), lit(0.0)).alias("score"),
        )
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's license mentions (count, first and last offset) and its mention and notice labels."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("bigint").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        array_join(sort_array(array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )
