"""Learn graded quality ratings by ordinal regression with a cumulative logit link (McCullagh, 1980).

Each text gets one score, a weighted sum of its hashed word, stem and word shape features. All grades share the weights
and differ only in their ordered thresholds: ``P(grade >= g) = sigmoid(score - threshold of g)``, which keeps the
probabilities monotonic. The model is fitted in NumPy on a bounded sample and applied without a shuffle.

Out-of-vocabulary words have no weight, so gibberish would get the grade of an average text. The model therefore also
stores the training vocabulary and rejects texts whose vocabulary coverage is far below that of the training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    exp,
    lit,
    when,
    xxhash64,
)

from barloom.llm.text_arrays import row_slices, split_words

BUCKETS, STEM_LETTERS = 1 << 20, 5

# Map a word to its shape: each run of uppercase letters, other letters or digits becomes one placeholder character.
WORD_SHAPE_PATTERNS = (
    (r"\p{Lu}+", "A"),
    (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
    (r"\p{N}+", "9"),
)

# Relative frequencies are small compared with word counts, so scale them up for the L1 penalty to treat both alike.
SHARE_FEATURE_SCALE = 8.0

# Toxic documents rank lowest regardless of writing quality. With a middle grade, highly abusive texts would score too
# low, and the fit would compensate by shrinking the weights of abusive words, missing texts that contain only a few.
TOXIC_GRADE, POOR_GRADE, CLEAN_GRADE = 0, 1, 2


@dataclass(frozen=True)
class OrdinalModel:
    """Parameters of a fitted ordinal regression model.

    ``thresholds[i]`` is the score at which ``P(grade >= grades[i + 1])`` is 0.5. ``known_words`` holds the hashes of
    the words that occur in more than one training text.
    """

    grades: tuple[float, ...]
    thresholds: tuple[float, ...]
    weights: np.ndarray
    known_words: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    min_familiarity: float = 0.0


def familiarity(words: pa.Array, known_words: np.ndarray) -> np.ndarray:
    """Return vocabulary coverage: the fraction of each text's distinct words that are known, or NaN if it has none."""
    is_known = pc.is_in(pc.list_flatten(words), pa.array(known_words)).to_numpy(
        zero_copy_only=False
    )
    sizes = pc.list_value_length(words).to_numpy()
    return np.bincount(
        np.repeat(np.arange(len(sizes)), sizes), is_known, len(sizes)
    ) / np.where(sizes, sizes, np.nan)


def extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return a row-sorted sparse feature matrix (rows, buckets, values) and each text's distinct word hashes.

    Normalised words (lowercased, without punctuation) and their stems use log counts. Word shapes and consecutive
    duplicate words use their relative frequency in the text.
    """
    vocabulary, word_ids, rows = split_words(texts)
    shapes = vocabulary
    for pattern, placeholder in WORD_SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, placeholder)
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"[^\p{L}\p{M}\p{N}]+", ""
    )
    stems = pc.utf8_replace_slice(normalised, STEM_LETTERS, 2**31 - 1, "-")

    # Words and stems hash to odd buckets and shapes to even ones. Bucket zero counts consecutive duplicate words.
    flat_indices = [
        BUCKETS * rows[1:][(word_ids[1:] == word_ids[:-1]) & (rows[1:] == rows[:-1])]
    ]
    for tokens, first_bucket in ((shapes, 2), (stems, 1), (normalised, 1)):
        hashes = pd.util.hash_array(
            tokens.to_numpy(zero_copy_only=False), categorize=False
        )
        flat_indices.append(
            BUCKETS * rows
            + (2 * (hashes % (BUCKETS // 2 - 1)).astype(np.int64) + first_bucket)[
                word_ids
            ]
        )
    is_word = pc.binary_length(normalised).to_numpy()[word_ids] > 0
    distinct_keys = pd.unique(
        (rows.astype(np.int64) << 32 | (hashes >> 33).astype(np.int64)[word_ids])[
            is_word
        ]
    )
    offsets = np.searchsorted(distinct_keys >> 32, np.arange(len(texts) + 1))
    words = pa.ListArray.from_arrays(offsets, distinct_keys.astype(np.int32))

    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    feature_rows, buckets = np.divmod(flat_indices, BUCKETS)
    frequencies = counts / np.bincount(rows, minlength=len(texts))[feature_rows]
    return (
        feature_rows,
        buckets,
        np.where(buckets % 2, np.log1p(counts), SHARE_FEATURE_SCALE * frequencies),
        words,
    )


def input_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its features: ``buckets`` and ``values`` (at most ``BUCKETS`` each) and ``words``."""
    for batch in batches:
        for row_slice in row_slices(batch["text"]):
            rows, buckets, values, words = extract_hashed_features(
                batch["text"][row_slice]
            )
            offsets = np.searchsorted(
                rows, np.arange(row_slice.stop - row_slice.start + 1)
            )
            yield (
                batch[row_slice]
                .drop_columns("text")
                .append_column(
                    "buckets",
                    pa.ListArray.from_arrays(offsets, buckets.astype(np.int32)),
                )
                .append_column(
                    "values",
                    pa.ListArray.from_arrays(offsets, values.astype(np.float32)),
                )
                .append_column("words", words)
            )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_cumulative_link(
    sample: pa.Table,
    steps: int = 150,
    l1_penalty: float = 2.0,
    learning_rate: float = 0.3,
) -> OrdinalModel:
    """Fit ``grade`` on the output of ``input_rows`` by maximum likelihood, using Adam with L1 regularisation.

    The thresholds are parameterised as the first threshold plus the logs of successive gaps, which keeps them ordered.
    """
    grades, labels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(tuple(grades.tolist()), (), np.zeros(BUCKETS, np.float32))
    rows = np.repeat(np.arange(len(labels)), pc.list_value_length(sample["buckets"]))
    columns, used_buckets = pd.factorize(pc.list_flatten(sample["buckets"]).to_numpy())
    values = pc.list_flatten(sample["values"]).to_numpy()
    # Increase the penalty with each feature's L2 norm, since common words have more gradient noise.
    penalties = l1_penalty + 0.1 * np.sqrt(np.bincount(columns, values**2))

    label_cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    thresholds = np.log(label_cdf / (1 - label_cdf))
    parameters = np.concatenate(
        [np.zeros(len(used_buckets)), thresholds[:1], np.log(np.diff(thresholds))]
    )
    weights = parameters[: len(used_buckets)]
    threshold_params = parameters[len(used_buckets) :]
    momentum = np.zeros_like(parameters)
    variance = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        scores = np.bincount(rows, weights[columns] * values, len(labels))
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        p_below = sigmoid(bounds[labels] - scores)
        p_above = sigmoid(scores - bounds[labels + 1])
        gap_term = 1 / np.expm1(np.diff(bounds).clip(max=50))[labels]
        threshold_grad = (
            np.bincount(labels, p_below + gap_term)[1:]
            - np.bincount(labels, p_above + gap_term)[:-1]
        )
        threshold_params_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        gradient = np.concatenate(
            [
                np.bincount(columns, (p_above - p_below)[rows] * values),
                threshold_params_grad,
            ]
        )

        momentum += 0.2 * (gradient - momentum)
        variance += (gradient**2 - variance) / min(step, 20)
        step_sizes = (
            learning_rate
            * min(step / 20, 1 - step / (steps + 1))
            / (np.sqrt(variance) + 1e-8)
        )
        parameters -= step_sizes * momentum
        weights -= np.clip(
            weights,
            -step_sizes[: len(used_buckets)] * penalties,
            step_sizes[: len(used_buckets)] * penalties,
        )
        thresholds = np.cumsum(
            np.append(threshold_params[0], np.exp(threshold_params[1:]))
        )

    dense_weights = np.zeros(BUCKETS, np.float32)
    dense_weights[used_buckets] = weights
    return OrdinalModel(
        tuple(grades.tolist()), tuple(thresholds.tolist()), dense_weights
    )


def train_quality_model(
    docs: DataFrame, ratings: DataFrame, max_examples: int = 5_000
) -> OrdinalModel:
    """Train on the numeric ``grade`` in ``ratings``, using at most ``max_examples`` documents sampled by hash.

    Ratings with a null or no matching document are ignored. If a document has several ratings, the lowest is used.
    A model trained on a single grade always predicts that grade, and one trained on no grades makes no prediction.
    """
    sampled_ratings = (
        ratings.select("doc_id", col("grade").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_ratings), "doc_id")
        .select(xxhash64("doc_id", "text").alias("draw"), "grade", "text")
        .mapInArrow(
            input_rows,
            "draw bigint, grade double, buckets array<int>, values array<float>, words array<int>",
        )
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    if not sample.num_rows:
        return fit_cumulative_link(sample)
    words, doc_frequencies = np.unique(
        pc.list_flatten(sample["words"]).to_numpy(), return_counts=True
    )
    known_words = words[doc_frequencies > 1]
    median_coverage = np.median(
        np.nan_to_num(familiarity(sample["words"].combine_chunks(), known_words))
    )
    return replace(
        fit_cumulative_link(sample),
        known_words=known_words,
        min_familiarity=float(median_coverage) / 3,
    )


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add or replace ``score``, ``expected_grade``, ``tail_probability`` (``P(grade >= min_grade)``) and ``kept``.

    Only ``text`` is read, without truncation, and no rows are dropped. A null or empty text scores zero. A document is
    kept if ``tail_probability >= min_probability``, unless it has no words or its vocabulary coverage is below a third
    of the training median. A model without grades returns null for both estimates and keeps every text with a word.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.weights, model.known_words)
    )

    def score_texts(texts: pa.Array) -> pa.Array:
        (weights, known_words), (scores, coverage) = broadcast_model.value, np.zeros(
            (2, len(texts))
        )
        for row_slice in row_slices(texts):
            rows, buckets, values, words = extract_hashed_features(texts[row_slice])
            scores[row_slice] = np.bincount(
                rows, weights[buckets] * values, row_slice.stop - row_slice.start
            )
            coverage[row_slice] = familiarity(words, known_words)
        return pa.StructArray.from_arrays(
            [scores, np.nan_to_num(coverage, nan=-1)], ["score", "familiarity"]
        )

    tail_probs = [
        lit(1.0),
        *(1 / (1 + exp(threshold - col("score"))) for threshold in model.thresholds),
    ]
    expected_grade = tail_prob = lit(None).cast("double")
    if model.grades:
        expected_grade = sum(
            prob * float(delta)
            for prob, delta in zip(tail_probs, np.diff(model.grades, prepend=0))
        )
        tail_prob = next(
            (
                prob
                for prob, grade in zip(tail_probs, model.grades)
                if grade >= min_grade
            ),
            lit(0.0),
        )
    return (
        docs.withColumn(
            "score",
            arrow_udf(score_texts, "struct<score: double, familiarity: double>")(
                "text"
            ),
        )
        .withColumn("kept", col("score.familiarity") >= model.min_familiarity)
        .withColumn("score", col("score.score"))
        .withColumns({"expected_grade": expected_grade, "tail_probability": tail_prob})
        .withColumn(
            "kept",
            col("kept")
            & coalesce(col("tail_probability") >= min_probability, lit(True)),
        )
    )


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``labels``, grade every document, and mark those likely to be well written and non-toxic as ``kept``.

    A fifth of the documents are excluded from training and flagged ``held_out`` so that accuracy can be measured.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    quality_grade = when(col("quality") == 0, POOR_GRADE).when(
        col("quality") == 1, CLEAN_GRADE
    )
    grade = when(col("toxic") == 1, TOXIC_GRADE).when(col("toxic") == 0, quality_grade)
    ratings = labels.where(~is_held_out).select("doc_id", grade.alias("grade"))
    graded = grade_documents(docs, train_quality_model(docs, ratings), CLEAN_GRADE)
    return graded.select(
        "doc_id",
        "kept",
        "expected_grade",
        "tail_probability",
        "score",
        is_held_out.alias("held_out"),
    )
