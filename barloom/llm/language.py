"""Language identification from averaged subword embeddings (Joulin et al., 2017), with calibrated rejection.

Each word's character n-grams are hashed into a fixed-size embedding table. A text is represented by the mean of its
n-gram embeddings, and a linear softmax classifier predicts its language. Training runs in NumPy on a bounded sample.

A softmax can only predict languages seen in training and is often confidently wrong, so a text is also rejected if
too few of its n-grams are typical of the predicted language. The temperature, score threshold and familiarity
thresholds are calibrated in Spark on all labelled documents in a separate fold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    crc32,
    exp,
    explode,
    floor,
    get,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from barloom.llm.text_arrays import concatenated_ranges, row_slices, split_words
from barloom.operators.series import join_skewed
from barloom.storage import ensure_checkpoint_dir

BUCKET_BITS = 18
DIMENSIONS = 16
LONGEST_SUBWORD = 4
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

UNDETERMINED_LANG = "und"
TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0, 3.0, 4.0, 6.0, 8.0)
SCORE_BINS = 200

# A language's typical n-grams are the most frequent ones that together cover this fraction of its texts' n-grams.
TYPICAL_NGRAM_COVERAGE = 0.98

# Maximum fraction of a language's own texts that the familiarity threshold may reject.
MAX_UNFAMILIAR_RATE = 0.005

# Small samples are trained for extra epochs; otherwise the model's confidence would be too low to accept any text.
MIN_TRAINING_STEPS = 2_000


@dataclass(frozen=True)
class LanguageModel:
    """Trained weights and calibrated thresholds for language identification.

    ``embeddings`` has one column per hash bucket and at most ``DIMENSIONS`` rows, so it takes at most 16 MiB regardless
    of the number of languages. For each language, ``layer`` holds a row of softmax weights, ``typical`` a bitmap with
    one bit per bucket, and ``min_familiarity`` the minimum fraction of typical n-grams.
    """

    languages: tuple[str, ...]
    layer: np.ndarray
    embeddings: np.ndarray
    typical: np.ndarray
    min_familiarity: tuple[float, ...]
    temperature: float = 1.0
    threshold: float = 0.0


def hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and word index of every character n-gram, in word order.

    Words are lowercased, stripped of non-letters and padded with a space on each side as a boundary marker.
    """
    cleaned = pc.ascii_trim_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\p{L}\p{M}]+", " ")
    )
    lengths = pc.utf8_length(cleaned).to_numpy()
    joined_words = "".join(
        [f" {word} " for word in cleaned.to_numpy(zero_copy_only=False) if word]
    )
    word_ids = np.repeat(
        np.arange(len(lengths), dtype=np.int32), np.where(lengths > 0, lengths + 2, 0)
    )
    num_chars = len(word_ids)
    code_points = np.pad(
        np.frombuffer(joined_words.encode("utf-32-le"), np.uint32), (0, LONGEST_SUBWORD)
    )
    padded_word_ids = np.pad(word_ids, (0, LONGEST_SUBWORD), constant_values=-1)

    hashes = np.zeros(num_chars, np.uint32)
    buckets = np.empty((num_chars, LONGEST_SUBWORD), np.int32)
    valid = np.empty((num_chars, LONGEST_SUBWORD), bool)
    for offset in range(LONGEST_SUBWORD):
        hashes = (
            hashes ^ (hashes >> 15) ^ code_points[offset : offset + num_chars]
        ) * HASH_MULTIPLIER
        buckets[:, offset] = hashes >> (32 - BUCKET_BITS)
        valid[:, offset] = padded_word_ids[offset : offset + num_chars] == word_ids
    valid[:, 0] = code_points[:num_chars] != ord(" ")
    return buckets[valid], np.broadcast_to(word_ids[:, None], valid.shape)[valid]


def subword_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text with its distinct n-gram ``buckets`` and their relative frequencies (``shares``).

    The length of both arrays is bounded by the hash table size.
    """
    for batch in batches:
        for chunk in row_slices(batch["text"]):
            vocabulary, word_ids, row_ids = split_words(batch["text"][chunk])
            buckets, ngram_word_ids = hash_subwords(vocabulary)
            ngram_counts = np.bincount(ngram_word_ids, minlength=len(vocabulary))
            offsets = np.cumsum(ngram_counts) - ngram_counts
            bags = [
                np.unique(
                    buckets[concatenated_ranges(offsets[words], ngram_counts[words])],
                    return_counts=True,
                )
                for words in np.split(
                    word_ids,
                    np.searchsorted(row_ids, np.arange(1, chunk.stop - chunk.start)),
                )
            ]
            frequencies = [
                (counts / counts.sum()).astype(np.float32) for _, counts in bags
            ]
            yield (
                batch[chunk]
                .drop_columns("text")
                .append_column(
                    "buckets",
                    pa.array(
                        [bucket_ids for bucket_ids, _ in bags], pa.list_(pa.int32())
                    ),
                )
                .append_column("shares", pa.array(frequencies, pa.list_(pa.float32())))
            )


def fit_softmax(
    bags: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    num_classes: int,
    epochs: int,
    lr: float = 0.5,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy with per-example SGD and return the softmax weights and embeddings.

    Embeddings are initialised to zero, so unseen n-grams do not favour any language. Each embedding has its own
    AdaGrad learning rate, so rare but informative n-grams are learned as quickly as common ones.
    """
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    squared_gradients = np.full(1 << BUCKET_BITS, 1e-8, np.float32)
    layer = rng.normal(0, DIMENSIONS**-0.5, (num_classes, DIMENSIONS)).astype(
        np.float32
    )
    order = np.concatenate(
        [
            rng.permutation(len(bags))
            for _ in range(max(epochs, MIN_TRAINING_STEPS // len(bags)))
        ]
    )
    for step, example_idx in enumerate(order):
        buckets, frequencies = bags[example_idx]
        step_size = lr * (1 - step / len(order))
        ngram_vectors = embeddings.take(buckets, axis=0)
        text_vector = frequencies @ ngram_vectors
        logits = layer @ text_vector
        errors = np.exp(logits - np.logaddexp.reduce(logits))
        errors[labels[example_idx]] -= 1
        gradient = errors @ layer
        layer -= (
            step_size * np.outer(errors, text_vector) / (1 + text_vector @ text_vector)
        )
        squared_gradients[buckets] += frequencies**2 * (gradient @ gradient)
        embeddings[buckets] = ngram_vectors - np.outer(
            step_size * frequencies / np.sqrt(squared_gradients[buckets]), gradient
        )
    # The layer's rank is at most the number of languages, so QR can drop the extra dimensions without changing logits.
    layer, projection = np.linalg.qr(layer)
    return layer, projection @ embeddings.T


def typical_subword_bitmap(bags: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Return a packed bitmap of the most frequent buckets that together cover ``TYPICAL_NGRAM_COVERAGE`` of the bags."""
    mass = np.zeros(1 << BUCKET_BITS)
    for buckets, frequencies in bags:
        mass[buckets] += frequencies
    sorted_mass = np.sort(mass)
    return np.packbits(
        mass
        >= sorted_mass[
            np.searchsorted(
                np.cumsum(sorted_mass), (1 - TYPICAL_NGRAM_COVERAGE) * len(bags)
            )
        ]
    )


def compute_language_scores(
    model: LanguageModel, text: Column, candidates: int = 1
) -> Column:
    """Compute a full text's ``logits`` for all languages and its ``familiarity`` for the top ``candidates`` languages.

    Familiarity is the fraction of the text's n-grams that are typical of a language. The result is null if the text
    contains no letters.
    """
    layer = model.layer
    embeddings = model.embeddings
    typical = model.typical

    def score_batch(texts: pa.Array) -> pa.Array:
        logits = np.zeros((len(texts), len(layer)))
        familiarity = np.zeros((len(texts), candidates))
        for chunk in row_slices(texts):
            vocabulary, word_ids, row_ids = split_words(texts[chunk])
            buckets, ngram_word_ids = (
                column.astype(np.intp) for column in hash_subwords(vocabulary)
            )
            num_rows = chunk.stop - chunk.start
            counts = np.maximum(
                np.bincount(
                    row_ids,
                    np.bincount(ngram_word_ids, minlength=len(vocabulary))[word_ids],
                    num_rows,
                ),
                1,
            )

            def mean_pool(values: np.ndarray) -> np.ndarray:
                return (
                    np.bincount(
                        row_ids,
                        np.bincount(ngram_word_ids, values[buckets], len(vocabulary))[
                            word_ids
                        ],
                        num_rows,
                    )
                    / counts
                )

            logits[chunk] = np.einsum(
                "dt,ld->tl", np.array(list(map(mean_pool, embeddings))), layer
            )
            top_languages = np.argsort(-logits[chunk], axis=1, kind="stable")[
                :, :candidates
            ]
            for lang_idx in np.unique(top_languages):
                matched_rows, ranks = np.nonzero(top_languages == lang_idx)
                familiarity[chunk.start + matched_rows, ranks] = mean_pool(
                    np.unpackbits(typical[lang_idx])
                )[matched_rows]
        has_no_letters = pc.invert(
            pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        )
        offsets = np.arange(len(texts) + 1, dtype=np.int32)
        fields = [
            pa.ListArray.from_arrays(offsets * arr.shape[1], arr.ravel())
            for arr in (logits, familiarity)
        ]
        return pa.StructArray.from_arrays(
            fields, ["logits", "familiarity"], mask=has_no_letters
        )

    return arrow_udf(
        score_batch, "struct<logits: array<double>, familiarity: array<double>>"
    )(text)


def top_probability(logits: Column, temperature: Column | float) -> Column:
    """Return the softmax probability of the most likely language."""
    return 1 / aggregate(
        logits,
        lit(0.0),
        lambda acc, x: acc + exp((x - array_max(logits)) / temperature),
    )


def calibrate(
    model: LanguageModel, labelled_df: DataFrame, precision: float
) -> LanguageModel:
    """Return the model with a calibrated temperature, score threshold and ``min_familiarity``.

    The temperature minimises the Brier score, and the threshold targets ``precision``. Only fixed-size histograms are
    collected to the driver.
    """
    ensure_checkpoint_dir(labelled_df.sparkSession)
    logits = col("evidence.logits")
    score = col("score")
    ranking = sort_array(
        transform(logits, lambda logit, idx: struct(-logit, idx.alias("number")))
    )
    predictions_df = (
        labelled_df.select(
            "lang",
            compute_language_scores(model, col("text"), candidates=2).alias("evidence"),
        )
        .checkpoint()
        .where(logits.isNotNull())
        .withColumn("ranking", ranking["number"])
        .withColumn(
            "right",
            (get(lit(list(model.languages)), col("ranking")[0]) == col("lang")).cast(
                "int"
            ),
        )
    )
    histogram = (
        predictions_df.withColumn("temperature", explode(lit(list(TEMPERATURES))))
        .withColumn("score", top_probability(logits, col("temperature")))
        .groupBy("temperature", floor(score * SCORE_BINS).alias("bin"))
        .agg(
            F.count("*").alias("n"),
            F.sum("right").alias("right"),
            F.sum((score - col("right")) ** 2).alias("loss"),
        )
        .toPandas()
    )
    chance_level = 1 / len(model.languages)
    if histogram.empty:
        return replace(model, threshold=(chance_level + 1) / 2)
    temperature = float(
        histogram.groupby("temperature")["loss"].sum().round(9).idxmin()
    )
    bins = histogram[histogram["temperature"] == temperature].sort_values(
        "bin", ascending=False
    )
    threshold = find_score_threshold(
        *bins[["bin", "n", "right"]].to_numpy().T, precision, chance_level
    )
    min_familiarity = find_familiarity_thresholds(
        predictions_df.where(col("right") == 1), len(model.languages)
    )
    return replace(
        model,
        temperature=temperature,
        threshold=threshold,
        min_familiarity=min_familiarity,
    )


def find_score_threshold(
    bins: np.ndarray,
    counts: np.ndarray,
    correct: np.ndarray,
    precision: float,
    chance_level: float,
) -> float:
    """Return the lowest score threshold that meets ``precision`` net of label noise. Bins must be in descending order.

    Mislabelled texts look like model errors at every score. The noise rate is estimated from the higher-confidence half
    of the texts and added to the error budget, so low scores are rejected only if their error rate is significantly
    higher than that of high scores. The threshold is at least the midpoint between chance level and the highest score
    achievable under that noise.
    """
    cum_counts = np.cumsum(counts)
    cum_errors = np.cumsum(counts - correct)
    median_idx = np.searchsorted(cum_counts, cum_counts[-1] / 2)
    noise_rate = cum_errors[median_idx] / cum_counts[median_idx]
    error_budget = (noise_rate + 1 - precision) * cum_counts
    cutoff_idx = np.flatnonzero(
        cum_errors <= error_budget + 4 * np.sqrt(error_budget + 1)
    )[-1]
    if cutoff_idx == len(bins) - 1:
        return float(chance_level + 1 - noise_rate) / 2
    # The excess errors are statistically significant, so recompute the cutoff without the sampling error margin.
    cutoff_idx = np.flatnonzero(
        cum_errors[: cutoff_idx + 1] <= np.ceil(error_budget[: cutoff_idx + 1] - 0.5)
    )[-1]
    return float(
        max(
            (chance_level + 1 - noise_rate) / 2, (bins[cutoff_idx + 1] + 1) / SCORE_BINS
        )
    )


def find_familiarity_thresholds(
    predictions_df: DataFrame, num_languages: int
) -> tuple[float, ...]:
    """Return each language's threshold, midway between the median familiarity of its own and unknown-language texts.

    If a text's true language were missing from the model, the runner-up would be predicted. Texts for which a language
    ranks second therefore serve as a proxy for unknown languages. Each threshold is capped so that it rejects at most
    ``MAX_UNFAMILIAR_RATE`` of the language's own texts.
    """
    histogram = np.zeros((2, num_languages, SCORE_BINS + 1))
    candidates_df = predictions_df.select(
        "ranking", posexplode("evidence.familiarity").alias("rank", "share")
    )
    counts_df = candidates_df.groupBy(
        "rank", get("ranking", "rank"), floor(col("share") * SCORE_BINS)
    ).count()
    for rank, lang_idx, familiarity_bin, count in counts_df.collect():
        if lang_idx is not None:
            histogram[rank, lang_idx, familiarity_bin] = count

    def quantile(counts: np.ndarray, q: float) -> float:
        return float(np.searchsorted(np.cumsum(counts), q * counts.sum()) / SCORE_BINS)

    pooled_median = quantile(histogram[1].sum(axis=0), 0.5)
    return tuple(
        min(
            (
                quantile(top_hist, 0.5)
                + max(quantile(runner_up_hist, 0.5), pooled_median)
            )
            / 2,
            quantile(top_hist, MAX_UNFAMILIAR_RATE),
        )
        for top_hist, runner_up_hist in zip(*histogram)
    )


def train_language_model(
    docs: DataFrame,
    max_examples: int = 20_000,
    per_language: int = 500,
    epochs: int = 4,
    precision: float = 0.98,
) -> LanguageModel:
    """Train and calibrate a model on rows with non-null ``text`` and ``lang``; ``doc_id`` is only used for splitting.

    One fifth of the rows is held out for calibration. The rest are sampled by hash to about ``per_language`` documents
    per language and at most ``max_examples`` in total; languages with fewer than ten documents are used in full. With
    no training data, the model predicts ``und`` with score 0 for every text and accepts any text that has letters.
    """
    labelled_df = docs.select(
        xxhash64("doc_id", "text").alias("draw"), "lang", "text"
    ).dropna()
    is_calibration = pmod("draw", lit(5)) == 0
    # Sample each language at its own rate, so no single task has to rank all documents of a dominant language.
    lang_counts_df = docs.select("lang").dropna().groupBy("lang").count()
    quota = min(per_language, max_examples / max(lang_counts_df.count(), 1))
    is_sampled = shiftrightunsigned("draw", 11) / 2**53 < quota / (0.8 * col("count"))
    sample = (
        join_skewed(labelled_df, lang_counts_df, ["lang"], salt_by="draw")
        .where(is_sampled & (~is_calibration | (col("count") < 10)))
        .select(*labelled_df.columns)
        .mapInArrow(
            subword_bags,
            "draw bigint, lang string, buckets array<int>, shares array<float>",
        )
        .where(size("buckets") > 0)
        .dropDuplicates(["draw", "lang"])
        .orderBy("draw", "lang")
        .limit(max_examples)
        .toArrow()
    )
    if not sample.num_rows:
        embeddings = np.zeros((1, 1 << BUCKET_BITS), np.float32)
        return LanguageModel(
            (UNDETERMINED_LANG,),
            np.ones((1, 1)),
            embeddings,
            np.array([typical_subword_bitmap([])]),
            (0.0,),
        )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    bags = list(zip(sample["buckets"].to_numpy(), sample["shares"].to_numpy()))
    layer, embeddings = fit_softmax(bags, labels, len(languages), epochs)
    # Exclude misclassified texts: they are probably mislabelled and would mark other languages' n-grams as typical.
    is_correct = (
        np.array(
            [
                np.argmax(layer @ (embeddings[:, buckets] @ freqs))
                for buckets, freqs in bags
            ]
        )
        == labels
    )
    typical = [
        typical_subword_bitmap(list(compress(bags, is_correct & (labels == i))))
        for i in range(len(languages))
    ]
    model = LanguageModel(
        tuple(languages), layer, embeddings, np.array(typical), (0.0,) * len(languages)
    )
    return calibrate(model, labelled_df.where(is_calibration), precision)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated ``score`` and a ``kept`` flag (false if rejected), without a shuffle.

    Only ``text`` is read, untruncated, and no rows are dropped. Null texts and texts without letters are labelled
    ``und`` with score 0 and rejected. Ties are broken alphabetically. Existing columns with these names are
    overwritten, and an empty input returns no rows.
    """
    # Store intermediate scores in lang_pred, which is overwritten anyway, to avoid colliding with input columns.
    logits = col("lang_pred.logits")
    lang_idx = (array_position(logits, array_max(logits)) - 1).cast("int")
    top_lang = get(lit(list(model.languages)), lang_idx)
    is_familiar = col("lang_pred.familiarity")[0] >= get(
        lit(list(model.min_familiarity)), lang_idx
    )
    score = when(
        top_lang != UNDETERMINED_LANG, top_probability(logits, model.temperature)
    ).otherwise(0.0)
    return (
        docs.withColumn("lang_pred", compute_language_scores(model, col("text")))
        .withColumn("score", score)
        .withColumn(
            "kept", logits.isNotNull() & (col("score") >= model.threshold) & is_familiar
        )
        .withColumn("lang_pred", coalesce(top_lang, lit(UNDETERMINED_LANG)))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. A quarter is ``held_out`` from training and calibration for evaluation."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn(
        "held_out", is_held_out
    )
    model = train_language_model(docs.where(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "kept"
    )
