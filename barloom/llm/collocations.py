"""Find collocations per language using dynamic itemset counting (Brin, Motwani, Ullman and Tsur, 1997).

The corpus is partitioned into a few shards, which are scanned round-robin, one per step. Words are counted from the
first step. A longer phrase gets a counter as soon as the running counts of both its subphrases reach the threshold,
and is then counted for one full cycle. One scan therefore covers several phrase lengths, and phrases with an
infrequent subphrase are pruned.

Counters are exact, store the phrase text, and are hashed into buckets that Spark aggregates after each step. They are
shuffled in packed form, many per row. Scans look up which phrases have reached the threshold in a bounded-size hash
table, which can give false positives but no false negatives. A false positive only starts a counter early; it still
runs for exactly one full cycle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    split,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barloom.files import remove_scratch_dir
from barloom.llm.text_arrays import get_bytes_and_offsets, row_slices
from barloom.operators.series import join_skewed
from barloom.storage import ensure_checkpoint_dir

MIN_COUNT, LONGEST, SHARDS = 10, 3, 3

# Phrase delimiters: no phrase spans one of these bytes. Tabs are treated as spaces, and only A-Z are lowercased.
BREAKS, BREAK = b".,;:!?\n\v\f\r", b"."
NORMALISATION_TABLE = bytes.maketrans(
    BREAKS + b"\t", BREAK * len(BREAKS) + b" "
).lower()

# Bytes of text per scan batch, bytes of text per counter bucket, and the maximum number of counters per packed row.
SLICE_BYTES = 4 << 20
BUCKET_BYTES = 12 << 20
ROW_PHRASES = 8_192

# The hash table stores one byte per slot: the first step at which a phrase in that slot reached the threshold.
BYTES_PER_SLOT = 32
MAX_SLOTS = 1 << 28
NEVER = 254
BITMAP_BITS = 32_768

# Number of groups whose top phrases are merged by each ranking task.
RANKING_FAN_IN = 32

# Counters in a *cohort* start at the same step and therefore finish together.
COHORT_KEY = ["lang", "length", "start"]
COUNTERS_SCHEMA = pa.schema(
    [
        ("lang", pa.string()),
        *((name, pa.int32()) for name in ("length", "start", "bucket")),
        *((name, pa.binary()) for name in ("phrases", "counts")),
        ("phrase", pa.binary()),
        ("count", pa.int64()),
        ("slots", pa.list_(pa.int64())),
    ]
)


def _words(text: bytes, lang: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split text on spaces and return the vocabulary, plus each token's vocabulary ID and language-specific hash."""
    tokens = pc.split_pattern(pa.array([text], pa.large_binary()), b" ").flatten()
    encoded = tokens.filter(
        pc.not_equal(pc.binary_length(tokens), 0)
    ).dictionary_encode()
    hashes = pd.util.hash_array(
        encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    ids = encoded.indices.to_numpy()
    return (
        encoded.dictionary,
        ids,
        (hashes ^ pd.util.hash_array(np.array([lang], object)))[ids],
    )


def _extend_phrase_hashes(
    phrase_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    mixed = phrase_hashes * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> 31)) + word_hashes


def _hash_slots(hashes: np.ndarray, size: int) -> list[np.ndarray]:
    return [(half & (size - 1)).view(np.int64) for half in (hashes, hashes >> 32)]


def _rows(size: int, **columns: object) -> pa.RecordBatch:
    """Build a ``COUNTERS_SCHEMA`` record batch. Scalars are repeated for every row, and omitted columns are null."""
    typed_values = [(columns.get(field.name), field.type) for field in COUNTERS_SCHEMA]
    arrays = [
        (
            pa.repeat(pa.scalar(values, dtype), size)
            if values is None or np.isscalar(values)
            else pa.array(values, dtype)
        )
        for values, dtype in typed_values
    ]
    return pa.record_batch(arrays, COUNTERS_SCHEMA)


def _pack_counters(
    cohort: dict, phrases: pa.Array, counts: np.ndarray, buckets: np.ndarray
) -> pa.RecordBatch:
    """Compress counters into packed rows. Input must be sorted by bucket, and each phrase must end in ``BREAK``."""
    data, offsets = get_bytes_and_offsets(phrases)
    bounds = np.union1d(
        np.flatnonzero(np.diff(buckets)) + 1,
        [*range(0, len(counts), ROW_PHRASES), len(counts)],
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    return _rows(
        len(bounds) - 1,
        **cohort,
        bucket=buckets[bounds[:-1]],
        phrases=[
            compress(data[offsets[low] : offsets[high]])
            for low, high in pairwise(bounds)
        ],
        counts=[compress(counts[low:high].tobytes()) for low, high in pairwise(bounds)],
    )


def count_phrases(
    texts: pa.Array,
    lang: str,
    slot_table: np.ndarray,
    starts: range,
    max_length: int,
    n_buckets: int,
) -> Iterator:
    """Count the phrases in ``texts`` whose counters started at a step in ``starts``, and yield packed rows.

    The empty phrase holds the total word count; like single words, it starts at step 0.
    """
    normalised = BREAK.join(texts.cast(pa.large_binary()).to_pylist()).translate(
        NORMALISATION_TABLE
    )
    vocabulary, ids, word_hashes = _words(
        normalised.replace(BREAK, b" " + BREAK + b" "), lang
    )
    space, empty, delimiter = (
        pa.scalar(text, pa.large_binary()) for text in (b" ", b"", BREAK)
    )
    terminated = pc.binary_join_element_wise(vocabulary, empty, delimiter)
    start_steps = np.where(
        pc.equal(vocabulary, delimiter).to_numpy(zero_copy_only=False), NEVER, 0
    ).astype(np.uint8)[ids]
    if 0 in starts:
        total = np.array([np.count_nonzero(start_steps == 0)], np.int64)
        yield _pack_counters(
            {"lang": lang, "length": 0, "start": 0},
            pa.array([BREAK]),
            total,
            np.zeros(1, np.int32),
        )

    hashes = word_hashes
    for length in range(1, max_length + 1):
        for start in starts:
            if not len(positions := np.flatnonzero(start_steps == start)):
                continue
            word_cols = [str(offset) for offset in range(length)]
            ngrams = pa.table(
                {
                    "place": positions,
                    **{name: ids[positions + int(name)] for name in word_cols},
                }
            )
            distinct = ngrams.group_by(word_cols, use_threads=False).aggregate(
                [("place", "min"), ([], "count_all")]
            )
            positions, counts = (
                distinct["place_min"].to_numpy(),
                distinct["count_all"].to_numpy(),
            )
            bucket = ((hashes[positions] >> 8) % n_buckets).view(np.int64)
            order = np.argsort(bucket << 32 | ids[positions])
            *prefix_ids, last_ids = (
                ids[positions[order] + offset] for offset in range(length)
            )
            phrases = pc.binary_join_element_wise(
                *map(vocabulary.take, prefix_ids), terminated.take(last_ids), space
            )
            yield _pack_counters(
                {"lang": lang, "length": length, "start": start},
                phrases,
                counts[order],
                bucket[order],
            )
        if length < max_length:
            frequent_at = np.maximum.reduce(
                [
                    start_steps,
                    *(
                        slot_table[slots]
                        for slots in _hash_slots(hashes, len(slot_table))
                    ),
                ]
            )
            start_steps = np.minimum(
                np.maximum(frequent_at[:-1], frequent_at[1:]) + 1, NEVER
            )
            hashes = _extend_phrase_hashes(hashes[:-1], word_hashes[length:])


def merge_counters(
    packed: pa.Table,
    completed_start: int,
    min_count: int,
    max_length: int,
    n_slots: int,
) -> Iterator[pa.RecordBatch]:
    """Sum the packed counters of one cohort and bucket.

    The cohort that started at step ``completed_start`` has finished its cycle and emits its frequent phrases with
    their final ``count``. Any other cohort is repacked for the next step. Phrases that have reached the threshold and
    can still be extended also emit their hash table ``slots``.
    """
    cohort = {name: packed[name][0].as_py() for name in COHORT_KEY}
    decompress = zstandard.ZstdDecompressor().decompress
    text, counts = (
        b"".join(map(decompress, packed[name].to_pylist()))
        for name in ("phrases", "counts")
    )
    encoded = (
        pc.split_pattern(pa.array([text], pa.large_binary()), BREAK)
        .flatten()[:-1]
        .dictionary_encode()
    )
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(totals, encoded.indices.to_numpy(), np.frombuffer(counts, np.int64))
    is_frequent = totals >= min_count
    frequent = encoded.dictionary.filter(is_frequent)

    if cohort["start"] == completed_start:
        yield _rows(
            len(frequent),
            **cohort,
            phrase=frequent.cast(pa.binary()),
            count=totals[is_frequent],
        )
    else:
        empty, delimiter = (pa.scalar(text, pa.large_binary()) for text in (b"", BREAK))
        phrases = pc.binary_join_element_wise(encoded.dictionary, empty, delimiter)
        yield _pack_counters(
            cohort, phrases, totals, np.full(len(totals), packed["bucket"][0].as_py())
        )
    if 0 < cohort["length"] < max_length and len(frequent):
        *_, word_hashes = _words(b" ".join(frequent.to_pylist()), cohort["lang"])
        hashes = reduce(
            _extend_phrase_hashes, word_hashes.reshape(-1, cohort["length"]).T
        )
        yield _rows(1, slots=[np.concatenate(_hash_slots(hashes, n_slots))])


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_length: int = LONGEST,
    shards: int = SHARDS,
    max_slots: int = MAX_SLOTS,
) -> DataFrame:
    """Find the phrases of up to ``max_length`` words that occur at least ``min_count`` times in a language.

    Returns ``lang``, ``phrase``, ``length`` and ``count``. The empty phrase holds the total word count. A-Z are
    lowercased, words are split on spaces and tabs, and phrases never span any of the ``BREAKS``. Overlapping
    occurrences and duplicate rows are all counted. Null text is treated as empty and a null language as ``und``.
    Extra columns are ignored, and empty input returns no rows.

    ``max_slots`` must be a power of two and caps the size of the broadcast hash table in bytes. If the number of
    frequent phrases exceeds about a quarter of it, collisions start unnecessary counters. Neither ``max_slots`` nor
    ``shards`` affects the result.
    """
    if (
        min(min_count, max_length, shards) < 1
        or max_length * shards >= NEVER
        or max_slots.bit_count() != 1
    ):
        raise ValueError(
            f"counts must be positive, with under {NEVER} steps, and max_slots must be a power of two"
        )
    spark = docs.sparkSession
    work_dir = f"{ensure_checkpoint_dir(spark)}/phrases-{uuid4().hex}"
    sharded = docs.where(col("text") != "").select(
        coalesce("lang", lit("und")).alias("lang"),
        "text",
        pmod(F.hash("text"), lit(shards)).alias("shard"),
    )
    metrics = Observation()
    writer = sharded.observe(metrics, F.sum(octet_length("text")).alias("bytes")).write
    writer.partitionBy("shard").parquet(f"{work_dir}/shards", compression="zstd")
    corpus = spark.read.schema(sharded.schema).parquet(f"{work_dir}/shards")
    n_bytes = metrics.get["bytes"] or 0

    n_buckets = max(
        math.ceil(n_bytes / BUCKET_BYTES), spark.sparkContext.defaultParallelism
    )
    slot_table = np.full(
        min(2 << (n_bytes // BYTES_PER_SLOT).bit_length(), max_slots), NEVER, np.uint8
    )
    reader = spark.read.schema(
        from_arrow_schema(COUNTERS_SCHEMA).add("running", "string")
    )
    results = []
    last_start = 0
    state = reader.parquet()
    while (step := len(results)) < min(last_start + shards, max_length * shards):
        slot_table_bc = spark.sparkContext.broadcast(slot_table)
        starts = range(max(step - shards + 1, 0), step + 1)
        shard = corpus.where(col("shard") == step % shards)
        running = state.where(col("running") == "true")
        counters = _count_shard(
            shard, running.drop("running"), slot_table_bc, starts, max_length, n_buckets
        )
        totals = _aggregate_counters(
            counters, step - shards + 1, min_count, max_length, len(slot_table)
        ).coalesce(n_buckets)
        writer = totals.withColumn(
            "running", col("bucket").isNotNull()
        ).write.partitionBy("running")
        writer.parquet(f"{work_dir}/step-{step}")
        slot_table_bc.unpersist()
        # Running counters dominate disk usage, so delete the previous step's now that they are superseded.
        remove_scratch_dir(spark, f"{work_dir}/step-{step - 1}/running=true")

        state = reader.parquet(f"{work_dir}/step-{step}")
        results.append(state.where(col("running") == "false"))
        if step < (max_length - 1) * shards and _mark_frequent_slots(
            slot_table, results[-1], step
        ):
            last_start = step + 1

    final_counts = reduce(DataFrame.union, results).where(col("count").isNotNull())
    frequent = final_counts.select(
        "lang", col("phrase").cast("string"), "length", "count"
    ).coalesce(n_buckets)
    frequent.write.parquet(f"{work_dir}-frequent")
    remove_scratch_dir(spark, work_dir)
    return spark.read.schema(frequent.schema).parquet(f"{work_dir}-frequent")


def _count_shard(
    shard: DataFrame,
    running: DataFrame,
    slot_table_bc: Broadcast,
    starts: range,
    max_length: int,
    n_buckets: int,
) -> DataFrame:
    """Count the phrases in one shard and union the result with the running counters."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in row_slices(texts, SLICE_BYTES):
                    yield from count_phrases(
                        texts[chunk],
                        lang.as_py(),
                        slot_table_bc.value,
                        starts,
                        max_length,
                        n_buckets,
                    )

    deltas = shard.select("lang", "text").mapInArrow(count_batches, running.schema)
    return deltas.union(running.where(col("bucket").isNotNull())).select(
        *COHORT_KEY, "bucket", "phrases", "counts"
    )


def _aggregate_counters(counters: DataFrame, *merge_args: int) -> DataFrame:
    def merge_group(packed: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            merge_counters(packed, *merge_args), COUNTERS_SCHEMA
        )

    return counters.groupBy(*COHORT_KEY, "bucket").applyInArrow(
        merge_group, from_arrow_schema(COUNTERS_SCHEMA)
    )


def _mark_frequent_slots(
    slot_table: np.ndarray, counters: DataFrame, step: int
) -> bool:
    """Record a step's frequent slots in ``slot_table`` and return whether any of them is new.

    Slots are collected as bitmaps, so the driver receives at most one bit per slot.
    """
    slot = col("slot") + 1
    is_set = np.zeros(max(len(slot_table), BITMAP_BITS), bool)
    bitmaps = (
        counters.select(explode("slots").alias("slot"))
        .groupBy(bitmap_bucket_number(slot))
        .agg(bitmap_construct_agg(bitmap_bit_position(slot)))
    )
    for bucket, bits in bitmaps.collect():
        is_set.reshape(-1, BITMAP_BITS)[bucket - 1] = np.unpackbits(
            np.frombuffer(bits, np.uint8), bitorder="little"
        )
    is_new = is_set[: len(slot_table)] & (slot_table == NEVER)
    slot_table[is_new] = step
    return bool(is_new.any())


def score_phrases(frequent: DataFrame, subsumption_percent: int = 50) -> DataFrame:
    """Score the multi-word phrases from ``find_frequent_phrases`` by the association strength of their subphrases.

    For a phrase with count ``a``, a split into subphrases with counts ``l`` and ``r`` scores the exact floor of
    ``1_000_000 * a * a / (l * r)``. The lowest-scoring split is used, with ties going to the leftmost. ``n`` is the
    total word count of the language. A phrase is dropped if a single longer phrase accounts for at least
    ``subsumption_percent`` of its count.
    """
    words = split("phrase", " ")
    length = col("length")
    k = col("k")

    def subphrase(start: Column | int, size: Column) -> Column:
        return array_join(F.slice(words, start, size), " ")

    # Common words appear in many phrases, which skews this join. AQE splits the skewed partitions at runtime.
    def with_count(df: DataFrame, join_key: Column, count_col: str) -> DataFrame:
        counts = frequent.select("lang", "phrase", "count").toDF(
            "part_lang", "part", count_col
        )
        join_condition = (col("lang") == col("part_lang")) & (join_key == col("part"))
        return df.join(counts, join_condition).drop("part_lang", "part")

    candidates = frequent.where(length >= 2).withColumnRenamed("count", "a")
    # A phrase is at least as frequent as any phrase containing it, so checking one-word extensions is enough.
    extensions = (
        candidates.where(length >= 3)
        .select(
            "lang",
            explode(array(subphrase(1, length - 1), subphrase(2, length - 1))).alias(
                "phrase"
            ),
            "a",
        )
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    a, left, right, extension_count = (
        col(name).cast("decimal(19,0)") for name in ("a", "l", "r", "longer")
    )
    splits = (
        candidates.join(extensions, ["lang", "phrase"], "left")
        .where(
            extension_count.isNull() | (extension_count * 100 < a * subsumption_percent)
        )
        .select("lang", "phrase", "a", explode(sequence(lit(1), length - 1)).alias("k"))
    )
    score = call_function("div", a * a * 1_000_000, left * right).alias("score")
    scored = (
        with_count(
            with_count(splits, subphrase(1, k), "l"),
            subphrase(k + 1, F.size(words)),
            "r",
        )
        .groupBy("lang", "phrase", "a")
        .agg(F.min(struct(score, "k", "l", "r")).alias("cut"))
    )
    totals = frequent.where(length == 0).select("lang", col("count").alias("n"))
    with_totals = join_skewed(scored, totals, ["lang"], salt_by="phrase", stored=True)
    return with_totals.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def rank_top_phrases(scored: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` phrases per language with their ``rank``.

    Phrases are ordered by descending score, descending count and ascending UTF-8 bytes. They are first ranked within
    salted groups, and the top rows are then re-ranked in progressively fewer groups.
    """
    order = desc("score"), desc("a"), "phrase"
    n_partitions = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for level in range(math.ceil(math.log(n_partitions, RANKING_FAN_IN)), -1, -1):
        window = Window.partitionBy(
            "lang", pmod(xxhash64("phrase"), lit(RANKING_FAN_IN**level))
        )
        scored = scored.withColumn(
            "rank", row_number().over(window.orderBy(*order))
        ).where(col("rank") <= limit)
    return scored.select(
        "lang", col("rank").cast("bigint"), *scored.drop("lang", "rank").columns
    )


def top_collocations(
    spark: SparkSession, data_dir: str, limit: int = 2_000
) -> DataFrame:
    """Return the highest-scoring bigrams and trigrams for each language in the documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return rank_top_phrases(score_phrases(find_frequent_phrases(docs)), limit)
