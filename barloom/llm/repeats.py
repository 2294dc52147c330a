"""Exact byte-level substring deduplication with suffix arrays (Lee et al., 2022).

A *window* is a substring of ``min_bytes`` bytes. It is a duplicate if an equal window starts earlier in the corpus.
Comparing all pairs of shards would be quadratic, so windows are partitioned by content: a window's *anchor* is its
minimizer, the smallest hash of its substrings of a fixed shorter length. Equal windows have equal anchors. A *segment*
is a run of adjacent windows with the same anchor. Hashes are only used for partitioning; matches compare the bytes.

1. Count the anchors. A window whose anchor occurs only once in the corpus cannot have a duplicate.
2. Partition the remaining contiguous regions of text (*stretches*) into shards, and find the duplicates within each
   shard using a suffix array and an LCP array. Emit windows whose anchor also occurs in other shards as sorted runs.
3. Shuffle the runs by anchor and merge them by binary search to find the duplicates across shards.
4. Remove the duplicate windows from their documents.

Steps 2 and 4 share one shuffle of the texts. To limit skew, a frequent anchor's windows are partitioned by their own
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    length,
    lit,
    pmod,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barloom.llm.text_arrays import (
    concatenated_ranges,
    get_bytes_and_offsets,
    row_slices,
)
from barloom.storage import ensure_checkpoint_dir

MIN_BYTES = 100

# Per-anchor skew limits: the maximum windows merged in one bucket, and the approximate stretches sent to one task.
WINDOWS_PER_BUCKET = 65_536
STRETCHES_PER_SALT = 256

# Chunk sizes in bytes for hashing, sorting and merging. Three ranks of a shard must fit in one 64-bit sort key.
HASH_CHUNK = 1 << 16
SHARD_BYTES = 1 << 19
MERGE_BYTES = 1 << 18
RANK_BITS = 21
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A document is keyed by its id and by a hash of its text (``version``), which disambiguates duplicate ids.
POSITION_COLUMNS = ["id", "version", "start"]
ANCHORS_SCHEMA = "anchor bigint, id bigint, windows bigint, recurs boolean"
STRETCHES_SCHEMA = (
    "id bigint, version bigint, start bigint, data binary, "
    "anchors array<bigint>, totals array<bigint>, windows array<bigint>"
)

# A row is either a duplicate span of ``length`` bytes, or a sorted run: the ``offsets`` of windows in its ``data``.
# Runs are merged by ``bucket``. ``salts`` is the salt count, chosen to balance the work of the two merge stages.
FINDINGS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*POSITION_COLUMNS, "length", "bucket", "salts")]
    + [("data", pa.binary()), ("offsets", pa.list_(pa.int8()))]
)
RUN_WINDOWS = 128


class Segments(NamedTuple):
    """Runs of adjacent ``windows`` that share an ``anchor``. ``recurs`` marks runs that contain it more than once."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Return the given ranges of ``data`` as a binary array."""
    view = memoryview(data)
    ranges = zip(memoryview(starts), memoryview(starts + lengths))
    return pa.array(
        (bytes(view[start:end]) for start, end in ranges), pa.binary(), size=len(starts)
    )


def pack_uint64_prefixes(data: np.ndarray) -> np.ndarray:
    """Pack the eight bytes starting at each position into a big-endian uint64, zero-padding past the end."""
    return np.ndarray(len(data), ">u8", np.pad(data, (0, 8)), strides=(1,)).astype(
        np.uint64
    )


def group_bounds(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    is_group_start = np.ones(len(keys[0]), bool)
    is_group_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    group_starts = np.flatnonzero(is_group_start)
    return group_starts, np.diff(group_starts, append=len(is_group_start))


def corpus_offsets(batch: pa.RecordBatch) -> np.ndarray:
    """Return a sort key for each row's first byte that preserves corpus order within the batch."""
    ids, versions, starts = (batch[name].to_numpy() for name in POSITION_COLUMNS)
    order = np.lexsort([versions, ids])
    doc_ranks = np.empty(len(ids), np.int64)
    doc_ranks[order] = np.repeat(*group_bounds(ids[order], versions[order]))
    return (doc_ranks << 32) + starts


def find_segments(texts: pa.Array, min_bytes: int) -> Iterator[Segments]:
    """Yield the segments covering all windows of the texts, one chunk of bytes at a time."""
    data, offsets = get_bytes_and_offsets(texts)
    for chunk_start in range(0, len(data) - min_bytes + 1, HASH_CHUNK):
        chunk_end = chunk_start + HASH_CHUNK + min_bytes - 1
        hashes = (
            pack_uint64_prefixes(data[chunk_start:chunk_end])[:-7] * HASH_MULTIPLIER
        )
        width = 8
        while 2 * width <= min_bytes // 3:
            hashes = (
                (hashes ^ (hashes >> 32))[:-width] + hashes[width:]
            ) * HASH_MULTIPLIER
            width *= 2
        minimizers = hashes
        while width < min_bytes:
            step = min(len(hashes) - len(minimizers) + 1, min_bytes - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step

        is_boundary = np.concatenate(
            [[True], minimizers[1:] != minimizers[:-1], [True]]
        )
        doc_bounds = (
            offsets[slice(*np.searchsorted(offsets, [chunk_start, chunk_end]))]
            - chunk_start
        )
        is_boundary[
            np.concatenate([doc_bounds, doc_bounds - min_bytes + 1]).clip(
                0, len(minimizers)
            )
        ] = True
        bounds = np.flatnonzero(is_boundary)
        # If a window starts with its anchor and the next window has the same anchor, that anchor must occur twice.
        recurs = np.zeros(len(bounds) - 1, bool)
        recurs[
            np.searchsorted(
                bounds,
                np.flatnonzero(hashes[: len(minimizers) - 1] == minimizers[1:]),
                "right",
            )
            - 1
        ] = True

        # Six bytes keep anchor collisions rare enough. Drop the top bits, which are mostly zero in a minimum.
        starts, anchors = chunk_start + bounds[:-1], (
            minimizers[bounds[:-1]] >> 10 << 16
        ).view(np.int64)
        rows = np.searchsorted(offsets, starts, "right") - 1
        within_doc = starts + min_bytes <= offsets[rows + 1]
        yield Segments(
            *(
                arr[within_doc]
                for arr in (
                    rows,
                    starts - offsets[rows],
                    np.diff(bounds),
                    anchors,
                    recurs,
                )
            )
        )


def list_anchors(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per segment of each document."""
    for batch in batches:
        for segments in find_segments(batch["data"], min_bytes):
            columns = [
                segments.anchor,
                batch["id"].take(segments.row),
                segments.windows,
                segments.recurs,
            ]
            yield pa.record_batch(columns, ["anchor", "id", "windows", "recurs"])


def cut_stretches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Extract each contiguous run of segments with ``shared`` anchors, with each anchor's ``total`` window count."""
    for batch in batches:
        data, offsets = get_bytes_and_offsets(batch["data"])
        shared_anchors, first_indices = np.unique(
            batch["shared"].flatten().field("anchor"), return_index=True
        )
        totals = batch["shared"].flatten().field("total").to_numpy()[first_indices]
        for segments in find_segments(batch["data"], min_bytes):
            anchor_indices = np.searchsorted(shared_anchors, segments.anchor).clip(
                max=len(shared_anchors) - 1
            )
            is_shared = shared_anchors[anchor_indices] == segments.anchor
            rows, starts, windows, anchors, _ = (arr[is_shared] for arr in segments)
            group_starts, _ = group_bounds(rows, starts + windows - np.cumsum(windows))
            lengths = np.add.reduceat(windows, group_starts) + min_bytes - 1
            list_columns = {
                "anchors": anchors,
                "totals": totals[anchor_indices[is_shared]],
                "windows": windows,
            }
            yield pa.record_batch(
                {
                    "id": batch["id"].take(rows[group_starts]),
                    "version": batch["version"].take(rows[group_starts]),
                    "start": starts[group_starts],
                    "data": extract_byte_ranges(
                        data,
                        offsets[rows[group_starts]] + starts[group_starts],
                        lengths,
                    ),
                    **{
                        name: pa.ListArray.from_arrays([*group_starts, len(rows)], arr)
                        for name, arr in list_columns.items()
                    },
                }
            )


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes of ``data`` by at least their first ``depth`` bytes (Larsson and Sadakane, 2007).

    Uses prefix doubling. A suffix's rank is the first slot of its group of ties. Each round sorts only the groups that
    are still tied, by the rank of the suffix that follows the sorted prefix, which doubles the length of that prefix.
    """
    if len(data) >= 1 << RANK_BITS:
        raise ValueError(f"a shard must have fewer than {1 << RANK_BITS} bytes")
    slots = suffixes = np.arange(len(data))
    suffix_array = np.empty(len(data), np.int64)
    ranks = np.zeros(len(data) + depth + 4, np.int32)
    # The first round sorts by four bytes, each incremented so that the end of the data sorts before any byte.
    ranks[: len(data)] = data.astype(np.int32) + 1
    keys = sum(
        ranks[offset : offset + len(data)].astype(np.int64) << 9 * (3 - offset)
        for offset in range(4)
    )
    prefix_length = 4
    while True:
        packed = np.sort(keys << RANK_BITS | suffixes)
        suffix_array[slots] = suffixes = packed & (1 << RANK_BITS) - 1
        if prefix_length >= depth or not len(slots):
            return suffix_array
        group_starts, group_sizes = group_bounds(packed >> RANK_BITS)
        new_ranks = np.repeat(slots[group_starts] + 1, group_sizes)
        is_tied = np.repeat(group_sizes > 1, group_sizes)
        ranks[suffixes] = new_ranks
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = new_ranks[is_tied] << RANK_BITS | ranks[prefix_length:][suffixes]
        prefix_length *= 2


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) with its predecessor, capped at ``depth`` (Kasai et al., 2001).

    Suffixes are processed in text order. While a suffix and its predecessor advance together, their LCP decreases by
    one at each step, so bytes are compared only at the last suffix of each such chain.
    """
    size = len(data)
    positions = np.arange(size)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_chained = np.zeros(size, bool)
    is_chained[:-1] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data.take(predecessors, mode="clip") == data
    )[:-1]
    chain_ends = np.flatnonzero(~is_chained)
    end_predecessors = predecessors[chain_ends]
    prefixes = pack_uint64_prefixes(np.pad(data, (0, depth + 1)))

    lcp = np.zeros(len(chain_ends), np.int64)
    active_chains = np.arange(len(chain_ends))
    byte_thresholds = np.uint64(256) ** np.arange(8, dtype=np.uint64)
    for offset in range(0, depth, 8):
        diff_bits = (
            prefixes[offset:][chain_ends[active_chains]]
            ^ prefixes[offset:][end_predecessors[active_chains]]
        )
        lcp[active_chains] += sum(
            diff_bits < threshold for threshold in byte_thresholds
        )
        active_chains = active_chains[diff_bits == 0]
    match_ends = chain_ends + np.minimum(
        lcp, size - np.maximum(chain_ends, end_predecessors)
    )
    return np.minimum(
        np.repeat(match_ends, np.diff(chain_ends, prepend=-1)) - positions, depth
    )[suffix_array]


def merge_repeated_windows(
    source: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> pa.RecordBatch:
    """Merge adjacent duplicate windows, each given as a row of ``source`` and an offset in that row, into spans."""
    windows = np.sort(rows << 32 | offsets)
    group_starts, counts = group_bounds(windows - np.arange(len(windows)))
    rows, offsets = np.divmod(windows[group_starts], 1 << 32)
    spans = {name: source[name].to_numpy()[rows] for name in POSITION_COLUMNS} | {
        "length": counts + min_bytes - 1
    }
    spans["start"] += offsets
    return pa.record_batch(
        [
            spans.get(field.name, pa.nulls(len(rows), field.type))
            for field in FINDINGS_SCHEMA
        ],
        FINDINGS_SCHEMA,
    )


def find_shard_repeats(
    shard: pa.RecordBatch, min_bytes: int, bucket_windows: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicate spans, then sorted runs of the first occurrences that other shards may also contain."""
    data, offsets = get_bytes_and_offsets(shard["data"])
    suffix_array = build_suffix_array(data, min_bytes)
    group_ids = np.cumsum(build_lcp_array(data, suffix_array, min_bytes) < min_bytes)

    anchors, totals, windows = (
        shard[name].flatten().to_numpy() for name in ("anchors", "totals", "windows")
    )
    segment_rows = pc.list_parent_indices(shard["anchors"]).to_numpy()
    segment_starts = np.cumsum(windows) - windows + segment_rows * (min_bytes - 1)
    segment_by_position = np.full(len(data), -1, np.int32)
    segment_by_position[concatenated_ranges(segment_starts, windows)] = np.repeat(
        np.arange(len(windows)), windows
    )

    # Drop suffixes whose first ``min_bytes`` bytes cross into the next stretch, as they are not valid windows.
    segments = segment_by_position[suffix_array]
    positions, group_ids, segments = (
        arr[segments >= 0] for arr in (suffix_array, group_ids, segments)
    )
    rows = segment_rows[segments]
    corpus_positions = (corpus_offsets(shard) - offsets[:-1])[rows] + positions
    group_starts, group_sizes = group_bounds(group_ids)
    is_duplicate = corpus_positions > np.repeat(
        np.minimum.reduceat(corpus_positions, group_starts), group_sizes
    )
    yield merge_repeated_windows(
        shard, rows[is_duplicate], (positions - offsets[rows])[is_duplicate], min_bytes
    )

    # An anchor whose windows are all in this shard needs no cross-shard merge.
    anchor_codes = np.unique(anchors, return_inverse=True)[1]
    needs_merge = (
        ~is_duplicate
        & (np.bincount(anchor_codes, windows)[anchor_codes] < totals)[segments]
    )
    first_occurrences = np.flatnonzero(needs_merge)[
        group_bounds(group_ids[needs_merge])[0]
    ]
    positions, segments = positions[first_occurrences], segments[first_occurrences]

    # A window's bucket is its anchor, or a hash of all its bytes if the anchor has too many windows for one bucket.
    skewed = np.flatnonzero(totals[segments] > bucket_windows)
    prefixes = pack_uint64_prefixes(data)
    hashes = np.zeros(len(skewed), np.uint64)
    buckets = anchors[segments]
    for offset in (*range(0, min_bytes - 8, 8), min_bytes - 8):
        hashes = (
            hashes ^ (hashes >> 32) ^ prefixes[offset:][positions[skewed]]
        ) * HASH_MULTIPLIER
    buckets[skewed] = hashes.view(np.int64)

    # The sort is stable, so the windows of a run stay in suffix array order.
    block_starts = positions - (positions - segment_starts[segments]) % RUN_WINDOWS
    run_order = (
        np.sort(block_starts << RANK_BITS | np.arange(len(block_starts)))
        & (1 << RANK_BITS) - 1
    )
    run_order = run_order[np.argsort(buckets[run_order], kind="stable")]
    group_starts, group_sizes = group_bounds(
        buckets[run_order], block_starts[run_order]
    )
    positions = positions[run_order]
    run_heads = run_order[group_starts]
    min_pos = np.minimum.reduceat(positions, group_starts)
    max_pos = np.maximum.reduceat(positions, group_starts)
    rows = segment_rows[segments[run_heads]]
    run_offsets = (positions - np.repeat(min_pos, group_sizes)).astype(np.int8)
    runs = {
        "id": shard["id"].take(rows),
        "version": shard["version"].take(rows),
        "start": shard["start"].to_numpy()[rows] + min_pos - offsets[rows],
        "length": pa.nulls(len(rows), pa.int64()),
        "bucket": buckets[run_heads],
        "salts": np.ceil(
            np.sqrt(totals[segments[run_heads]] / (16 * bucket_windows))
        ).astype(np.int64),
        "data": extract_byte_ranges(data, min_pos, max_pos - min_pos + min_bytes),
        "offsets": pa.ListArray.from_arrays(
            np.append(group_starts, len(run_offsets)), run_offsets
        ),
    }
    yield pa.record_batch(runs, schema=FINDINGS_SCHEMA)


def merge_sorted_runs(
    runs: pa.RecordBatch, min_bytes: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Merge each bucket's sorted runs. Return the duplicate spans and the runs reduced to first occurrences.

    Runs are merged pairwise, bottom-up: each window of the right run is looked up in the left run by binary search.
    Each key is prefixed with its pair id, so one vectorised search handles all pairs.
    """
    data, offsets = get_bytes_and_offsets(runs["data"])
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (4, 0)), 4 + min_bytes
    )
    rows = pc.list_parent_indices(runs["offsets"]).to_numpy()
    run_offsets = runs["offsets"].flatten().to_numpy()
    positions = offsets[rows] + run_offsets
    corpus_positions = corpus_offsets(runs)[rows] + run_offsets
    group_starts, sizes = group_bounds(runs["bucket"].to_numpy())
    index_in_bucket = np.arange(len(runs)) - np.repeat(group_starts, sizes)
    bucket_sizes = np.repeat(sizes, sizes)

    def build_search_keys(window_ids: np.ndarray, pair_ids: np.ndarray) -> np.ndarray:
        keys = windows[positions[window_ids]]
        keys[:, :4] = pair_ids.astype(">u4").view(np.uint8).reshape(-1, 4)
        return keys.view(f"S{4 + min_bytes}").ravel()

    is_kept = np.ones(len(rows), bool)
    is_duplicate = np.zeros(len(rows), bool)
    window_ids, run_ids, width = np.arange(len(rows)), rows, 1
    while width < sizes.max():
        is_right = index_in_bucket[run_ids] & width > 0
        is_left = ~is_right & (bucket_sizes[run_ids] > width)
        left = window_ids[is_left]
        left_pairs = run_ids[is_left]
        right = window_ids[is_right]
        right_pairs = run_ids[is_right] - width
        left_keys = build_search_keys(left, left_pairs)
        right_keys = build_search_keys(right, right_pairs)
        slots = np.searchsorted(left_keys, right_keys)
        is_match = left_keys.take(slots, mode="clip") == right_keys

        kept = left[slots[is_match]]
        dropped = right[is_match]
        kept, dropped = np.where(
            corpus_positions[dropped] < corpus_positions[kept],
            [dropped, kept],
            [kept, dropped],
        )
        left[slots[is_match]], is_kept[dropped], is_duplicate[dropped] = (
            kept,
            False,
            corpus_positions[dropped] > corpus_positions[kept],
        )
        window_ids = np.insert(left, slots[~is_match], right[~is_match])
        run_ids = np.insert(left_pairs, slots[~is_match], right_pairs[~is_match])
        width *= 2

    counts = np.bincount(rows[is_kept], minlength=len(runs))
    kept_offsets = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)), run_offsets[is_kept], runs["offsets"].type
    )
    deduped_runs = (
        runs.drop_columns("offsets")
        .append_column("offsets", kept_offsets)
        .filter(counts > 0)
    )
    return (
        merge_repeated_windows(
            runs, rows[is_duplicate], run_offsets[is_duplicate], min_bytes
        ),
        deduped_runs,
    )


def merge_buckets(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge a partition's runs, which must be sorted by bucket, one block at a time. Existing spans pass through.

    The deduplicated runs of a block's last bucket carry over to the next block. Those of a salted bucket are emitted
    for the next merge stage, since other partitions may hold more of that bucket.
    """
    carryover = []
    for batch in batches:
        yield batch.filter(batch["length"].is_valid())
        runs = batch.filter(batch["length"].is_null())
        for row_slice in row_slices(runs["data"], MERGE_BYTES):
            spans, deduped_runs = merge_sorted_runs(
                pa.concat_batches([*carryover, runs[row_slice]]), min_bytes
            )
            in_last_bucket = (
                deduped_runs["bucket"].to_numpy() == deduped_runs["bucket"][-1].as_py()
            )
            carryover = [deduped_runs.filter(in_last_bucket)]
            yield spans
            yield deduped_runs.filter(
                ~in_last_bucket & (deduped_runs["salts"].to_numpy() > 1)
            )
    for deduped_runs in carryover:
        yield deduped_runs.filter(deduped_runs["salts"].to_numpy() > 1)


def cut_out_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping spans and remove them from its bytes."""
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for row_slice in row_slices(batch["data"]):
            removed, kept = [], []
            for doc in batch[row_slice].to_pylist():
                bounds = [0]
                for span in doc["spans"] or []:
                    if span["version"] != doc["version"]:
                        continue
                    if len(bounds) == 1 or span["start"] > bounds[-1]:
                        bounds += [span["start"], span["start"]]
                    bounds[-1] = max(bounds[-1], span["start"] + span["length"])
                removed.append(list(zip(bounds[1::2], bounds[2::2])))
                kept.append(
                    b"".join(
                        doc["data"][start:end]
                        for start, end in zip(bounds[::2], [*bounds[1::2], None])
                    )
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "removed": pa.array(removed, span_type),
                    "kept": pa.array(kept),
                }
            )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    bucket_windows: int = WINDOWS_PER_BUCKET,
) -> DataFrame:
    """Remove duplicate substrings and return each row's ``doc_id``, maximal ``removed`` byte ranges and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a window that also occurs earlier, either in the same document or
    in one with a smaller id. A range may split a multi-byte character, so ``kept`` is binary. ``shard_bytes`` and
    ``bucket_windows`` only tune how the work is partitioned and never affect the result.

    A null text is treated as empty. Null ids sort last, and ties on id are broken by a hash of the text. Duplicate
    rows count as one document, and each receives that document's result. Other columns are ignored.
    """
    if min_bytes < 8:
        raise ValueError("a window must have at least 8 bytes")
    data = coalesce(col("text"), lit("")).cast("binary")
    fallback_id = lit(2**63 - 1) - shiftrightunsigned(xxhash64(data), 32)
    texts = docs.select(
        col("doc_id").cast("bigint"),
        coalesce("doc_id", fallback_id).alias("id"),
        data.alias("data"),
    )

    anchors = texts.mapInArrow(
        partial(list_anchors, min_bytes=min_bytes), ANCHORS_SCHEMA
    )
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(
            F.sum("windows").alias("total"),
            F.sum(1 + col("recurs").cast("int")).alias("places"),
        )
        .where(col("places") > 1)
        .drop("places")
    )
    ensure_checkpoint_dir(docs.sparkSession)
    # The checkpoint forces a fresh shuffle on both sides, so AQE's skew join handling can split a frequent anchor.
    shared_by_doc = (
        anchors.join(shared_anchors.checkpoint(), "anchor")
        .groupBy("id")
        .agg(collect_list(struct("anchor", "total")).alias("shared"))
    )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in row_slices(batch["data"], shard_bytes):
                yield from find_shard_repeats(
                    batch[row_slice], min_bytes, bucket_windows
                )

    # Copies of a stretch share their smallest anchor, so partitioning by it deduplicates most of them within a shard.
    # The sorts keep stretch and shard boundaries deterministic across task retries.
    min_anchor = array_min(arrays_zip("anchors", "totals", "windows"))
    num_salts = ceil(min_anchor["totals"] / min_anchor["windows"] / STRETCHES_PER_SALT)
    findings = (
        texts.join(shared_by_doc, "id")
        .sortWithinPartitions("id")
        .withColumn("version", xxhash64("data"))
        .mapInArrow(partial(cut_stretches, min_bytes=min_bytes), STRETCHES_SCHEMA)
        .withColumn("home", min_anchor["anchors"])
        .repartition("home", pmod(F.hash(*POSITION_COLUMNS), num_salts))
        .sortWithinPartitions("home", *POSITION_COLUMNS)
        .mapInArrow(search_shards, from_arrow_schema(FINDINGS_SCHEMA))
    )

    # Merge in two stages, salted and then unsalted, to limit skew from windows that occur in many shards.
    for salt in (pmod(F.hash(*POSITION_COLUMNS), col("salts")), lit(0)):
        findings = (
            findings.repartition(coalesce("bucket", xxhash64(*POSITION_COLUMNS)), salt)
            .sortWithinPartitions("bucket", *POSITION_COLUMNS)
            .mapInArrow(partial(merge_buckets, min_bytes=min_bytes), findings.schema)
        )

    spans = (
        findings.where(col("length").isNotNull())
        .groupBy("id")
        .agg(
            sort_array(collect_set(struct("start", "length", "version"))).alias("spans")
        )
    )
    return (
        texts.join(spans, "id", "left")
        .withColumn("version", xxhash64("data"))
        .mapInArrow(
            cut_out_spans,
            "doc_id bigint, removed array<struct<start: bigint, end: bigint>>, kept binary",
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on duplicate spans of 100 bytes or more, and a SHA-256 of the remaining bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    n_removed = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(docs).select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
