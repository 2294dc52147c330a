"""Aggregate bars over many time ranges using a segment tree of pre-aggregated partial bars.

A level 0 bin is one minute, and each higher-level bin merges ``2 ** LEVEL_BITS`` bins from the level below. A range
decomposes into a few bins per level at each end, so the number of joined rows is logarithmic in its length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    explode,
    greatest,
    lit,
    sequence,
    struct,
)

from barloom.functions.clock import MINUTE, bin_number, bin_start
from barloom.operators.series import join_skewed, merged_values, task_count
from barloom.sources.schemas import VALUE_FIELDS, VALUES

# Together, the top-level bins cover the years 1 to 9999.
LEVEL_BITS, TOP_LEVEL = 3, 10

# After a change, bins up to this level are recomputed from minute bars, and higher levels from stored bins.
BLOCK_LEVEL = 3

PARTIAL_BARS_SCHEMA = (
    "instrument bigint, level int, bin bigint, bar_count bigint, "
    f"epoch timestamp_ntz, last_epoch timestamp_ntz, {VALUE_FIELDS}"
)
PARTIAL_KEY = ["instrument", "level", "bin"]
SIBLING_KEY = ["instrument", "level", "parent"]

# A range decomposes into at most two runs of sibling bins per level.
RUNS_PER_RANGE = 2 * (TOP_LEVEL + 1)


def build_partial_bars(minute_bars: DataFrame, top_level: int = TOP_LEVEL) -> DataFrame:
    """Aggregate bar values, ``bar_count`` and first and last epoch per ``instrument``, ``level`` (from 1) and ``bin``.

    All upper levels roll up from level 2, so rows are exploded only after most have been aggregated away.
    Levels 1 and 2 are computed within blocks, after a single repartition sized to the input.
    """
    with_blocks = _to_level_zero(minute_bars).withColumn(
        "block", _ancestor_bin(col("bin"), BLOCK_LEVEL)
    )
    level_one = _roll_up(
        with_blocks.repartition(task_count(minute_bars), "instrument", "block"),
        [1],
        "block",
    )
    return level_one.drop("block").unionByName(
        _roll_up(_roll_up(level_one, [1], "block"), range(top_level - 1))
    )


def find_stale_bins(changed_keys: DataFrame) -> DataFrame:
    """Return the ``PARTIAL_KEY`` of every bin that contains a changed ``instrument`` and ``epoch``."""
    level_one = changed_keys.select(
        "instrument", _ancestor_bin(bin_number(col("epoch"), MINUTE), 1).alias("bin")
    ).distinct()
    all_levels = level_one.withColumn(
        "level", explode(sequence(lit(1), lit(TOP_LEVEL)))
    )
    return (
        all_levels.withColumn("bin", _ancestor_bin(col("bin"), col("level") - 1))
        .select(*PARTIAL_KEY)
        .distinct()
    )


def stale_block_bounds(stale_bins: DataFrame) -> DataFrame:
    """Return the first and last minute, as ``epoch``, of each block that ``recompute_stale_bars`` rebuilds."""
    block_size = 1 << BLOCK_LEVEL * LEVEL_BITS
    bounds = array(
        *(
            bin_start(col("bin") * block_size + offset, MINUTE)
            for offset in (0, block_size - 1)
        )
    )
    return stale_bins.filter(col("level") == BLOCK_LEVEL).select(
        explode(bounds).alias("epoch")
    )


def recompute_stale_bars(
    stale_bins: DataFrame, minute_bars: DataFrame, partial_bars: DataFrame
) -> DataFrame:
    """Recompute the ``stale_bins`` of the stored ``partial_bars``. A bin with no remaining bars gets all-null values.

    ``minute_bars`` must contain the current bars within ``stale_block_bounds``. A higher-level bin consists of its
    stale blocks and its largest non-stale descendants, so all higher levels are computed in a single aggregation.
    """
    level, bin_no = col("level"), col("bin")
    stale_blocks = stale_bins.filter(level == BLOCK_LEVEL).select(
        "instrument", bin_no.alias("block")
    )
    with_blocks = minute_bars.withColumn(
        "block", _ancestor_bin(bin_number(col("epoch"), MINUTE), BLOCK_LEVEL)
    )
    lower_bins = build_partial_bars(
        with_blocks.join(stale_blocks, ["instrument", "block"], "left_semi"),
        BLOCK_LEVEL,
    )

    stale_parents = (
        stale_bins.filter(level > BLOCK_LEVEL)
        .select("instrument", level - 1, bin_no)
        .toDF(*SIBLING_KEY)
    )
    unchanged = (
        partial_bars.filter(level >= BLOCK_LEVEL)
        .withColumn("parent", _ancestor_bin(bin_no, 1))
        .join(stale_parents, SIBLING_KEY, "left_semi")
        .join(stale_bins, PARTIAL_KEY, "left_anti")
        .drop("parent")
    )
    upper_bins = _roll_up(
        lower_bins.filter(level == BLOCK_LEVEL).unionByName(unchanged),
        range(1, TOP_LEVEL - BLOCK_LEVEL + 1),
    )
    return stale_bins.join(lower_bins.unionByName(upper_bins), PARTIAL_KEY, "left")


def decompose_ranges(
    ranges: DataFrame,
    keys: Sequence[str],
    minute_bars: DataFrame,
    partial_bars: DataFrame,
) -> DataFrame:
    """Decompose each ``[start, end)`` range of an ``instrument`` into the partial bars and minute bars that cover it.

    A range has at most two runs of sibling bins per level. Its first and last minute are always read from individual
    bars, because neither ranges nor bars have to be minute-aligned. The partition count is based on the number of
    runs and minute bars, because the byte size of the ranges is a poor estimate of how many rows they expand to.
    """
    num_partitions = max(task_count(ranges, RUNS_PER_RANGE), task_count(minute_bars))
    level = col("level")
    first_bin = col("first_bin")
    last_bin = col("last_bin")
    bin_no = col("bin")

    def get_bin_bounds(at_level: Column) -> tuple[Column, Column]:
        offset = (at_level > 0).cast("int")
        return (
            _ancestor_bin(col("first_minute"), at_level) + offset,
            _ancestor_bin(col("last_minute"), at_level) - offset,
        )

    runs = (
        ranges.select(*keys, "instrument", "start", "end")
        .repartition(num_partitions, *keys)
        .withColumn("first_minute", greatest(bin_number(col("start"), MINUTE), lit(0)))
        .withColumn("last_minute", bin_number(col("end"), MINUTE))
        .withColumn("level", explode(sequence(lit(0), lit(TOP_LEVEL))))
        .withColumns(dict(zip(("first_bin", "last_bin"), get_bin_bounds(level))))
        .filter(first_bin <= last_bin)
        .withColumn(
            "parent",
            explode(
                array_distinct(
                    array(_ancestor_bin(first_bin, 1), _ancestor_bin(last_bin, 1))
                )
            ),
        )
        .filter(~col("parent").between(*get_bin_bounds(level + 1)))
        .select(
            struct(*keys).alias("range"),
            *SIBLING_KEY,
            "first_bin",
            "last_bin",
            "start",
            "end",
        )
    )
    parent = _ancestor_bin(bin_no, 1)
    in_range = (col("epoch") >= col("start")) & (col("epoch") < col("end"))
    leaf_runs, bars = runs.filter(level == 0).drop("level"), _to_level_zero(
        minute_bars
    ).withColumn("parent", parent)
    leaf_runs, bars = (
        df.repartition(num_partitions, "instrument", "parent").hint("merge")
        for df in (leaf_runs, bars)
    )
    leaf_matches = leaf_runs.join(bars, ["instrument", "parent"]).filter(in_range)
    # The join key is skewed: all long ranges of a hot instrument map to its few top-level bins.
    bins = partial_bars.withColumn("parent", parent)
    bin_matches = join_skewed(
        runs.filter(level > 0),
        bins,
        SIBLING_KEY,
        salt_by="range",
        stored=True,
        tasks=num_partitions,
    )
    return (
        leaf_matches.unionByName(bin_matches)
        .filter(bin_no.between(first_bin, last_bin))
        .select("range.*", *partial_bars.columns)
    )


def aggregate_ranges(
    ranges: DataFrame,
    keys: Sequence[str],
    minute_bars: DataFrame,
    partial_bars: DataFrame,
) -> DataFrame:
    """Aggregate each range, identified by ``keys``, into one bar.

    ``partial_bars`` is the stored output of ``build_partial_bars`` for ``minute_bars``.
    An empty range has zero ``bar_count``, volume and trades, and nulls in the other aggregates.
    """
    totals = (
        decompose_ranges(ranges, keys, minute_bars, partial_bars)
        .groupBy(*keys)
        .agg(*_merge_aggregates())
    )
    return (
        ranges.select(*keys, "instrument")
        .join(totals.withColumnRenamed("epoch", "first_epoch"), list(keys), "left")
        .fillna(0, ["bar_count", "volume", "trades"])
    )


def _to_level_zero(minute_bars: DataFrame) -> DataFrame:
    epoch = col("epoch")
    bin_columns = {
        "level": lit(0),
        "bin": bin_number(epoch, MINUTE),
        "bar_count": lit(1),
        "last_epoch": epoch,
    }
    return minute_bars.withColumns(bin_columns)


def _roll_up(bins: DataFrame, steps: Sequence[int], *extra_keys: str) -> DataFrame:
    level = col("level") + col("step")
    bin_no = _ancestor_bin(col("bin"), col("step"))
    exploded = bins.withColumn("step", explode(lit(list(steps)))).filter(
        level <= TOP_LEVEL
    )
    return exploded.groupBy(
        "instrument", *extra_keys, level.alias("level"), bin_no.alias("bin")
    ).agg(*_merge_aggregates())


def _ancestor_bin(bin_no: Column, steps: Column | int) -> Column:
    return call_function("shiftright", bin_no, lit(steps * LEVEL_BITS))


def _merge_aggregates() -> list[Column]:
    epoch_bounds = F.min("epoch").alias("epoch"), F.max("last_epoch").alias(
        "last_epoch"
    )
    return [
        F.sum("bar_count").alias("bar_count"),
        *epoch_bounds,
        *merged_values(VALUES),
    ]
