"""Read records from quoted CSV files of any size in parallel, with one task per byte range (*split*).

Quoted fields may contain line breaks, so a task cannot tell whether its split starts inside one. However, a line has
only two possible start states, inside or outside quotes, and its text determines the end state for each. These state
transitions compose, so each split is reduced to a single transition, and a window over those few rows gives each
split's start state. Lines are then assembled into records within their split, and only records that cross a split
boundary are merged afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from barloom.storage import ensure_checkpoint_dir

MAX_RECORD_BYTES = 64 << 20

# Only a leading quote opens a quoted field, so a stray quote in mid-field cannot consume the following lines.
QUOTED_TAIL_PATTERN = r'(?:[^"]++|"")*+"[^,]*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TAIL_PATTERN}|(?!")[^,]*+)'

# Patterns that match lines ending outside quotes, keyed by the line's start state.
CLOSED_LINE_PATTERNS = {
    "from_outside": rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z",
    "from_inside": rf"\A{QUOTED_TAIL_PATTERN}(?:,{FIELD_PATTERN})*+\z",
}
SPLIT_KEY = ["file", "split"]


def read_split_records(
    spark: SparkSession,
    paths: list[str],
    line_ending: str = "\n",
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Return the ``file`` and ``text`` of each non-header record in uncompressed files that use ``line_ending``.

    Line endings inside quotes are normalized to line feeds, and empty lines between records are skipped. An unclosed
    quote turns the rest of its file into one record, so records larger than ``max_record_bytes`` are not reassembled:
    they are returned as one fragment per split, each flagged as ``too_long``.
    """
    ensure_checkpoint_dir(spark)
    text = (
        regexp_replace("value", r"\r\z", "") if line_ending == "\r\n" else col("value")
    )
    # Two scans of a file may be split differently, so checkpoint the lines to keep their split assignment stable.
    lines = (
        spark.read.text(paths, lineSep=line_ending[-1])
        .select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("line"),
            text.alias("text"),
        )
        .withColumns(
            {
                state: (~col("text").rlike(pattern)).cast("int")
                for state, pattern in CLOSED_LINE_PATTERNS.items()
            }
        )
        .checkpoint()
    )
    fragments = _build_record_fragments(
        lines.join(_split_start_states(lines), SPLIT_KEY)
    ).checkpoint()
    is_complete = col("begins") & col("ends")
    is_too_long = (octet_length("text") > max_record_bytes).alias("too_long")
    complete_records = fragments.filter(is_complete).select("file", "text", is_too_long)
    return complete_records.unionByName(
        _merge_edge_fragments(fragments.filter(~is_complete), max_record_bytes)
    )


def _ends_inside_quotes(start_state: Column, window: WindowSpec) -> Column:
    """Return 1 if applying the transitions up to the current row to ``start_state`` ends inside quotes, else 0.

    A transition keeps the state, toggles it, or resets it to a constant. Only toggles after the last reset matter.
    """
    from_outside, from_inside = map(col, CLOSED_LINE_PATTERNS)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    toggle_count = count_if(from_outside > from_inside).over(running_window)
    last_reset = last(
        when(from_outside == from_inside, from_outside + toggle_count), ignorenulls=True
    ).over(running_window)
    return (coalesce(last_reset, start_state) + toggle_count) % 2


def _split_start_states(lines: DataFrame) -> DataFrame:
    """Compute whether each split starts inside quotes (``starts_inside``), without shuffling any line text."""
    split_window = Window.partitionBy(*SPLIT_KEY).orderBy("line")
    file_window = Window.partitionBy("file").orderBy("split")
    return (
        lines.withColumns(
            {
                state: _ends_inside_quotes(lit(start), split_window)
                for start, state in enumerate(CLOSED_LINE_PATTERNS)
            }
        )
        .groupBy(*SPLIT_KEY)
        .agg(*(max_by(state, "line").alias(state) for state in CLOSED_LINE_PATTERNS))
        .withColumn("ends_inside", _ends_inside_quotes(lit(0), file_window))
        .select(
            *SPLIT_KEY,
            lag("ends_inside", default=0).over(file_window).alias("starts_inside"),
        )
    )


def _build_record_fragments(lines: DataFrame) -> DataFrame:
    """Group each split's lines into record fragments with a ``number``, ``text`` and ``begins``/``ends`` flags."""
    split_window = Window.partitionBy(*SPLIT_KEY).orderBy("line")
    is_record_start = col("begins")
    is_header = (col("split") == 0) & (col("number") == 1)
    return (
        lines.withColumn(
            "ends_inside", _ends_inside_quotes(col("starts_inside"), split_window)
        )
        .withColumn(
            "begins",
            coalesce(lag("ends_inside").over(split_window), "starts_inside") == 0,
        )
        .filter(~is_record_start | (col("text") != ""))
        .withColumn("number", count_if(is_record_start).over(split_window))
        .filter(~is_header)
        .groupBy(*SPLIT_KEY, "number")
        .agg(
            _concat_text("line"),
            bool_or(is_record_start).alias("begins"),
            bool_or(col("ends_inside") == 0).alias("ends"),
        )
    )


def _merge_edge_fragments(fragments: DataFrame, max_record_bytes: int) -> DataFrame:
    """Merge fragments at split boundaries into records, checking each record's size before concatenating its text."""
    fragment_key = [*SPLIT_KEY, "number"]
    file_window = Window.partitionBy("file").orderBy("split", "number")
    fragment_sizes = (
        fragments.select(
            *fragment_key, "begins", (octet_length("text") + 1).alias("bytes")
        )
        .withColumn("record", count_if("begins").over(file_window))
        .withColumn(
            "too_long",
            F.sum("bytes").over(Window.partitionBy("file", "record")) - 1
            > max_record_bytes,
        )
    )
    return (
        fragments.select(*fragment_key, "text")
        .join(fragment_sizes, fragment_key)
        .groupBy("file", "record", "too_long", when(col("too_long"), col("split")))
        .agg(_concat_text("split"))
        .select("file", "text", "too_long")
    )


def _concat_text(order_by: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_by, "text")))["text"], "\n"
    ).alias("text")
