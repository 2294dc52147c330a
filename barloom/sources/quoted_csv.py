"""Load bars from CSV files with RFC 4180 quoting, such as spreadsheet exports.

A quoted field may contain commas, doubled quotes and line breaks. Backslashes are literal and whitespace is not
trimmed. Spark's CSV reader does the parsing and returns the raw text of each record with the wrong number of fields.
Because fields can span lines, it reads each file in a single task. Files too large for that are first split into
records in parallel by ``csv_splits``. Inside quotes, the file's own line ending is read as a line feed.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_csv,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    to_csv,
    when,
)

from barloom.files import read_first_bytes
from barloom.operators.series import join_skewed
from barloom.sources.csv_files import BAR_COLUMNS, INTEGER_PATTERN, parse_finite_decimal
from barloom.sources.csv_splits import read_split_records
from barloom.sources.history import OLDER_NAMES
from barloom.sources.schemas import (
    BAR_DOUBLE_COLUMNS,
    HISTORY_KEY,
    VALUE_FIELDS,
    VALUES,
)
from barloom.storage import (
    read_current_rows,
    ensure_checkpoint_dir,
    resolve_load_folder,
)
from barloom.tables import write_load

NOTED_BARS = f"instrument bigint, epoch timestamp_ntz, note string, {VALUE_FIELDS}"
NOTED_COLUMNS = [*HISTORY_KEY, "note", *VALUES]
TEXT_RECORDS = ", ".join(
    f"{name} string" for name in ("file", "text", "reason", *NOTED_COLUMNS)
)

# Use the quote as its own escape character, so the reader treats no other character as an escape.
RFC_4180 = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
EXACT_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?\z"

SPLIT_BYTES_SETTING = "spark.barloom.csv.splitBytes"
SPLIT_BYTES = 256 << 20


def read_quoted_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records under a folder, with their ``file``, ``text``, string fields and a ``reason`` if malformed.

    The first line of each file is its header, with columns in any order and case. ``note`` is optional and extra
    columns are ignored. A record whose field count differs from the header's is flagged ``wrong_field_count`` without
    affecting other records. A file missing a required column is reported line by line. Empty lines and empty files
    produce no records.

    A file is split if it is uncompressed and larger than both ``spark.barloom.csv.splitBytes`` and the average input
    size per task. In a split file, a record over 64 MB, e.g. from an unclosed quote, is flagged ``record_too_long``.
    """
    lines = spark.read.text(folder, recursiveFileLookup=True).filter(
        col("_metadata.file_block_start") == 0
    )
    headers = (
        lines.select("value", "_metadata.file_path", "_metadata.file_size")
        .withColumn("place", monotonically_increasing_id())
        .filter(col("value") != "")
        .groupBy("file_path", "file_size")
        .agg(
            min_by(
                when(length("value") <= csv.field_size_limit(), col("value")).otherwise(
                    ""
                ),
                "place",
            )
        )
        .collect()
    )
    # The number of files larger than the per-task average is below the task count, which bounds reads on the driver.
    bytes_per_task = sum(size for _, size, _ in headers) / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    split_threshold = max(
        bytes_per_task, int(spark.conf.get(SPLIT_BYTES_SETTING, str(SPLIT_BYTES)))
    )

    # Files with the same column layout share a scan. Spark builds such a file list to plan any scan anyway.
    files_by_scan = defaultdict(list)
    for path, size, header in headers:
        ending = (
            _detect_line_ending(spark, unquote(path), header)
            if size > split_threshold
            else None
        )
        files_by_scan[_resolve_header_columns(header), ending].append(
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(path))
        )
    records = spark.createDataFrame([], TEXT_RECORDS).limit(0)
    for (layout, ending), paths in files_by_scan.items():
        records = records.unionByName(
            _scan_records(spark, paths, layout, ending), allowMissingColumns=True
        )
    # The reader validates the field count only when all columns are selected, so checkpoint to prevent column pruning.
    ensure_checkpoint_dir(spark)
    return records.hint("rebalance").checkpoint()


def _resolve_header_columns(header: str) -> tuple[str, ...] | None:
    """Return the header's column names, with placeholders for unused ones, or None if a required column is missing."""
    names = [OLDER_NAMES.get(name, name) for name in next(csv.reader([header.lower()]))]
    if not set(BAR_COLUMNS) <= set(names):
        return None
    names_by_index = {
        names.index(name): name for name in NOTED_COLUMNS if name in names
    }
    return tuple(
        names_by_index.get(index, f"field_{index}") for index in range(len(names))
    )


def _detect_line_ending(spark: SparkSession, path: str, header: str) -> str | None:
    """Return the header's line ending, or None if the raw bytes do not start with the header, e.g. when compressed."""
    prefix = (
        read_first_bytes(spark, path, csv.field_size_limit())
        .decode("utf-8-sig", "replace")
        .lstrip("\r\n")
    )
    return next(
        (
            ending
            for ending in ("\r\n", "\n", "\r")
            if prefix.startswith(header + ending)
        ),
        None,
    )


def _scan_records(
    spark: SparkSession,
    paths: list[str],
    layout: tuple[str, ...] | None,
    ending: str | None,
) -> DataFrame:
    """Read records from files that share a column layout, splitting the files if their line ``ending`` is given."""
    file_col = col("_metadata.file_path").alias("file")
    if layout is None:
        lines = spark.read.text(paths).select(file_col, col("value").alias("text"))
        return lines.withColumn("reason", lit("file_lacks_column"))
    schema = ", ".join(f"{name} string" for name in (*layout, "broken"))
    too_long = col("too_long")
    read_options = {**RFC_4180, "columnNameOfCorruptRecord": "broken"}
    if ending:
        records = (
            read_split_records(spark, paths, ending)
            .withColumn(
                "fields", from_csv(when(~too_long, col("text")), schema, read_options)
            )
            .select("file", "text", too_long, "fields.*")
            .withColumn(
                "broken", when(too_long | col("broken").isNotNull(), col("text"))
            )
        )
    else:
        records = (
            spark.read.schema(schema)
            .options(**read_options)
            .csv(paths, header=True, multiLine=True)
        )
        records = records.select(file_col, lit(False).alias("too_long"), "*")
    write_options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return records.select(
        "file",
        coalesce("broken", to_csv(struct(*layout), write_options)).alias("text"),
        when(too_long, "record_too_long")
        .when(col("broken").isNotNull(), "wrong_field_count")
        .alias("reason"),
        *(name for name in layout if name in NOTED_COLUMNS),
    )


def load_quoted_csv(
    spark: SparkSession, folder: str, out_dir: str, run: str | None = None
) -> DataFrame:
    """Upsert a folder's valid records into ``noted_bars``, keyed by instrument and epoch, and return that table.

    Empty values default to zero and empty notes to an empty string, whether quoted or not. Records that are malformed,
    have an unparseable field, or share a key with a different record are written to ``rejected_records`` with their
    file, text and reason. Identical records are deduplicated.
    """
    instrument = col("instrument")
    trades = col("trades")
    reason = col("reason")
    typed_columns = {
        "instrument": when(
            instrument.rlike(INTEGER_PATTERN), instrument.try_cast("bigint")
        ),
        "epoch": when(
            col("epoch").rlike(EXACT_TIME), col("epoch").try_cast("timestamp_ntz")
        ),
        **{name: parse_finite_decimal(col(name)) for name in BAR_DOUBLE_COLUMNS},
        "trades": when(trades.rlike(INTEGER_PATTERN), trades.try_cast("bigint")),
    }
    parse_errors = (when(col(name).isNull(), f"bad_{name}") for name in BAR_COLUMNS)
    records = (
        read_quoted_records(spark, folder)
        .fillna({"note": "", **dict.fromkeys(VALUES, "0")})
        .withColumns(typed_columns)
        .withColumn("reason", coalesce(reason, *parse_errors))
        .checkpoint()
    )

    bars = records.filter(reason.isNull()).select(*NOTED_COLUMNS).distinct()
    duplicate_keys = (
        bars.groupBy(*HISTORY_KEY)
        .count()
        .filter(col("count") > 1)
        .select(*HISTORY_KEY)
        .checkpoint()
    )
    conflicts = join_skewed(
        records.filter(reason.isNull()),
        duplicate_keys,
        HISTORY_KEY,
        "left_semi",
        "text",
        stored=True,
    )
    rejected = records.filter(reason.isNotNull()).unionByName(
        conflicts.withColumn("reason", lit("repeated_key"))
    )
    rejected_dir = resolve_load_folder(spark, f"{out_dir}/rejected_records", run)
    rejected.select("file", "text", "reason").write.mode("ignore").parquet(rejected_dir)

    accepted = join_skewed(
        bars, duplicate_keys, HISTORY_KEY, "left_anti", "close", stored=True
    )
    write_load(accepted, f"{out_dir}/noted_bars", HISTORY_KEY, run, bulk=True)
    return read_current_rows(spark, f"{out_dir}/noted_bars", NOTED_BARS, HISTORY_KEY)
