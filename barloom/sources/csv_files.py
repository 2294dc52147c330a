"""Convert, validate, bulk-load and export CSV files of bars.

Jobs that read CSV accept either a directory of files or a table of their lines (``file_name``, ``line_no``, ``line``).
Lines are parsed here rather than by Spark's CSV reader, because each file has its own header and malformed lines
must be reported by line number. Fields are never quoted or trimmed, and a malformed line never fails a job.

Exports are headerless, with one directory per series. Rows are range-partitioned, so a large series is written by
many tasks and is sorted when its part files are read in part-number order. Each export is read back, and ``seq`` in
the result is the row's position in those files.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    nullifzero,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    rpad,
    sha2,
    size,
    split,
    split_part,
    struct,
    substr,
    substring,
    transform,
    translate,
    try_element_at,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from barloom.files import leave_marker, list_file_names
from barloom.operators.series import join_skewed
from barloom.sources.feed import current_bars
from barloom.sources.history import read_buckets, read_catalog, ensure_history_table
from barloom.sources.schemas import (
    BAR_DOUBLE_COLUMNS,
    BUCKET_VALUE_COLUMNS,
    BUCKETS,
    BUCKETS_KEY,
    FEED_SCHEMA,
    HISTORY_SCHEMA,
    HISTORY_KEY,
    LINES_SCHEMA,
    NON_FINITE,
    VALUES,
)
from barloom.storage import (
    read_current_rows,
    ensure_checkpoint_dir,
    resolve_load_folder,
)
from barloom.tables import ONLY_NEW_KEYS, find_run_load, write_load

BAR_COLUMNS = [*HISTORY_KEY, *VALUES]
LINE_KEY = ["file_name", "line_no"]
LOADED_FILES = "file_name string, checksum bigint"
FILE_KEY = ["file_name", "checksum"]

# Valid field formats. A cast alone is too lenient: it trims whitespace and accepts "Infinity", "1d" or a partial date.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NAIVE_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
ZONED_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?\z"

# Strings that represent a missing numeric value in raw dumps.
MISSING_VALUE_TOKENS = ["", "NaN"]


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read all files under ``directory`` as rows of relative ``file_name``, 1-based ``line_no`` and ``line``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    root = (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toUri()
        .getPath()
    )
    encoded_path = regexp_replace("_metadata.file_path", r"\A[^/]*(//[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    file_name = substr(path, lit(len(root.rstrip("/")) + 2))
    scan = spark.read.text(directory, recursiveFileLookup=True).withColumn(
        "file_name", file_name
    )
    numbered = _number_in_file_order(scan, ["file_name"])
    return numbered.select(
        "file_name", col("seq").alias("line_no"), col("value").alias("line")
    )


def csv_convert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Convert raw dumps with varying headers to files in the history's column order, sorted by epoch.

    Missing numbers become zero, counts are truncated to integers, and time zones are dropped, keeping wall-clock time.
    Malformed lines, and all lines of a file that is missing a required column, go to ``rejected_lines``.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    out_dir = out_dir or f"{checkpoint_dir}/csv-convert-{uuid4().hex}"
    if csv_dir:
        lines = read_lines(spark, csv_dir).checkpoint()
    else:
        lines = spark.read.schema(LINES_SCHEMA).parquet(
            f"{data_dir}/dump_lines.parquet"
        )

    positions = {
        f"{name}_at": nullifzero(array_position("names", name)).cast("int")
        for name in BAR_COLUMNS
    }
    headers = _parse_headers(lines).withColumns(positions).drop("names")
    has_all_columns = reduce(
        and_, (col(position_column).isNotNull() for position_column in positions)
    )

    raw_fields = {
        name: try_element_at("fields", col(f"{name}_at")) for name in BAR_COLUMNS
    }
    raw_count = col("trades")
    magnitude = F.abs(parse_finite_decimal(col("trades")))
    # Truncate the count as a string, shifting the decimal point by the exponent. A double or decimal would round first.
    mantissa = regexp_extract(raw_count, r"([0-9.]+)", 1)
    digits = regexp_replace(mantissa, r"\A[0.]+|\.", "")
    exponent = zeroifnull(regexp_extract(raw_count, r"[eE](.+)", 1).try_cast("int"))
    integer_length = (
        length(digits) - length(regexp_extract(mantissa, r"\.(.*)", 1)) + exponent
    )
    truncated = concat(
        when(raw_count.startswith("-"), "-0").otherwise("0"),
        rpad(digits, integer_length, "0"),
    )
    integer_count = when(magnitude < 1, 0).when(
        magnitude < 1e19, truncated.try_cast("bigint")
    )
    typed_fields = {
        "instrument": when(
            col("instrument").rlike(INTEGER_PATTERN),
            col("instrument").try_cast("bigint"),
        ),
        "epoch": when(
            col("epoch").rlike(ZONED_TIMESTAMP_PATTERN),
            substring("epoch", 1, 19).try_cast("timestamp_ntz"),
        ),
        **{name: parse_finite_decimal(col(name)) for name in BAR_DOUBLE_COLUMNS},
        "trades": integer_count,
    }
    parse_error = (
        when(col("field_count").isNull(), "file_without_header")
        .when(~has_all_columns, "file_lacks_column")
        .when(size("fields") != col("field_count"), "wrong_field_count")
        .otherwise(
            coalesce(*(when(col(name).isNull(), f"bad_{name}") for name in BAR_COLUMNS))
        )
    )
    parsed = (
        join_skewed(lines, headers, ["file_name"], "left", salt_by="line_no")
        .filter((col("line_no") != 1) | ~has_all_columns)
        .withColumn("fields", split("line", ","))
        .withColumns(raw_fields)
        .replace(MISSING_VALUE_TOKENS, "0", ["instrument", *VALUES])
        .withColumns(typed_fields)
        .withColumn("fault", parse_error)
        .select(
            *LINE_KEY,
            when(col("fault").isNotNull(), col("line")).alias("line"),
            "fault",
            *BAR_COLUMNS,
        )
        .checkpoint()
    )
    rejected = parsed.filter(col("fault").isNotNull()).select(
        *LINE_KEY, "line", "fault"
    )
    rejected.write.parquet(resolve_load_folder(spark, f"{out_dir}/rejected_lines"))

    # Partition by dump file name. Names that are not portable across file systems are sanitized and get a hash suffix.
    file_name = col("file_name")
    sanitized_name = substring(
        regexp_replace(file_name, r"[^A-Za-z0-9._-]", "_"), 1, 100
    )
    partition_name = when(
        file_name.rlike(r"\A[a-z0-9][a-z0-9._-]{0,99}\z"), file_name
    ).otherwise(concat_ws("~", sanitized_name, sha2(file_name, 256)))
    accepted = parsed.filter(col("fault").isNull())
    export_dir = resolve_load_folder(spark, f"{out_dir}/converted")
    (
        accepted.withColumn("dump", partition_name)
        .orderBy("dump", "epoch", "line_no")
        .select("dump", "instrument", col("epoch").cast("string"), *VALUES)
        .write.partitionBy("dump")
        .csv(export_dir)
    )

    written = _number_in_file_order(
        spark.read.schema(f"{HISTORY_SCHEMA}, dump string").csv(export_dir), ["dump"]
    )
    file_name_lookup = (
        accepted.select("file_name").distinct().withColumn("dump", partition_name)
    )
    return join_skewed(written, file_name_lookup, ["dump"], salt_by="seq").select(
        "file_name", "seq", *BAR_COLUMNS
    )


def csv_missing_counts(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Return raw dump lines with a missing trade count, for review before conversion replaces it with zero."""
    if csv_dir:
        lines = read_lines(spark, csv_dir)
    else:
        lines = spark.read.schema(LINES_SCHEMA).parquet(
            f"{data_dir}/dump_lines.parquet"
        )

    headers = (
        _parse_headers(lines)
        .select(
            "file_name",
            "field_count",
            array_position("names", "trades").cast("int").alias("count_at"),
        )
        .filter(col("count_at") > 0)
    )
    missing = (
        join_skewed(
            lines.filter(col("line_no") != 1), headers, ["file_name"], salt_by="line_no"
        )
        .withColumn("fields", split("line", ","))
        .filter(size("fields") == col("field_count"))
        .filter(try_element_at("fields", "count_at").isin(MISSING_VALUE_TOKENS))
        .select(*LINE_KEY, "line")
    )
    missing_per_file = missing.groupBy("file_name").agg(
        count("*").alias("missing_in_file")
    )
    return join_skewed(missing, missing_per_file, ["file_name"], salt_by="line_no")


def csv_bulk_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Append headerless files to ``ohlcvt``, which is initialized from the history. Returns one summary row per file.

    Each file is loaded atomically: every line must be well-formed, reference a listed instrument and have a key that
    is not in the table or on any other line. Invalid lines go to ``faulty_lines`` with a reason. All valid files are
    appended in one write. Restarting with the same ``run`` name adds no duplicates and returns the same report.

    ``loaded_files`` tracks each loaded file by name and checksum. If a file is resubmitted, all of its lines count as
    key conflicts, so it cannot restore bars that have since been deleted.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    out_dir = out_dir or f"{checkpoint_dir}/csv-load-{uuid4().hex}"
    catalog = read_catalog(spark, data_dir)
    if csv_dir:
        lines = read_lines(spark, csv_dir)
    else:
        lines = spark.read.schema(LINES_SCHEMA).parquet(
            f"{data_dir}/load_lines.parquet"
        )

    table = ensure_history_table(spark, data_dir, f"{out_dir}/ohlcvt")
    existing = read_current_rows(spark, table, HISTORY_SCHEMA, HISTORY_KEY)

    raw_fields = {name: get("fields", index) for index, name in enumerate(BAR_COLUMNS)}
    parse_error = when(
        size("fields") != len(BAR_COLUMNS), "wrong_field_count"
    ).otherwise(
        coalesce(*(when(col(name).isNull(), f"bad_{name}") for name in BAR_COLUMNS))
    )
    parsed = (
        lines.withColumn("fields", split("line", ","))
        .select(
            "*",
            when(
                raw_fields["instrument"].rlike(INTEGER_PATTERN),
                raw_fields["instrument"].try_cast("bigint"),
            ).alias("instrument"),
            when(
                raw_fields["epoch"].rlike(NAIVE_TIMESTAMP_PATTERN),
                raw_fields["epoch"].try_cast("timestamp_ntz"),
            ).alias("epoch"),
            *(
                parse_finite_decimal(raw_fields[name]).alias(name)
                for name in BAR_DOUBLE_COLUMNS
            ),
            when(
                raw_fields["trades"].rlike(INTEGER_PATTERN),
                raw_fields["trades"].try_cast("bigint"),
            ).alias("trades"),
        )
        .select(*LINE_KEY, "line", *BAR_COLUMNS, parse_error.alias("fault"))
        .checkpoint()
    )

    # Join back only keys that occur once, and join on the line key, so that heavily duplicated keys cause no skew.
    is_well_formed = col("fault").isNull()
    checksum = bit_xor(xxhash64("line_no", "line")).alias("checksum")
    file_manifest = read_current_rows(
        spark, f"{out_dir}/loaded_files", LOADED_FILES, FILE_KEY
    )
    previously_loaded = (
        parsed.groupBy("file_name")
        .agg(checksum)
        .join(file_manifest, FILE_KEY, "left_semi")
    )
    conflict_free_lines = (
        parsed.filter(is_well_formed)
        .groupBy(*HISTORY_KEY)
        .agg(
            count("*").alias("uses"),
            F.max("file_name").alias("file_name"),
            F.max("line_no").alias("line_no"),
        )
        .filter(col("uses") == 1)
        .join(existing, HISTORY_KEY, "left_anti")
        .join(previously_loaded, "file_name", "left_anti")
        .select(*LINE_KEY, lit(True).alias("is_free"))
    )
    known_instruments = catalog.select(
        col("id").alias("instrument"), lit(True).alias("is_listed")
    )
    violations = {
        "unknown_instrument": is_well_formed & col("is_listed").isNull(),
        "key_clash": is_well_formed & col("is_free").isNull(),
    }
    reasons = concat_ws(
        ",", "fault", *(when(condition, name) for name, condition in violations.items())
    )
    validated = (
        parsed.join(known_instruments, "instrument", "left")
        .join(conflict_free_lines, LINE_KEY, "left")
        .withColumns({**violations, "reason": nullif(reasons, lit(""))})
        .drop("is_listed", "is_free")
    )
    # Persist validation results before modifying the table. Otherwise a restart would flag its own rows as conflicts.
    validated_dir = resolve_load_folder(spark, f"{out_dir}/checked_lines", run)
    is_restart = list_file_names(spark, validated_dir) or find_run_load(
        spark, table, run
    )
    validated.write.mode("ignore").parquet(validated_dir)
    validated = spark.read.schema(validated.schema).parquet(validated_dir)

    file_stats = validated.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count("fault").alias("malformed"),
        count_if("unknown_instrument").alias("unknown_instruments"),
        count_if("key_clash").alias("key_clashes"),
        (count("reason") == 0).alias("loaded"),
        checksum,
    )
    invalid_lines = validated.filter(col("reason").isNotNull()).select(
        *LINE_KEY, "line", "reason"
    )
    invalid_lines.write.mode("ignore").parquet(
        resolve_load_folder(spark, f"{out_dir}/faulty_lines", run)
    )
    accepted = join_skewed(
        validated,
        file_stats.filter(col("loaded")),
        ["file_name"],
        "left_semi",
        salt_by="line_no",
    )
    load_dir = write_load(
        accepted.select(*BAR_COLUMNS, "file_name"), table, HISTORY_KEY, run
    )
    # Another job may have written while this one was stopped, so only fresh validation guarantees the keys are new.
    if not is_restart:
        leave_marker(spark, f"{load_dir}/{ONLY_NEW_KEYS}")
    newly_loaded = file_stats.filter(col("loaded")).select(*FILE_KEY)
    newly_loaded.write.mode("ignore").parquet(
        resolve_load_folder(spark, f"{out_dir}/loaded_files", run)
    )

    # On a late restart the load may have been compacted and expired. If so, fall back to the saved validation results.
    if list_file_names(spark, load_dir):
        accepted = spark.read.schema("volume double, file_name string").parquet(
            load_dir
        )
    load_totals = accepted.groupBy("file_name").agg(
        count("*").alias("rows_added"), F.sum("volume").alias("volume_added")
    )
    return (
        file_stats.drop("checksum")
        .join(load_totals, "file_name", "left")
        .fillna(0, ["rows_added", "volume_added"])
    )


def bar_dump_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drop_earliest: bool = True,
) -> DataFrame:
    """Export each instrument's current feed bars for bulk loading, filling missing values with zero.

    The upstream store starts each series with a placeholder bar, which ``drop_earliest`` excludes.
    """
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/bar-export-{uuid4().hex}"
    feed = (
        spark.read.schema(FEED_SCHEMA)
        .parquet(f"{data_dir}/feed_bars.parquet")
        .replace(NON_FINITE, None, BAR_DOUBLE_COLUMNS)
    )
    catalog = read_catalog(spark, data_dir)

    if drop_earliest:
        min_epochs = feed.groupBy("symbol").agg(F.min("epoch").alias("earliest"))
        feed = join_skewed(feed, min_epochs, ["symbol"], salt_by="msg_id").filter(
            col("epoch") > col("earliest")
        )
    symbols = catalog.select(col("id").alias("instrument"), col("name").alias("symbol"))
    bars = current_bars(feed.join(symbols, "symbol"), ["instrument"]).fillna(0, VALUES)

    export_dir = resolve_load_folder(spark, f"{out_dir}/bar_export")
    (
        bars.withColumn("of_instrument", col("instrument"))
        .orderBy("of_instrument", "epoch")
        .select("of_instrument", "instrument", col("epoch").cast("string"), *VALUES)
        .write.partitionBy("of_instrument")
        .csv(export_dir)
    )

    written = spark.read.schema(f"{HISTORY_SCHEMA}, of_instrument bigint").csv(
        export_dir
    )
    return _number_in_file_order(written, ["of_instrument"]).select(
        "instrument", "seq", "epoch", *VALUES
    )


def bucket_dump_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each series of volume buckets, filling missing values with zero. Fractional counts are preserved."""
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/bucket-export-{uuid4().hex}"
    buckets = read_buckets(spark, data_dir)

    partition_columns = ["of_instrument", "of_vpin"]
    export_dir = resolve_load_folder(spark, f"{out_dir}/bucket_export")
    (
        buckets.fillna(0.0, BUCKET_VALUE_COLUMNS)
        .withColumns({"of_instrument": col("instrument"), "of_vpin": col("vpin")})
        .orderBy(*partition_columns, "epoch")
        .withColumn("epoch", col("epoch").cast("string"))
        .write.partitionBy(*partition_columns)
        .csv(export_dir)
    )

    written = spark.read.schema(f"{BUCKETS}, of_instrument bigint, of_vpin bigint").csv(
        export_dir
    )
    return _number_in_file_order(written, partition_columns).select(
        *BUCKETS_KEY, *BUCKET_VALUE_COLUMNS, "seq"
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each dump's ``field_count`` and lowercase column ``names``, renaming legacy ``number`` to ``trades``."""
    names = split(
        translate("line", string.ascii_uppercase, string.ascii_lowercase), ","
    )
    return lines.filter(col("line_no") == 1).select(
        "file_name",
        size(names).alias("field_count"),
        transform(
            names, lambda name: when(name == "number", "trades").otherwise(name)
        ).alias("names"),
    )


def parse_finite_decimal(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double, returning null for any other text."""
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def _number_in_file_order(scan: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a row number ``seq`` per ``keys`` to a file scan, ordered by part number and then by position in the file.

    A large file is read in splits by many tasks. Row order within a split is deterministic, so rows are numbered
    within their split and offset by the total row count of the preceding splits.
    """
    file_name = col("_metadata.file_name")
    part_number = split_part(file_name, lit("-"), lit(2)).try_cast("int").alias("part")
    split_id = struct(part_number, file_name, "_metadata.file_block_start")
    indexed = scan.withColumns(
        {"split": split_id, "row": monotonically_increasing_id()}
    )

    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("split"))
    offsets = (
        indexed.groupBy(*keys, "split")
        .count()
        .withColumn("offset", cumulative_count - col("count"))
    )
    split_row_number = row_number().over(
        Window.partitionBy(*keys, "split").orderBy("row")
    )
    return (
        indexed.join(offsets, [*keys, "split"])
        .withColumn("seq", col("offset") + split_row_number)
        .drop("split", "row", "count", "offset")
    )
