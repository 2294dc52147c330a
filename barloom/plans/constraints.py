"""Validate rows from any source against database-style constraints and upsert them into a bar or result table.

Keys must be non-null and unique within a load, instruments must exist in the catalog, resolutions must be known, and
bars and premiums must have no nulls. Differenced, mode and bucket values are nullable, and NaN does not count as null.
Loads are atomic: violations are counted during the write, which commits only if there are none.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    col,
    count,
    count_if,
    lit,
    size,
    when,
)
from pyspark.sql.types import StructType

from barloom.operators.series import join_skewed
from barloom.sources.schemas import BARS_SCHEMA, HISTORY_SCHEMA, PREMIUM_SCHEMA
from barloom.storage import resolve_load_folder
from barloom.tables import (
    ConstraintViolation,
    Layout,
    any_null,
    get_table_layout,
    unknown_resolution,
    write_if_valid,
)

# Schemas in which every column is NOT NULL.
NON_NULLABLE_SCHEMAS = (HISTORY_SCHEMA, BARS_SCHEMA, PREMIUM_SCHEMA)


class ValidationResult(NamedTuple):
    """The input row count (``offered``) and the number of rows violating each constraint. A row may violate several."""

    offered: int
    null_rows: int
    unlisted_rows: int
    bad_resolutions: int
    repeated_rows: int
    accepted: bool


def validate_and_upsert(
    df: DataFrame, catalog_df: DataFrame, table: str, layout: Layout | None = None
) -> ValidationResult:
    """Upsert the rows if all are valid. Otherwise leave the table unchanged and quarantine the invalid rows.

    Invalid rows are written to ``<table>_quarantine`` with their ``refused_load`` and ``reasons``.
    Columns are matched by name, and extra columns are ignored. ``layout`` gives the schema and key of a table whose
    folder is not named after one of the ``STORED_TABLES``.

    A valid load is read and shuffled once. Aggregating by key both detects duplicate keys and prevents a heavily
    duplicated or null key from skewing a task.
    """
    spark = df.sparkSession
    layout = layout or get_table_layout(table)
    schema, key = layout
    enriched_df, checks = _prepare_row_checks(df, catalog_df, layout)
    per_key_df = enriched_df.groupBy(*key).agg(
        *(
            any_value(name).alias(name)
            for name in StructType.fromDDL(schema).names
            if name not in key
        ),
        count("*").alias("_rows"),
        *(
            count_if(condition).alias(f"_{reason}")
            for reason, condition in checks.items()
        ),
    )
    metrics = {
        "offered": F.sum("_rows"),
        "null_rows": F.sum("_null_value"),
        "unlisted_rows": F.sum("_unlisted_instrument"),
        "bad_resolutions": F.sum("_unknown_resolution"),
        "repeated_rows": F.sum(when((col("_rows") > 1) & ~any_null(key), col("_rows"))),
    }
    load_folder = resolve_load_folder(spark, table)
    try:
        return ValidationResult(
            **write_if_valid(per_key_df, load_folder, key, metrics, bulk=True),
            accepted=True,
        )
    except ConstraintViolation as exc:
        invalid_df = with_rejection_reasons(df, catalog_df, layout).filter(
            size("reasons") > 0
        )
        invalid_df = invalid_df.withColumn(
            "refused_load", lit(load_folder.rpartition("=")[2])
        )
        invalid_df.write.parquet(resolve_load_folder(spark, f"{table}_quarantine"))
        return ValidationResult(**exc.findings, accepted=False)


def retry_valid_rows(
    df: DataFrame, catalog_df: DataFrame, table: str, layout: Layout | None = None
) -> ValidationResult:
    """Retry a rejected load with only its valid rows. All rows that share a duplicate key are excluded."""
    layout = layout or get_table_layout(table)
    return validate_and_upsert(
        with_rejection_reasons(df, catalog_df, layout).filter(size("reasons") == 0),
        catalog_df,
        table,
        layout,
    )


def with_rejection_reasons(
    df: DataFrame, catalog_df: DataFrame, layout: Layout
) -> DataFrame:
    """Cast rows to the table schema and add a ``reasons`` array listing the constraints that each row violates."""
    schema, key = layout
    columns = StructType.fromDDL(schema).names
    enriched_df, checks = _prepare_row_checks(df, catalog_df, layout)
    duplicate_keys_df = (
        enriched_df.groupBy(*key)
        .agg(count("*").alias("uses"))
        .filter(col("uses") > 1)
        .dropna()
    )
    checks = {**checks, "repeated_key": col("uses").isNotNull()}
    reasons = array_compact(
        array(*(when(condition, reason) for reason, condition in checks.items()))
    )
    joined_df = join_skewed(
        enriched_df.withColumn("content", F.hash(*columns)),
        duplicate_keys_df,
        key,
        "left",
        salt_by="content",
    )
    return joined_df.select(*columns, reasons.alias("reasons"))


def _prepare_row_checks(
    df: DataFrame, catalog_df: DataFrame, layout: Layout
) -> tuple[DataFrame, Mapping[str, Column]]:
    """Return the rows cast to the schema and joined to the catalog, plus the row-level violation conditions by reason."""
    schema, key = layout
    typed_df = df.select(
        *(col(field.name).cast(field.dataType) for field in StructType.fromDDL(schema))
    )
    required_columns = typed_df.columns if schema in NON_NULLABLE_SCHEMAS else key
    is_unlisted = lit(False)
    for name in (name for name in key if name.endswith("instrument")):
        catalog_ids_df = catalog_df.select(
            col("id").alias(name), lit(True).alias(f"lists_{name}")
        )
        typed_df = typed_df.join(catalog_ids_df, name, "left")
        is_unlisted |= col(name).isNotNull() & col(f"lists_{name}").isNull()
    checks = {
        "null_value": any_null(required_columns),
        "unlisted_instrument": is_unlisted,
        "unknown_resolution": unknown_resolution(key),
    }
    return typed_df, checks
