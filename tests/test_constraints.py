"""Tests for write-time constraint validation and for merging incremental loads with the bucketed base."""

from __future__ import annotations

import math
import shutil
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from barloom.plans.constraints import validate_and_upsert, retry_valid_rows
from barloom.sources.history import read_history
from barloom.sources.schemas import (
    FFD_SCHEMA,
    FFD_KEY,
    HISTORY_SCHEMA,
    HISTORY_KEY,
    PREMIUM_SCHEMA,
    PREMIUM_KEY,
)
from barloom.storage import compact, read_current_rows, list_finished_loads
from barloom.tables import ConstraintViolation, list_published_loads, write_load
from tests.support import (
    apply_retention,
    make_bar,
    read_latest_load,
    minute,
    sum_plan_metric,
)


def test_invalid_load_is_rejected_atomically_quarantined_and_retried(
    spark, catalog, out_dir
):
    keys = [
        (1, 2, "1H", 0),
        (1, 2, "1H", 60),
        (1, 2, "1H", 60),
        (1, 404, "2H", 0),
        (None, 2, "1H", 0),
    ]
    rows = [(*key[:3], minute(key[3]), 0.5) for key in [*keys, keys[-1]]]
    rows += [(3, 4, "1D", minute(0), None), (3, 4, "4H", minute(0), math.nan)]
    upsert_args = (
        spark.createDataFrame(rows, PREMIUM_SCHEMA).withColumn("uses", lit("extra")),
        catalog,
        f"{out_dir}/premium_index",
    )

    assert validate_and_upsert(*upsert_args) == (8, 3, 1, 1, 2, False)
    assert not list_finished_loads(spark, upsert_args[2]) and not list_published_loads(
        spark, upsert_args[2]
    )
    quarantined = read_latest_load(spark, f"{upsert_args[2]}_quarantine").collect()
    assert sorted(row.reasons for row in quarantined) == [
        *[["null_value"]] * 3,
        *[["repeated_key"]] * 2,
        ["unlisted_instrument", "unknown_resolution"],
    ]
    assert {row.refused_load[:10] for row in quarantined} == {"0000000001"}

    assert retry_valid_rows(*upsert_args) == (2, 0, 0, 0, 0, True)
    assert {
        row.resolution
        for row in read_current_rows(
            spark, upsert_args[2], PREMIUM_SCHEMA, PREMIUM_KEY
        ).collect()
    } == {"1H", "4H"}


def test_null_values_are_allowed_in_ffd_but_not_in_bars(
    spark, catalog, odd_folder, out_dir
):
    ffd_df = spark.createDataFrame(
        [(1, "1H", Decimal("0.3"), minute(0), *[None] * 6)], FFD_SCHEMA
    )
    assert validate_and_upsert(ffd_df, catalog, f"{out_dir}/ffd").accepted
    for value, accepted in [(None, False), (math.inf, True)]:
        bars_df = spark.createDataFrame([make_bar(1, 0, value)], HISTORY_SCHEMA)
        assert (
            validate_and_upsert(
                bars_df, catalog, f"{out_dir}/mine", (HISTORY_SCHEMA, HISTORY_KEY)
            ).accepted
            == accepted
        )
        assert (
            read_history(spark, odd_folder, f"{out_dir}/mine").collect()
            == [make_bar(1, 0, None)] * accepted
        )


@pytest.mark.parametrize("instrument, resolution", [(None, "1H"), (1, None), (1, "1h")])
def test_write_load_rejects_null_keys_and_unknown_resolutions(
    spark, out_dir, instrument, resolution
):
    rows = [
        (*series_key, Decimal("0.3"), minute(0), *[0.0] * 6)
        for series_key in [(2, "1H"), (instrument, resolution)]
    ]
    with pytest.raises(ConstraintViolation) as exc_info:
        write_load(
            spark.createDataFrame(rows, FFD_SCHEMA),
            f"{out_dir}/ffd",
            FFD_KEY,
            "nightly",
            bulk=instrument is None,
        )
    assert sorted(exc_info.value.findings.values()) == [0, 1, 2]
    assert read_current_rows(spark, f"{out_dir}/ffd", FFD_SCHEMA, FFD_KEY).isEmpty()

    write_load(
        spark.createDataFrame(rows[:1], FFD_SCHEMA),
        f"{out_dir}/ffd",
        FFD_KEY,
        "nightly",
    )
    assert (
        read_current_rows(spark, f"{out_dir}/ffd", FFD_SCHEMA, FFD_KEY).collect()
        == rows[:1]
    )


def test_valid_load_is_scanned_only_once(spark, catalog, out_dir):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    bars_df = spark.createDataFrame(
        [make_bar(1, offset) for offset in range(50)], HISTORY_SCHEMA
    ).mapInArrow(count_rows, HISTORY_SCHEMA)
    assert (
        validate_and_upsert(bars_df, catalog, f"{out_dir}/ohlcvt").offered
        == rows_read.value
        == 50
    )


def test_named_run_is_idempotent_after_its_load_expires(spark, out_dir):
    table = f"{out_dir}/ohlcvt"
    for run_id, close in [("first", 1.0), ("second", 2.0), ("first", 3.0)]:
        write_load(
            spark.createDataFrame([make_bar(1, 0, close)], HISTORY_SCHEMA),
            table,
            HISTORY_KEY,
            run_id,
        )
        apply_retention(spark, table, HISTORY_KEY)
    assert read_current_rows(spark, table, HISTORY_SCHEMA, HISTORY_KEY).collect() == [
        make_bar(1, 0, 2.0)
    ]


@pytest.mark.parametrize("base", ["as written", "unknown to the catalog", "compacted"])
def test_merge_shuffles_only_changed_rows(spark, out_dir, tmp_path, configure, base):
    table = f"{out_dir}/ohlcvt"
    base_rows = [make_bar(offset % 3, offset) for offset in range(0, 60_000, 100)]
    write_load(
        spark.createDataFrame(base_rows, HISTORY_SCHEMA), table, HISTORY_KEY, bulk=True
    )
    if base == "unknown to the catalog":
        table = str(shutil.copytree(table, tmp_path / "someone's copy"))
    elif base == "compacted":
        write_load(
            spark.createDataFrame(base_rows[:5], HISTORY_SCHEMA), table, HISTORY_KEY
        )
        compact(spark, table, HISTORY_KEY)
    changes = [make_bar(0, 0, 2.0), make_bar(0, 59_999, 2.0)]
    write_load(spark.createDataFrame(changes, HISTORY_SCHEMA), table, HISTORY_KEY)

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    merged_df = read_current_rows(spark, table, HISTORY_SCHEMA, HISTORY_KEY)
    assert sorted(merged_df.collect()) == sorted(base_rows[1:] + changes)
    assert sum_plan_metric(merged_df, "Exchange", "shuffleRecordsWritten") == len(
        changes
    )
